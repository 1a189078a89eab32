"""Corpus table readers, plus the row key and join helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)

from civiscope.sources.history import table_path
from civiscope.storage.workspace import materialize

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
PAGES = "pages"

BROADCAST_BYTES_SETTING = "spark.civiscope.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20

_ROW_OVERHEAD_BYTES = 48
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str = DOCUMENTS) -> DataFrame:
    """Read a text table, repartitioning it if it has too few partitions to use most cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def row_key() -> Column:
    """Build a non-null join key shared only by rows with the same ID and text."""
    return struct(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64("doc_id", text_or_empty()).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_row_key(documents: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``documents`` with ``annotations``, which must have one row per ``row_key``."""
    join_key = unique_column_name(documents, "row_key")
    annotations = annotations.withColumnRenamed("row_key", join_key)
    keyed_documents = documents.drop(*annotations.columns).withColumn(
        join_key, row_key()
    )
    return keyed_documents.join(annotations.hint("rebalance"), join_key, "left").drop(
        join_key
    )


def filter_by_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against distinct ``row_key`` values.

    Document text is shuffled only if the key table is too large to broadcast.
    """
    join_key = unique_column_name(documents, "row_key")
    lookup_keys = broadcast_if_small(keys.select(col("row_key").alias(join_key)))
    return (
        documents.withColumn(join_key, row_key())
        .join(lookup_keys, join_key, how)
        .drop(join_key)
    )


def broadcast_if_small(df: DataFrame, payload_bytes: Column | None = None) -> DataFrame:
    """Choose a join strategy for the unique-key side of a join whose other side may be skewed.

    Materializes the DataFrame and estimates its size. If small, it is broadcast. Otherwise it is
    rebalanced for a sort-merge join, so adaptive query execution can split hot keys across tasks.
    """
    df = materialize(df)
    row_bytes = lit(_ROW_OVERHEAD_BYTES) + (
        0 if payload_bytes is None else payload_bytes
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return (
        broadcast(df)
        if total_bytes <= int(max_bytes)
        else df.hint("rebalance").hint("merge")
    )


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and have Spark clean up its upstream shuffle files immediately.

    Spark reads the cleanup setting at DataFrame creation, so it is enabled only for that step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df_with_cleanup = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(df_with_cleanup)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]
