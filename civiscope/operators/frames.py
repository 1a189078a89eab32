"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, struct
from pyspark.sql.types import StructType


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    The optimizer inlines a column's expression into every downstream filter that references it.
    It does not inline across a generator, so the values pass through a single-element explode.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    exploded = df.withColumn("_once", explode(array(values)))
    return exploded.drop(*columns).select("*", "_once.*").drop("_once")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, allowing for skewed join keys.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small. Otherwise it splits a
    hot key across tasks, but only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and would not be shuffled again, so it is rebalanced first.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)
