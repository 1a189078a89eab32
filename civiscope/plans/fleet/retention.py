"""Retention: a copy of each stream, partitioned by arrival date, with expired rows purged."""

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros, zeroifnull

from civiscope.concurrency import run_concurrently
from civiscope.feeds import DEAD_LETTER_RETENTION_DAYS, FEEDS
from civiscope.functions.columns import row_count
from civiscope.functions.times import EPOCH, arrival_date
from civiscope.operators.frames import union_by_name
from civiscope.sources.history import DEAD_LETTERS, read_table
from civiscope.storage import files
from civiscope.storage.tables import WriteLayout, PartitionedTable
from civiscope.storage.workspace import RunFolder, is_committed, resolve_output_folder

RETENTION_DAYS = {feed.table: feed.retention_days for feed in FEEDS} | {
    DEAD_LETTERS: DEAD_LETTER_RETENTION_DAYS
}

_DATE_PREFIX = "arrival_date="

logger = logging.getLogger(__name__)


def _is_retained(cutoff: datetime) -> Column:
    return col("arrived_at") >= cutoff


class RetainedCopy:
    """A copy of one stream, stored in a folder owned by the current run.

    Purging deletes files, so it is restricted to the run folder and can never affect the input.
    """

    def __init__(self, store: RunFolder, stream: str, df: DataFrame):
        dated_df = df.select("*", arrival_date())
        path = f"{store.path}/{stream}"
        self._store, self._stream = store, stream
        self.table = PartitionedTable.like(
            dated_df, path, "arrival_date", layout=WriteLayout.AS_READ
        )
        self.table.append(dated_df)

    def purge(self, cutoff: datetime) -> None:
        """Delete rows that arrived before the cutoff. Safe to retry after an interruption.

        Expired partitions are dropped without being read. Only the partition containing the
        cutoff is rewritten, and only if it has expired rows.
        """
        self.table.finish_swaps()
        cutoff_partition = self.table.read().where(col("arrival_date") == cutoff.date())
        retained_count, total_count = cutoff_partition.agg(
            count_if(_is_retained(cutoff)), row_count()
        ).first()
        if 0 < retained_count < total_count:
            self.table.rewrite_partitions(cutoff_partition.where(_is_retained(cutoff)))
        first_retained_date = cutoff.date() + timedelta(days=0 if retained_count else 1)
        for folder in files.glob_paths(
            self.table.spark, f"{self.table.path}/{_DATE_PREFIX}*"
        ):
            if files.name_of(folder) < f"{_DATE_PREFIX}{first_retained_date}":
                self._store.remove(f"{self._stream}/{files.name_of(folder)}")


def _latest_arrival_us(streams: Mapping[str, DataFrame]) -> int:
    arrivals = union_by_name(df.select("arrived_at") for df in streams.values())
    return arrivals.agg(unix_micros(F.max("arrived_at"))).first()[0] or 0


def _count_rows_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Count rows per arrival date. Only the Parquet footers need to be read."""
    df = spark.read.schema("msg_id BIGINT, arrival_date DATE").parquet(path)
    return df.groupBy("arrival_date").agg(row_count().alias("rows"))


def retention_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each stream's retention policy to a copy, and report retained and purged row counts.

    The reference time ``now`` is the latest arrival in any stream. Each stream is committed to
    ``retained-<now>`` under ``output`` once purged. A rerun with the same ``now`` processes only
    uncommitted streams, so it resumes an interrupted run and otherwise writes nothing. Counts are
    taken from the copy. The input and the copies from earlier runs are never purged.
    """
    streams = {stream: read_table(spark, data_dir, stream) for stream in RETENTION_DAYS}
    now_us = _latest_arrival_us(streams)
    folder = resolve_output_folder(spark, "retention", output)
    store = f"{folder}/retained-{now_us}"

    def apply_retention(stream: str) -> DataFrame:
        copy_path = f"{store}/{stream}"
        counts_path = f"{store}/before_purge/{stream}"
        if not is_committed(spark, copy_path):
            staging = RunFolder(spark, folder, "draft")
            retained = RetainedCopy(staging, stream, streams[stream])
            _count_rows_by_date(spark, retained.table.path).write.parquet(
                f"{staging.path}/census"
            )
            retained.purge(
                EPOCH + timedelta(days=-RETENTION_DAYS[stream], microseconds=now_us)
            )
            staging.commit("census", counts_path)
            staging.commit(stream, copy_path)
            staging.remove()
        counts_before = spark.read.schema("arrival_date DATE, rows BIGINT").parquet(
            counts_path
        )
        counts_after = _count_rows_by_date(spark, copy_path).withColumnRenamed(
            "rows", "kept"
        )
        return union_by_name([counts_before, counts_after]).withColumn(
            "stream", lit(stream)
        )

    counts = union_by_name(
        run_concurrently(
            spark, *(partial(apply_retention, stream) for stream in streams)
        )
    )
    logger.info("The retained copy is in %s", store)
    retained_count = zeroifnull(F.sum("kept"))
    return counts.groupBy("stream", "arrival_date").agg(
        retained_count.alias("kept_rows"),
        (F.sum("rows") - retained_count).alias("purged_rows"),
    )
