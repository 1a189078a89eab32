"""Compact the small files and deduplicate the windows that appends leave in a ward table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, input_file_name, lit, unix_date

from civiscope.feeds import METERS
from civiscope.functions.columns import is_true, row_count
from civiscope.functions.times import DAY_MS
from civiscope.operators.frames import empty_df
from civiscope.plans.energy import ward_summary
from civiscope.rules import WARD_LATENESS_MS
from civiscope.storage.workspace import RunFolder, materialize


class CompactableWardTable:
    """A ward table stored in a run-specific folder, because compaction replaces its files."""

    def __init__(self, store: RunFolder):
        summaries = ward_summary.summarise_wards(empty_df(store.spark, METERS.schema))
        template_df = ward_summary.with_ward_partition(summaries)
        self.table = ward_summary.ward_table(template_df, store.path)

    def append(self, summaries: DataFrame) -> None:
        """Append one file to each ward-day partition present in ``summaries``."""
        self.table.append(ward_summary.with_ward_partition(summaries))

    def compact(self, newest_ms: int | None) -> DataFrame:
        """Compact each closed ward-day into one deduplicated file; return stats for all ward-days.

        A day is closed once the latest reading is 45 minutes past its end. Open or already compacted
        partitions are skipped. New rows are staged first, so an interruption causes no data loss.
        """
        self.table.finish_swaps()
        day_end_ms = (unix_date("summary_date").cast("bigint") + 1) * DAY_MS
        is_closed = is_true(day_end_ms + WARD_LATENESS_MS <= lit(newest_ms))
        window_count = count_distinct("window_start").alias("windows")
        stats_before = materialize(
            self._census("before", window_count).withColumn("closed", is_closed)
        )

        needs_compaction = (col("files_before") > 1) | (
            col("rows_before") > col("windows")
        )
        to_compact = stats_before.where(col("closed") & needs_compaction)
        if not to_compact.isEmpty():
            deduplicated = self.table.around(to_compact).dropDuplicates(
                list(ward_summary.WINDOW_KEY)
            )
            self.table.rewrite_partitions(deduplicated)

        stats_after = materialize(
            self._census("after", F.sum("total_kwh").alias("total_kwh"))
        )
        count_cols = [
            f"{metric}_{suffix}"
            for suffix in ("before", "after")
            for metric in ("files", "rows")
        ]
        stats = stats_before.join(stats_after, ["ward_id", *self.table.partitions])
        return stats.select(
            "ward_id", "summary_date", "closed", *count_cols, "total_kwh"
        )

    def _census(self, suffix: str, extra_agg: Column) -> DataFrame:
        return (
            self.table.read()
            .withColumn("file", input_file_name())
            .groupBy("ward_id", *self.table.partitions)
            .agg(
                count_distinct("file").alias(f"files_{suffix}"),
                row_count().alias(f"rows_{suffix}"),
                extra_agg,
            )
        )
