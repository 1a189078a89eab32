"""Consume dead letters for a set duration and report their distribution by error category."""

import csv
import io
import logging
import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from civiscope.plans.messages.dead_letters import count_categories, rank_categories
from civiscope.sources.history import DEAD_LETTERS, table_path
from civiscope.sources.log import read_log_stream
from civiscope.storage import files
from civiscope.storage.workspace import resolve_output_folder
from civiscope.streaming.runner import Batch, StreamJob, start
from civiscope.streaming.state import StateTable

REPORT_NAME = "dlq_report"
HEADER = ("Error Category", "Count", "Percentage")

logger = logging.getLogger(__name__)


def _write_report(spark: SparkSession, ranked_rows: list[Row], folder: str) -> None:
    """Write the report as CSV and as a Markdown table, with one line per category."""
    lines = [
        (row.category, str(row.error_count), f"{row.percentage:.2f}")
        for row in ranked_rows
    ]
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows([HEADER, *lines])
    files.write_text(spark, f"{folder}/{REPORT_NAME}.csv", csv_buffer.getvalue())

    table = "".join(
        f"| {' | '.join(line)} |\n" for line in [HEADER, ("---", "--:", "--:"), *lines]
    )
    title = f"# Dead letters: {sum(row.error_count for row in ranked_rows)} in all"
    files.write_text(spark, f"{folder}/{REPORT_NAME}.md", f"{title}\n\n{table}")


def collect_report(
    spark: SparkSession, source: str, folder: str, duration_sec: float | None = None
) -> DataFrame:
    """Count the letters in ``source`` for a duration, or until caught up, and report to ``folder``.

    Undecodable letters are counted in the log. No report is written if nothing else came.
    """
    deadline = time.monotonic() + (duration_sec or 0)
    scratch_folder = resolve_output_folder(spark, REPORT_NAME)
    job = StreamJob(source, output=scratch_folder, restart=scratch_folder)
    schema = "category STRING, error_count BIGINT, first_msg_id BIGINT"
    totals = StateTable(spark, f"{scratch_folder}/totals", schema)

    def add_to_totals(batch: Batch) -> None:
        counts = count_categories(batch.rows).unionByName(totals.before(batch.number))
        merged = counts.groupBy("category").agg(
            F.sum("error_count").alias("error_count"),
            F.min("first_msg_id").alias("first_msg_id"),
        )
        totals.save(merged, batch.number)

    def process_backlog() -> None:
        dead_letters = read_log_stream(spark, source).select("msg_id", "payload")
        start(dead_letters, job, add_to_totals).awaitTermination()

    # Stopping a query would lose its in-flight batch, so fetch the remainder after the deadline.
    process_backlog()
    if duration_sec:
        time.sleep(max(0, deadline - time.monotonic()))
        process_backlog()

    if undecodable := totals.latest().where(isnull("category")).collect():
        logger.warning(
            "Skipped %d undecodable dead letters", undecodable[0].error_count
        )
    report = rank_categories(totals.latest()).orderBy("position")
    if ranked_rows := report.collect():
        _write_report(spark, ranked_rows, folder)
    return report


def dlq_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report dead-letter counts and percentages by error category."""
    folder = resolve_output_folder(spark, REPORT_NAME, output)
    return collect_report(spark, table_path(data_dir, DEAD_LETTERS), folder)
