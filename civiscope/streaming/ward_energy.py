"""Stream energy summaries per ward and 15-minute window to a topic and a Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civiscope.feeds import METERS
from civiscope.functions import json_values
from civiscope.operators.frames import empty_df
from civiscope.plans.energy import ward_summary
from civiscope.sources.history import MESSAGE_LOG
from civiscope.storage.tables import PartitionedTable
from civiscope.streaming.runner import (
    Batch,
    StreamJob,
    to_topic_messages,
    read_valid_stream,
    start,
)

TOPIC = "ward_energy_summary"


def _table(spark: SparkSession, output: str) -> PartitionedTable:
    summaries = ward_summary.summarise_wards(empty_df(spark, METERS.schema))
    return ward_summary.ward_table(ward_summary.with_ward_partition(summaries), output)


def as_messages(summaries: DataFrame) -> DataFrame:
    payload = json_values.to_json_object(*summaries.drop("summary_date").columns)
    return to_topic_messages(summaries, TOPIC, "ward_id", payload)


def start_ward_energy(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Publish and store each window once, when event time is 45 minutes past the window end."""
    table = _table(spark, job.output)

    def process_batch(batch: Batch) -> None:
        summaries = batch.rows
        if not summaries.isEmpty():
            batch.publish(as_messages(summaries))
            output_df = ward_summary.with_ward_partition(summaries)
            table.append_missing(output_df, ward_summary.WINDOW_KEY)

    summaries = ward_summary.summarise_wards(read_valid_stream(spark, job, METERS))
    return start(summaries, job, process_batch, cached=True)


def read_ward_energy(spark: SparkSession, output: str) -> DataFrame:
    return _table(spark, output).read().drop(ward_summary.WARD_PARTITION)


def ward_energy_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise streaming meter readings per ward and 15-minute window, as each window closes."""
    job = StreamJob.over_backlog(spark, data_dir, MESSAGE_LOG, "ward_energy", output)
    start_ward_energy(spark, job).awaitTermination()
    return read_ward_energy(spark, job.output)
