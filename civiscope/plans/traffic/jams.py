"""Detect simultaneous congestion at multiple junctions in a zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, struct

from civiscope.feeds import TRAFFIC
from civiscope.functions.times import MINUTE_MS
from civiscope.operators.scans import Lead, RunningSum, RunNumber
from civiscope.operators.timeline import Timeline
from civiscope.plans.traffic.junctions import is_long_wait
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize

MIN_JAMMED_JUNCTIONS = 2
MAX_REPORT_AGE_MS = 10 * MINUTE_MS


def _compute_congestion_changes(reports: DataFrame) -> DataFrame:
    """Compute the net ``change`` in the number of congested junctions per zone and ``at_ms``."""
    end_ms = least("next_ms", col("event_ms") + MAX_REPORT_AGE_MS)
    start_event = struct(col("event_ms").alias("at_ms"), lit(1).alias("change"))
    end_event = struct(end_ms.alias("at_ms"), lit(-1).alias("change"))
    return (
        Timeline.of_events(reports, "junction_id")
        .scan(next_ms=Lead("event_ms"))
        .rows.where(is_long_wait())
        .select("zone_id", inline(array(start_event, end_event)))
        .groupBy("zone_id", "at_ms")
        .agg(F.sum("change").alias("change"))
        .where(col("change") != 0)
    )


def multi_junction_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which two or more junctions in a zone were congested at once.

    A junction counts as congested from a long wait until its next report, for at most ten minutes.
    ``junction_ms`` sums that time across junctions. Overlaps are found with a sweep line (a running
    sum of start and end events), which avoids a pairwise self-join.
    """
    congested_count = col("congested")
    changes = materialize(
        _compute_congestion_changes(read_valid(spark, data_dir, TRAFFIC))
    )
    return (
        Timeline.of(changes, ["zone_id"], ["at_ms"])
        .scan(congested=RunningSum("change"), until_ms=Lead("at_ms"))
        .where(congested_count >= MIN_JAMMED_JUNCTIONS)
        .scan(jam=RunNumber(congested_count - col("change") >= MIN_JAMMED_JUNCTIONS))
        .rows.groupBy("zone_id", "jam")
        .agg(
            F.min("at_ms").alias("start_ms"),
            F.max("until_ms").alias("end_ms"),
            F.max(congested_count).alias("peak_junctions"),
            F.sum(congested_count * (col("until_ms") - col("at_ms"))).alias(
                "junction_ms"
            ),
        )
        .drop("jam")
    )
