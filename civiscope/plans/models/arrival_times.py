"""Bus ETA model: predict the remaining travel time to the route's terminal."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    median,
    min_by,
    signum,
    when,
    zeroifnull,
)

from civiscope.feeds import BUSES
from civiscope.functions.columns import clamp, int_divide
from civiscope.functions.geo import distance_m, place
from civiscope.functions.times import HOUR_MS, SECOND_MS, epoch_ms
from civiscope.operators.frames import join_aggregate
from civiscope.operators.geofence import TERMINAL, mark_inside
from civiscope.operators.scans import LastNonNull, Lag
from civiscope.operators.skew import HotKeys
from civiscope.operators.timeline import Timeline
from civiscope.plans.transit.fences import read_fences
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize

DEFAULT_CUTOFF = datetime(2025, 5, 2, tzinfo=UTC)
MAX_TRIP_MS = HOUR_MS

_RING_M = 250
_MIN_MOVE_M = 30
# Default pace (18 km/h), used when there is no matching training data.
_ASSUMED_MS_PER_M = 200

# Grouping keys for the median travel time, from the most specific to the most general.
_FALLBACK_GROUP_KEYS = (
    ["route_id", "heading", "ring"],
    ["route_id", "heading"],
    ["heading", "ring"],
)


def _build_approach_features(fixes: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return GPS fixes outside the terminal, labelled with the time to arrival (``actual_ms``).

    ``ring`` is the bucketed distance to the terminal. ``heading`` is -1 if the bus last moved
    toward it and 1 if away, so it does not leak information from later fixes.
    """
    event_ms = col("event_ms")
    terminal_distance_m = col("away_m")
    terminal_points = terminals.groupBy("route_id").agg(
        min_by(get("ring", 0), "fence_id").alias("landmark")
    )
    flagged = mark_inside(fixes, terminals, "at_terminal")
    with_distance = join_aggregate(flagged, terminal_points, ["route_id"]).select(
        "msg_id",
        "route_id",
        "bus_id",
        event_ms,
        col("at_terminal").cast("int"),
        distance_m(place(), place("landmark")).alias("away_m"),
    )
    bus_key = ["route_id", "bus_id"]
    hot_keys = HotKeys.find(fixes, bus_key)
    delta_m = terminal_distance_m - col("previous_m")
    with_heading = (
        Timeline.of(with_distance, bus_key, ["event_ms", "msg_id"], hot_keys)
        .scan(previous_m=Lag(terminal_distance_m))
        .scan(heading=LastNonNull(when(F.abs(delta_m) >= _MIN_MOVE_M, signum(delta_m))))
        .rows.withColumn("backwards", -event_ms)
    )
    at_terminal = col("at_terminal") == 1
    actual_ms = col("arrival_ms") - event_ms
    return (
        Timeline.of(
            with_heading, bus_key, ["backwards", "at_terminal", "msg_id"], hot_keys
        )
        .scan(arrival_ms=LastNonNull(when(at_terminal, event_ms)))
        .rows.where(~at_terminal & (actual_ms <= MAX_TRIP_MS))
        .select(
            "msg_id",
            "route_id",
            event_ms,
            zeroifnull("heading").cast("int").alias("heading"),
            floor(terminal_distance_m / _RING_M).alias("ring"),
            actual_ms.alias("actual_ms"),
        )
    )


def bus_eta_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the time to the terminal for each post-cutoff GPS fix with a known arrival.

    The prediction is the median travel time in the training data for the same route, distance
    bucket and heading. It falls back to broader groups when there is no match.
    """
    terminals = read_fences(spark, data_dir, TERMINAL)
    examples = materialize(
        _build_approach_features(read_valid(spark, data_dir, BUSES), terminals)
    )
    training = examples.where(col("event_ms") + col("actual_ms") < epoch_ms(cutoff))
    scored = examples.where(col("event_ms") >= epoch_ms(cutoff))

    # Truncate to seconds to bound per-group cardinality and so the exact median's memory use.
    median_ms = median(int_divide("actual_ms", SECOND_MS)) * SECOND_MS
    estimate_cols = [f"estimate_{level}" for level in range(len(_FALLBACK_GROUP_KEYS))]
    for keys, estimate_col in zip(_FALLBACK_GROUP_KEYS, estimate_cols):
        medians = training.groupBy(*keys).agg(median_ms.alias(estimate_col))
        scored = join_aggregate(scored, medians, keys, "left")
    default_eta_ms = (col("ring") + 0.5) * (_RING_M * _ASSUMED_MS_PER_M)
    predicted = clamp(coalesce(*estimate_cols, default_eta_ms), 0, MAX_TRIP_MS)
    return scored.select("msg_id", predicted.alias("predicted_ms"), "actual_ms")
