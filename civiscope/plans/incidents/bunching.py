"""Bus bunching: two buses on the same route that stay within 200 metres for five minutes.

A pair's timer starts when the buses are observed close together, restarts with each alert, and is
cleared when they are observed apart. Ordinary routes use a single-pass sweep. Hot routes, with too
many rows for one task, are swept in slices. Routes with too many buses for an all-pairs comparison
use joins instead.

Each strategy returns *timer starts*: ``route_id``, ``bus_id``, ``other_bus_id``, ``msg_id``,
``event_ms`` and ``distance_m``. Alerts also have ``since_ms``, the start time of the expired timer.
``is_ongoing`` flags starts, including the latest, of pairs that have not separated since.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least

from civiscope.feeds import BUSES
from civiscope.operators.frames import union_by_name
from civiscope.plans.incidents import bunching_joins, bunching_slices, bunching_sweep
from civiscope.plans.incidents.bus_pairs import FIX_COLUMNS, RouteProfile
from civiscope.sources.history import read_valid

SWEPT_BUSES_SETTING = "spark.civiscope.maxSweptBuses"
DEFAULT_SWEPT_BUSES = 150


class _RouteClassifier:
    """Classifies routes as crowded (too many buses), busy (hot but not crowded) or ordinary."""

    def __init__(self, fixes: DataFrame):
        spark = fixes.sparkSession
        max_buses = int(spark.conf.get(SWEPT_BUSES_SETTING, str(DEFAULT_SWEPT_BUSES)))
        profile = RouteProfile.of(fixes)
        self.hot = profile.hot
        self._crowded = profile.sizes.where(col("buses") > max_buses)
        self.any_crowded = not self._crowded.isEmpty()

    def ordinary(self, df: DataFrame) -> DataFrame:
        return self._uncrowded(df.where(~self.hot.has_row()) if self.hot else df)

    def busy(self, df: DataFrame) -> DataFrame:
        return self._uncrowded(df.where(self.hot.has_row()))

    def crowded(self, df: DataFrame) -> DataFrame:
        return df.join(self._crowded, "route_id", "left_semi")

    def _uncrowded(self, df: DataFrame) -> DataFrame:
        return (
            df.join(self._crowded, "route_id", "left_anti") if self.any_crowded else df
        )


def find_timer_starts_by_event_time(fixes: DataFrame) -> DataFrame:
    """Find timer starts among valid GPS fixes in event-time order, deduplicating resends."""
    fixes = fixes.select(*FIX_COLUMNS)
    routes = _RouteClassifier(fixes)
    starts = [bunching_sweep.in_event_order(routes.ordinary(fixes))]
    if routes.hot:
        starts.append(bunching_slices.in_event_order(routes.busy(fixes), routes.hot))
    if routes.any_crowded:
        starts.append(bunching_joins.in_event_order(routes.crowded(fixes)))
    return union_by_name(starts)


def find_timer_starts_by_arrival(
    fixes: DataFrame, known_positions: DataFrame, running_timers: DataFrame
) -> DataFrame:
    """Find timer starts among new GPS fixes, resuming from known positions and running timers."""
    routes = _RouteClassifier(fixes.unionByName(known_positions))
    inputs = (fixes, known_positions, running_timers)
    starts = [bunching_sweep.in_arrival_order(*map(routes.ordinary, inputs))]
    if routes.hot:
        starts.append(
            bunching_slices.in_arrival_order(*map(routes.busy, inputs), routes.hot)
        )
    if routes.any_crowded:
        starts.append(bunching_joins.in_arrival_order(*map(routes.crowded, inputs)))
    return union_by_name(starts)


def filter_alerting_starts(starts: DataFrame) -> DataFrame:
    return starts.where(isnotnull("since_ms"))


def get_running_timers(starts: DataFrame) -> DataFrame:
    """Return pairs that have not separated, with the ``event_ms`` of their latest timer start."""
    id_columns = "bus_id", "other_bus_id"
    return (
        starts.where("is_ongoing")
        .groupBy(
            "route_id",
            least(*id_columns).alias("bus_a"),
            greatest(*id_columns).alias("bus_b"),
        )
        .agg(F.max("event_ms").alias("event_ms"))
    )


def bus_bunching_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bunching in the stored history in event-time order, unaffected by resends and delays.

    A pair alerts every five minutes until it is observed apart, even across reporting gaps.
    """
    return filter_alerting_starts(
        find_timer_starts_by_event_time(read_valid(spark, data_dir, BUSES))
    ).select("route_id", "bus_id", "other_bus_id", "event_ms", "since_ms", "distance_m")
