"""Bunching timers for skewed routes: few buses, but too many GPS fixes for a single task.

Each route is split into slices. Every slice is seeded with the buses' last known positions, so the
slices can be processed in parallel. Timers can span slices, so they are computed afterwards from
the combined sightings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    struct,
)

from civiscope.operators.frames import union_by_name
from civiscope.operators.ranking import deduplicate_by_arrival
from civiscope.operators.skew import HotKeys, Slices
from civiscope.plans.incidents.bunching_joins import (
    PAIR_KEY,
    find_timer_starts_in_history,
)
from civiscope.plans.incidents.bunching_sweep import build_pair_history
from civiscope.storage.workspace import materialize


def in_arrival_order(
    fixes: DataFrame, known: DataFrame, active_timers: DataFrame, hot_routes: HotKeys
) -> DataFrame:
    """Find timer starts in arrival order, treating active timers as initial close sightings."""
    resumed_timers = active_timers.withColumns({"seq": lit(0), "parts": lit(False)})
    return _find_timer_starts(
        union_by_name(
            [_build_history(fixes, hot_routes, ["msg_id"], known), resumed_timers]
        )
    )


def in_event_order(fixes: DataFrame, hot_routes: HotKeys) -> DataFrame:
    deduplicated = deduplicate_by_arrival(fixes, ["event_ms", "bus_id", "route_id"])
    return _find_timer_starts(
        _build_history(
            deduplicated, hot_routes, ["event_ms", "msg_id"], known=fixes.limit(0)
        )
    )


def _find_timer_starts(history: DataFrame) -> DataFrame:
    history = materialize(history)
    return find_timer_starts_in_history(history, HotKeys.find(history, PAIR_KEY))


def _build_history(
    fixes: DataFrame, hot_routes: HotKeys, order_by: Sequence[str], known: DataFrame
) -> DataFrame:
    fixes = materialize(fixes)
    sliced_fixes = Slices.sample(fixes, hot_routes, order_by).number(fixes, "slice")
    return build_pair_history(
        sliced_fixes,
        _get_last_fixes_before_slice(sliced_fixes, order_by, known),
        order_by,
    )


def _get_last_fixes_before_slice(
    sliced_fixes: DataFrame, order_by: Sequence[str], known: DataFrame
) -> DataFrame:
    """Return each bus's last fix before each ``slice``. :class:`HotKeys` bounds the slice count."""
    fix = struct("msg_id", "event_ms", "lat", "lon")
    last_fixes = (
        sliced_fixes.groupBy("slice", "route_id", "bus_id")
        .agg(max_by(fix, struct(*order_by)).alias("fix"))
        .select("slice", "route_id", "bus_id", "fix.*")
    )
    route_window = Window.partitionBy("route_id")
    bus_window = Window.partitionBy("route_id", "bus_id").orderBy(
        asc_nulls_first("slice")
    )
    return (
        union_by_name([last_fixes, known])
        .withColumn(
            "first", coalesce(col("slice") + 1, F.min("slice").over(route_window))
        )
        .withColumn(
            "last",
            coalesce(lead("slice").over(bus_window), F.max("slice").over(route_window)),
        )
        .where(col("first") <= col("last"))
        .withColumn("slice", explode(sequence("first", "last")))
        .drop("first", "last")
    )
