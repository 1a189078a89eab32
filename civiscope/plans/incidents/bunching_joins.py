"""Bunching timers for routes of any size, computed with distributed joins.

A pair's session (``spell``) runs from a close sighting until the buses are observed apart. The join
searches only for close sightings. Each carries both buses' next GPS fixes, which determine whether
the pair separates immediately afterwards. If the fixes are too far apart in time to compare, the
pair is flagged ``out_of_sight``, and only that pair is tracked until its next close sighting. The
cost therefore scales with the number of close sightings rather than the number of bus pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from civiscope.functions.columns import is_true
from civiscope.functions.geo import distance_m, place
from civiscope.operators.frames import join_aggregate, union_by_name
from civiscope.operators.scans import Lead, RunningSum
from civiscope.operators.skew import HotKeys
from civiscope.operators.spacing import throttle_rows
from civiscope.operators.timeline import Timeline
from civiscope.plans.incidents.bus_pairs import (
    ROUTE_SIZE_COLUMNS,
    RouteTracks,
    is_fresh,
)
from civiscope.rules import BUNCHING_MS, NEAR_M
from civiscope.storage.workspace import materialize

PAIR_KEY = ["route_id", "bus_a", "bus_b"]


def in_arrival_order(
    fixes: DataFrame, known: DataFrame, running_timers: DataFrame
) -> DataFrame:
    return _find_timer_starts(
        RouteTracks.in_arrival_order(materialize(fixes), known), running_timers
    )


def in_event_order(fixes: DataFrame) -> DataFrame:
    return _find_timer_starts(RouteTracks.in_event_order(materialize(fixes)))


def _find_close_sightings(tracks: RouteTracks) -> DataFrame:
    """Find close sightings and flag whether the pair then separates or has a stale position."""
    a_updates_first = col("a.until") < col("b.until")
    a_current, b_current = (
        struct(f"{bus}.event_ms", f"{bus}.lat", f"{bus}.lon") for bus in "ab"
    )
    is_next_fresh = is_fresh("a_then", "b_then")
    is_next_apart = distance_m(place("a_then"), place("b_then")) >= NEAR_M
    return (
        tracks.sightings_within(NEAR_M)
        .withColumn("a_then", when(a_updates_first, col("a.next")).otherwise(a_current))
        .withColumn("b_then", when(a_updates_first, b_current).otherwise(col("b.next")))
        .select(
            "route_id",
            least("a.bus_id", "b.bus_id").alias("bus_a"),
            greatest("a.bus_id", "b.bus_id").alias("bus_b"),
            "a.seq",
            "a.msg_id",
            "a.event_ms",
            (col("a.bus_id") < col("b.bus_id")).alias("is_by_a"),
            "distance_m",
            is_true(is_next_fresh & is_next_apart).alias("parts"),
            is_true(~is_next_fresh).alias("out_of_sight"),
            *(f"b.{column}" for column in ROUTE_SIZE_COLUMNS),
        )
    )


def _find_separations_in_gaps(
    tracks: RouteTracks, close_timeline: Timeline
) -> DataFrame:
    """Find separations: any sighting between consecutive close ones means the pair was apart."""
    gaps = (
        close_timeline.scan(next_close=Lead("seq"))
        .rows.where("out_of_sight")
        .withColumns({"after": col("seq"), "before": coalesce("next_close", "end_seq")})
        .select(*PAIR_KEY, "after", "before", "block_size")
    )
    return tracks.sightings_during(gaps).select(
        *PAIR_KEY, "a.seq", lit(True).alias("parts")
    )


def _find_timer_starts(
    tracks: RouteTracks, running_timers: DataFrame | None = None
) -> DataFrame:
    """Find timer starts, seeding running timers as ``out_of_sight`` close sightings at seq 0."""
    sightings = _find_close_sightings(tracks)
    if running_timers is not None:
        seed_columns = {"seq": lit(0), "parts": lit(False), "out_of_sight": lit(True)}
        timers_with_sizes = join_aggregate(
            running_timers, tracks.route_sizes(), ["route_id"]
        )
        sightings = union_by_name(
            [sightings, timers_with_sizes.withColumns(seed_columns)]
        )
    sightings = materialize(sightings)
    hot_pairs = tracks.hot_buses.narrowed(sightings, PAIR_KEY)
    close_timeline = Timeline.of(sightings, PAIR_KEY, ["seq"], hot_pairs)
    history = union_by_name(
        [sightings, _find_separations_in_gaps(tracks, close_timeline)]
    )
    history = history.drop("out_of_sight", *ROUTE_SIZE_COLUMNS)
    return find_timer_starts_in_history(
        materialize(history) if hot_pairs else history, hot_pairs
    )


def find_timer_starts_in_history(history: DataFrame, hot_pairs: HotKeys) -> DataFrame:
    """Find timer starts among each pair's close sightings, ordered by ``seq``.

    A row with ``parts`` set ends a session. Rows with a null ``event_ms`` serve only as session
    boundaries.
    """
    history = history.withColumn("backwards", -col("seq"))
    # Number sessions in reverse order so that the ongoing session is 0.
    sessions = (
        Timeline.of(history, PAIR_KEY, ["backwards"], hot_pairs)
        .scan(spell=RunningSum(col("parts").cast("int")))
        .rows.where(isnotnull("event_ms"))
        .drop("backwards", "parts")
    )
    fits_in_memory = hot_pairs.all_fit_in_memory
    if not fits_in_memory:
        sessions = materialize(sessions)
    bus_a = col("bus_a")
    bus_b = col("bus_b")
    is_by_a = col("is_by_a")
    return throttle_rows(
        sessions, [*PAIR_KEY, "spell"], "seq", BUNCHING_MS, fits_in_memory
    ).select(
        "route_id",
        when(is_by_a, bus_a).otherwise(bus_b).alias("bus_id"),
        when(is_by_a, bus_b).otherwise(bus_a).alias("other_bus_id"),
        "msg_id",
        "event_ms",
        "distance_m",
        "since_ms",
        (col("spell") == 0).alias("is_ongoing"),
    )
