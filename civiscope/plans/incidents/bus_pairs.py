"""As-of join of each GPS fix to the last known positions of the other buses on its route.

A fix is its bus's last known position until that bus's next fix. A *sighting* pairs a fix with
another bus's last known position. To find sightings, a route's fixes are numbered and split into
blocks of a few fixes per bus, and each position is replicated to every block in which it is valid.
Joining within blocks keeps the work per fix independent of how often buses report, and distributes
a skewed route across all tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    sequence,
    struct,
)

from civiscope.feeds import BUSES
from civiscope.functions.columns import ColumnOrName, as_column, int_divide, row_count
from civiscope.functions.geo import distance_m, place
from civiscope.operators.frames import join_aggregate
from civiscope.operators.proximity import proximity_join
from civiscope.operators.scans import Lead, RowNumber
from civiscope.operators.skew import HotKeys
from civiscope.operators.timeline import Timeline
from civiscope.rules import NEAR_M, STALE_POSITION_MS
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize

FIX_COLUMNS = ["route_id", "bus_id", "msg_id", "event_ms", "lat", "lon"]
ROUTE_SIZE_COLUMNS = ["block_size", "end_seq"]

_BLOCK_FIXES_PER_BUS = 3
_BLOCK_KEY = ["block", "route_id"]
_DETAIL_COLUMNS = [
    "bus_id",
    "msg_id",
    "event_ms",
    "lat",
    "lon",
    "seq",
    "until",
    "next",
    *ROUTE_SIZE_COLUMNS,
]


@dataclass(frozen=True)
class RouteProfile:
    """Per-route ``fixes`` and ``buses`` counts, and the hot routes, computed in a single pass.

    Bus counts are approximate (about 20% error). They only size the work and do not affect results.
    """

    sizes: DataFrame
    hot: HotKeys

    @classmethod
    def of(cls, fixes: DataFrame) -> "RouteProfile":
        bus_count = approx_count_distinct("bus_id", 0.2).alias("buses")
        sizes = materialize(
            fixes.groupBy("route_id").agg(bus_count, row_count().alias("fixes"))
        )
        return cls(sizes, HotKeys.of_sizes(sizes, ["route_id"], col("fixes")))


def is_fresh(left_col: str, right_col: str) -> Column:
    """Check whether the fixes in two struct columns are close enough in time to be compared."""
    return (
        F.abs(col(f"{left_col}.event_ms") - col(f"{right_col}.event_ms"))
        <= STALE_POSITION_MS
    )


def _is_sighting() -> Column:
    seq = col("a.seq")
    return (seq > col("b.seq")) & (seq < col("b.until")) & is_fresh("a", "b")


def _explode_to_blocks(
    df: DataFrame, after_seq: ColumnOrName, before_seq: ColumnOrName
) -> DataFrame:
    """Replicate each row to every ``block`` with a sequence number strictly between the bounds."""
    first_seq = as_column(after_seq) + 1
    last_seq = as_column(before_seq) - 1
    block_size = col("block_size")
    blocks = sequence(
        int_divide(first_seq, block_size), int_divide(last_seq, block_size)
    )
    return df.where(first_seq <= last_seq).withColumn("block", explode(blocks))


def _number_fixes_by_route(
    fixes: DataFrame, order_by: Sequence[str], profile: RouteProfile
) -> Timeline:
    """Add ``seq``, the row number within each route, and return a timeline by route and bus."""
    bus_key = ["route_id", "bus_id"]
    route_timeline = Timeline.of(fixes, ["route_id"], order_by, profile.hot)
    hot_buses = route_timeline.hot_within(bus_key)
    numbered = route_timeline.scan(seq=RowNumber()).rows
    return Timeline.of(
        materialize(numbered) if hot_buses else numbered, bus_key, ["seq"], hot_buses
    )


def _link_consecutive_fixes(bus_timeline: Timeline, profile: RouteProfile) -> DataFrame:
    sizes = profile.sizes.select(
        "route_id",
        (col("buses") * _BLOCK_FIXES_PER_BUS + 1).alias("block_size"),
        (col("fixes") + 1).alias("end_seq"),
    )
    linked = bus_timeline.scan(
        until=Lead("seq"), next=Lead(struct("event_ms", "lat", "lon"))
    )
    return materialize(
        join_aggregate(linked.rows, sizes, ["route_id"])
        .withColumn("until", coalesce("until", "end_seq"))
        .withColumn("block", int_divide("seq", col("block_size")))
    )


@dataclass(frozen=True)
class RouteTracks:
    """Fixes numbered by ``seq`` within their route, each valid up to sequence number ``until``.

    ``next`` is the same bus's next fix on the route, if any. A sighting has ``route_id``, the
    observing fix in struct ``a`` and the other bus's last known position in struct ``b``. Only
    fresh sightings are returned, and only for fixes that match ``observe``; the other fixes serve
    only as last known positions.
    """

    fixes: DataFrame
    observe: Column
    hot_buses: HotKeys

    @classmethod
    def in_arrival_order(
        cls, fixes: DataFrame, known_positions: DataFrame | None = None
    ) -> "RouteTracks":
        """Order fixes by arrival, as in a streaming job, placing ``known_positions`` first."""
        all_fixes = fixes.select(*FIX_COLUMNS, lit(1).alias("is_new"))
        if known_positions is not None:
            all_fixes = all_fixes.unionByName(
                known_positions.withColumn("is_new", lit(0))
            )
        profile = RouteProfile.of(all_fixes)
        bus_timeline = _number_fixes_by_route(all_fixes, ["is_new", "msg_id"], profile)
        return cls(
            _link_consecutive_fixes(bus_timeline, profile),
            col("is_new") == 1,
            bus_timeline.hot,
        )

    @classmethod
    def in_event_order(cls, fixes: DataFrame) -> "RouteTracks":
        """Order fixes by event time, deduplicating to the latest arrival per bus and timestamp."""
        profile = RouteProfile.of(fixes)
        bus_timeline = (
            _number_fixes_by_route(
                fixes.select(*FIX_COLUMNS), ["event_ms", "msg_id"], profile
            )
            .scan(next_ms=Lead("event_ms"))
            .where(~col("event_ms").eqNullSafe(col("next_ms")))
        )
        return cls(
            _link_consecutive_fixes(bus_timeline, profile), lit(True), bus_timeline.hot
        )

    def route_sizes(self) -> DataFrame:
        return (
            self.fixes.where(isnull("next"))
            .select("route_id", *ROUTE_SIZE_COLUMNS)
            .distinct()
        )

    def sightings(self) -> DataFrame:
        """Return all sightings, regardless of distance."""
        observers = self._observers().select(
            *_BLOCK_KEY, struct(*_DETAIL_COLUMNS).alias("a")
        )
        positions = self._standing().select(
            *_BLOCK_KEY, struct(*_DETAIL_COLUMNS).alias("b")
        )
        return observers.join(positions.hint("merge"), _BLOCK_KEY).where(_is_sighting())

    def sightings_within(self, radius_m: int) -> DataFrame:
        """Return sightings within ``radius_m``, with ``distance_m``, never comparing distant buses."""
        return proximity_join(
            self._observers(), self._standing(), _BLOCK_KEY, radius_m, _is_sighting()
        )

    def sightings_during(self, intervals: DataFrame) -> DataFrame:
        """Join each interval to the sightings between its ``bus_a`` and ``bus_b``.

        An interval covers the sequence numbers strictly between ``after`` and ``before``, and must
        include its route's ``block_size``.
        """
        interval_blocks = (
            _explode_to_blocks(intervals, "after", "before")
            .withColumn("bus_id", explode(array("bus_a", "bus_b")))
            .withColumn("other_bus_id", coalesce(nullif("bus_a", "bus_id"), "bus_b"))
        )
        details = struct(*_DETAIL_COLUMNS)
        observers = self._observers().select(*_BLOCK_KEY, "bus_id", details.alias("a"))
        positions = self._standing().select(
            *_BLOCK_KEY, col("bus_id").alias("other_bus_id"), details.alias("b")
        )
        seq = col("a.seq")
        return (
            observers.join(interval_blocks.hint("merge"), [*_BLOCK_KEY, "bus_id"])
            .where((seq > col("after")) & (seq < col("before")))
            .join(positions.hint("merge"), [*_BLOCK_KEY, "other_bus_id"])
            .where(_is_sighting())
        )

    def _observers(self) -> DataFrame:
        return self.fixes.where(self.observe).select(*_BLOCK_KEY, *_DETAIL_COLUMNS)

    def _standing(self) -> DataFrame:
        return _explode_to_blocks(self.fixes, "seq", "until").select(
            *_BLOCK_KEY, *_DETAIL_COLUMNS
        )


def bus_pair_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fix's distance to the last known position of every other bus on its route.

    "Last known" follows arrival order. Positions more than ten minutes from the fix are excluded.
    """
    tracks = RouteTracks.in_arrival_order(read_valid(spark, data_dir, BUSES))
    bus_id_cols = "a.bus_id", "b.bus_id"
    observations = tracks.sightings().select(
        "a.msg_id",
        col("b.bus_id").alias("other_bus_id"),
        "route_id",
        "a.bus_id",
        col("b.msg_id").alias("other_msg_id"),
        concat_ws("_", least(*bus_id_cols), greatest(*bus_id_cols)).alias("pair_key"),
        (col("a.event_ms") - col("b.event_ms")).alias("age_ms"),
        distance_m(place("a"), place("b")).alias("distance_m"),
    )
    return observations.withColumn("is_near", col("distance_m") < NEAR_M)
