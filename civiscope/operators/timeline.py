"""Skew-aware window functions that distribute each hot key across multiple tasks.

A plain ``PARTITION BY device ORDER BY time`` sorts a device's whole history in a single task.
Here the rows of hot keys are checkpointed once and split into slices that are windowed in
parallel. One summary row per slice then carries state to the preceding or following slices. All
other keys use a regular window. Chained steps share one shuffle and one sort, and none of them
rereads the input.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, struct

from civiscope.operators.ranking import deduplicate_by_arrival
from civiscope.operators.scans import Scan
from civiscope.operators.skew import HotKeys, Slices
from civiscope.storage.workspace import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered within each key.

    Keys must not be null. Order columns must be numeric, not null, and unique within a key.
    """

    _ordinary: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotKeys
    _sliced: DataFrame | None = None
    _has_oversized_tie: bool = False
    _is_shuffled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> "Timeline":
        """Build a timeline from ``df``. Provide ``hot_keys`` if known to skip hot key detection."""
        if hot_keys is None:
            hot_keys = HotKeys.find(df, keys)
        timeline = cls(df, tuple(keys), tuple(order_cols), hot_keys)
        if not hot_keys:
            return timeline
        hot_rows = materialize(df.where(hot_keys.has_row()))
        slices = Slices.sample(hot_rows, hot_keys, order_cols)
        return replace(
            timeline,
            _ordinary=df.where(~hot_keys.has_row()),
            _sliced=slices.number(hot_rows, _SLICE_COLUMN),
            _has_oversized_tie=slices.has_oversized_tie,
        )

    @classmethod
    def of_all(cls, df: DataFrame, order_cols: Sequence[str]) -> "Timeline":
        """Order summary rows globally using a constant key, sliced like any other hot key."""
        return cls.of(df.withColumn("_all", lit(True)), ["_all"], order_cols)

    @classmethod
    def of_events(cls, df: DataFrame, *keys: str) -> "Timeline":
        """Order rows by ``event_ms`` and deduplicate, keeping the last arrival per key and time."""
        timeline = cls.of(df, keys, ["event_ms"])
        ordinary = deduplicate_by_arrival(
            timeline._ordinary.repartition(*keys), [*keys, "event_ms"]
        )
        sliced = timeline._sliced
        slice_keys = [*keys, _SLICE_COLUMN]
        # Deduplication and windowing share a shuffle, unless heavy duplication would skew it.
        if timeline._has_oversized_tie:
            sliced = deduplicate_by_arrival(
                sliced, [*slice_keys, "event_ms"]
            ).repartition(*slice_keys)
        elif timeline.hot:
            sliced = deduplicate_by_arrival(
                sliced.repartition(*slice_keys), [*slice_keys, "event_ms"]
            )
        return replace(timeline, _ordinary=ordinary, _sliced=sliced, _is_shuffled=True)

    @property
    def rows(self) -> DataFrame:
        return (
            self._ordinary.unionByName(self._sliced.drop(_SLICE_COLUMN))
            if self.hot
            else self._ordinary
        )

    def hot_within(self, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys for a finer grouping without rereading the input."""
        return self.hot.narrowed(self._sliced, keys)

    def with_columns(self, **columns: Column) -> "Timeline":
        return self._changed(lambda df, _: df.withColumns(columns))

    def where(self, condition: Column) -> "Timeline":
        """Filter rows. Subsequent window functions see only the remaining rows."""
        return self._changed(lambda df, _: df.where(condition))

    def keyed_by(self, *keys: str) -> "Timeline":
        """Subdivide the original keys into consecutive periods, or restore the original keys."""
        return replace(self._shuffled(), keys=keys)

    def scan(self, **scans: Scan) -> "Timeline":
        """Add one column per window function."""
        timeline = self._shuffled() if self.hot else replace(self, _is_shuffled=True)
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {name: scan.over(window) for name, scan in scans.items()}
        sliced = timeline._scanned_in_slices(scans) if self.hot else None
        return replace(
            timeline, _ordinary=timeline._ordinary.withColumns(columns), _sliced=sliced
        )

    def _changed(
        self, transform: Callable[[DataFrame, list[str]], DataFrame]
    ) -> "Timeline":
        """Apply ``transform(df, partition_cols)`` to both the unsliced and the sliced rows."""
        sliced = (
            transform(self._sliced, [*self.keys, _SLICE_COLUMN]) if self.hot else None
        )
        return replace(
            self, _ordinary=transform(self._ordinary, list(self.keys)), _sliced=sliced
        )

    def _shuffled(self) -> "Timeline":
        """Repartition once, or Spark would reuse any partitioning by key and colocate its slices."""
        if self._is_shuffled:
            return self
        shuffled = self._changed(
            lambda df, partition_cols: df.repartition(*partition_cols)
        )
        return replace(shuffled, _is_shuffled=True)

    def _scanned_in_slices(self, scans: Mapping[str, Scan]) -> DataFrame:
        """Evaluate window functions per slice, broadcasting the state carried between slices.

        At most two rows cross each boundary, and :class:`HotKeys` limits the number of boundaries.
        """
        slice_keys = [*self.keys, _SLICE_COLUMN]
        position = struct(*self.order)
        carry_scans = {f"_carry_{name}": scan for name, scan in scans.items()}
        carry_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_df = materialize(
            self._sliced.groupBy(*slice_keys)
            .agg(
                *(
                    scan.summary(position).alias(name)
                    for name, scan in carry_scans.items()
                )
            )
            .withColumns(
                {
                    name: scan.carry(name, carry_window)
                    for name, scan in carry_scans.items()
                }
            )
            .dropna(how="all", subset=list(carry_scans))
        )
        window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        columns = {
            name: scan.over_slice(window, col(f"_carry_{name}"))
            for name, scan in scans.items()
        }
        joined = self._sliced.join(broadcast(carry_df), slice_keys, "left")
        return joined.withColumns(columns).drop(*carry_scans)
