"""Window functions supported by :class:`~civiscope.operators.timeline.Timeline`.

Each defines a standard window expression and a form for keys split into slices: how to aggregate
one slice, combine the other slices' aggregates into a carry value, and apply it within the slice.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from civiscope.functions.columns import ColumnOrName, as_column


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class Scan(ABC):
    """Base class for window functions over ``value``."""

    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Apply the function over all ordered rows of a key."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of one slice that the other slices depend on."""

    @abstractmethod
    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from its key's ordered slice summaries."""

    @abstractmethod
    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        """Apply the function within one slice, using the ``carry`` value from other slices."""


class Lag(Scan):
    """The previous row's value, or null for a key's first row."""

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return lag(summary_col).over(summary_window)

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return call_function("lag", self.value, lit(1), carry).over(window)


class Lead(Scan):
    """The next row's value, or null for a key's last row."""

    def over(self, window: WindowSpec) -> Column:
        return lead(self.value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return lead(summary_col).over(summary_window)

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return call_function("lead", self.value, lit(1), carry).over(window)


class RunningSum(Scan):
    """The cumulative sum up to and including the current row. Values must not be null."""

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_frame(window))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(_preceding_frame(summary_window))

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return self.over(window) + zeroifnull(carry)


class RowNumber(RunningSum):
    """The 1-based row number within each key."""

    def __init__(self):
        super().__init__(lit(1))


class RunNumber(RunningSum):
    """The 1-based run number per key. A row starts a new run unless ``continues`` is true."""

    def __init__(self, continues: ColumnOrName):
        super().__init__(when(as_column(continues), 0).otherwise(1))


class RunningMax(Scan):
    """The maximum non-null value up to and including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(_cumulative_frame(window))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return F.max(summary_col).over(_preceding_frame(summary_window))

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return greatest(self.over(window), carry)


class RunningMin(Scan):
    """The minimum non-null value up to and including the current row."""

    def over(self, window: WindowSpec) -> Column:
        return F.min(self.value).over(_cumulative_frame(window))

    def summary(self, sort_key: Column) -> Column:
        return F.min(self.value)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return F.min(summary_col).over(_preceding_frame(summary_window))

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return least(self.over(window), carry)


class LastNonNull(Scan):
    """The last non-null value up to and including the current row (forward fill)."""

    def over(self, window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(_cumulative_frame(window))

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return last(summary_col, ignorenulls=True).over(
            _preceding_frame(summary_window)
        )

    def over_slice(self, window: WindowSpec, carry: Column) -> Column:
        return coalesce(self.over(window), carry)
