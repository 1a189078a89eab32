"""Helpers for partitioning state tables by key hash bucket and by day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from civiscope.functions.columns import ColumnOrName
from civiscope.functions.times import DAY_MS, period_index

KEY_BUCKETS = 4

# Clamp days to 1970-2069 so that faulty clocks cannot create an unbounded number of partitions.
_MAX_EPOCH_DAY = 36_524


def bucket_partition(key: ColumnOrName) -> Column:
    return pmod(xxhash64(key), lit(KEY_BUCKETS)).cast("string")


def day_partition(prefix: Column, time_ms: ColumnOrName) -> Column:
    day = least(greatest(period_index(time_ms, DAY_MS), lit(0)), lit(_MAX_EPOCH_DAY))
    return concat_ws("@", prefix, day)


def to_epoch_day(time_ms: int) -> int:
    """Return the clamped epoch day that :func:`day_partition` uses for a timestamp."""
    return min(max(time_ms // DAY_MS, 0), _MAX_EPOCH_DAY)


def parse_partition_day(partition_name: str) -> int | None:
    _, separator, day = partition_name.partition("@")
    return int(day) if separator else None


def collect_partitions(df: DataFrame, *partition_exprs: Column) -> set[str]:
    """Collect the distinct partition names that the expressions produce across all rows."""
    return {
        name
        for (name,) in df.select(explode(array(*partition_exprs))).distinct().collect()
    }


def get_expired_partitions(partitions: set[str], cutoff_ms: int | None) -> set[str]:
    """Return the daily partitions before the cutoff's day, or an empty set without a cutoff."""
    if cutoff_ms is None:
        return set()
    return {
        name
        for name in partitions
        if parse_partition_day(name) in range(to_epoch_day(cutoff_ms))
    }
