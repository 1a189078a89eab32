"""Throttle a sequence of rows so that consecutive retained rows are a minimum interval apart.

Each decision depends on the previous one, so this cannot be expressed as a window function.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from civiscope.operators.frames import union_by_name
from civiscope.operators.ranking import first_per_key
from civiscope.operators.scans import LastNonNull, RunningMax
from civiscope.operators.skew import split_off_large_groups
from civiscope.operators.timeline import Timeline
from civiscope.storage.workspace import materialize


def throttle_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    gap_ms: int,
    known_small: bool = False,
) -> DataFrame:
    """Keep each key's first row, then each next row whose ``event_ms`` is at least ``gap_ms`` later.

    ``since_ms`` is the time of the previous retained row, or null for the first. ``order_col`` need
    not follow ``event_ms``. Small groups are processed in memory. Unless ``known_small`` is set,
    large groups are detected and processed with distributed pointer doubling instead.
    """
    small_df, large_df = (df, None) if known_small else split_off_large_groups(df, keys)
    throttled = _throttle_in_memory(small_df, keys, order_col, gap_ms)
    return (
        throttled
        if large_df is None
        else throttled.unionByName(
            _throttle_by_pointer_doubling(large_df, keys, order_col, gap_ms)
        )
    )


def _throttle_in_memory(
    df: DataFrame, keys: Sequence[str], order_col: str, gap_ms: int
) -> DataFrame:
    def make_entry(item: Column, since_ms: Column) -> Column:
        return struct(item.alias("item"), since_ms.alias("since_ms"))

    def append_if_eligible(acc: Column, item: Column) -> Column:
        latest_ms = element_at(acc, -1)["item"]["event_ms"]
        is_eligible = item["event_ms"] - latest_ms >= gap_ms
        return when(
            is_eligible, array_append(acc, make_entry(item, latest_ms))
        ).otherwise(acc)

    fields = [
        order_col,
        *(name for name in df.columns if name not in (*keys, order_col)),
    ]
    initial = array(make_entry(get("items", 0), lit(None).cast("bigint")))
    return (
        df.groupBy(*keys)
        .agg(sort_array(collect_list(struct(*fields))).alias("items"))
        .select(*keys, inline(aggregate("items", initial, append_if_eligible)))
        .select(*keys, "item.*", "since_ms")
    )


def _throttle_by_pointer_doubling(
    df: DataFrame, keys: Sequence[str], order_col: str, gap_ms: int
) -> DataFrame:
    """Follow successor pointers from each key's first row, doubling the jump every iteration."""
    # Only the first row to reach each new maximum event time can be retained.
    running_max_rows = (
        Timeline.of(df, keys, [order_col])
        .scan(latest_ms=RunningMax("event_ms"))
        .rows.where(col("event_ms") == col("latest_ms"))
        .drop("latest_ms")
    )
    join_keys = [*keys, "event_ms"]
    candidates = materialize(first_per_key(running_max_rows, join_keys, order_col))
    successors = materialize(
        _find_next_eligible_times(candidates.select(*join_keys), keys, gap_ms)
    )
    starts = candidates.groupBy(*keys).agg(F.min("event_ms").alias("event_ms"))

    def follow_pointers(pointers: DataFrame) -> DataFrame:
        return pointers.select(
            *keys, col("event_ms").alias("since_ms"), col("next_ms").alias("event_ms")
        )

    visited, pointers = starts, successors
    while not pointers.isEmpty():
        newly_visited = follow_pointers(visited.join(pointers, join_keys)).select(
            *join_keys
        )
        visited = materialize(
            visited.unionByName(newly_visited).repartition(*join_keys)
        )
        two_hops = follow_pointers(pointers).join(pointers, join_keys)
        pointers = materialize(
            two_hops.select(*keys, col("since_ms").alias("event_ms"), "next_ms")
        )
    return candidates.join(
        union_by_name([follow_pointers(visited.join(successors, join_keys)), starts]),
        join_keys,
    )


def _find_next_eligible_times(
    times: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """For each ``event_ms``, find the key's earliest time that is at least ``gap_ms`` later."""
    event_ms = col("event_ms")
    is_probe = col("is_probe")
    with_probes = times.withColumn("is_probe", explode(lit([0, 1])))
    with_sort_key = with_probes.withColumn("backwards", -(event_ms + is_probe * gap_ms))
    return (
        Timeline.of(with_sort_key, keys, ["backwards", "is_probe"])
        .scan(next_ms=LastNonNull(when(is_probe == 0, event_ms)))
        .rows.where((is_probe == 1) & isnotnull("next_ms"))
        .select(*keys, "event_ms", "next_ms")
    )
