"""Exact medians for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median

from civiscope.operators.frames import join_aggregate
from civiscope.operators.scans import RunningSum
from civiscope.operators.skew import split_off_large_groups
from civiscope.operators.timeline import Timeline
from civiscope.storage.workspace import materialize


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, str],
    aggregates: Sequence[Column],
    known_small: bool = False,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` along with exact medians.

    ``medians`` maps output names to input columns, whose values must be finite and non-null.
    Spark's ``median`` holds a group's distinct values in one task's memory. Unless ``known_small``
    is set, large groups are detected and use a distributed cumulative histogram instead.
    """
    small_groups, large_groups = (
        (df, None) if known_small else split_off_large_groups(df, keys)
    )
    median_exprs = [median(column).alias(name) for name, column in medians.items()]
    small_agg = small_groups.groupBy(*keys).agg(*aggregates, *median_exprs)
    if large_groups is None:
        return small_agg
    large_agg = large_groups.groupBy(*keys).agg(*aggregates)
    for name, column in medians.items():
        large_agg = large_agg.join(
            _histogram_median(large_groups, keys, column, name), list(keys)
        )
    return small_agg.unionByName(large_agg)


def _histogram_median(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    histogram = materialize(df.groupBy(*keys, col(column).alias("value")).count())
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias("total"))
    running_count = col("through")
    total = col("total")
    is_median_bin = (running_count * 2 >= total) & (
        (running_count - col("count")) * 2 <= total
    )
    cumulative = (
        Timeline.of(histogram, keys, ["value"]).scan(through=RunningSum("count")).rows
    )
    median_bins = join_aggregate(cumulative, totals, keys).where(is_median_bin)
    return median_bins.groupBy(*keys).agg(avg("value").alias(name))
