"""Running aggregates in arrival order for data concentrated in a few keys."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, percentile_approx, shiftright

from civiscope.functions.columns import row_count
from civiscope.operators.scans import Lag, RunningMax
from civiscope.operators.timeline import Timeline
from civiscope.storage.workspace import materialize

_QUANTILES = 100


def arrival_block(df: DataFrame, rows_per_block: int) -> Column:
    """Bucket ``msg_id`` into equal-width blocks, with about ``rows_per_block`` in the densest.

    Ids may be counters or timestamps, so their density is estimated from the data.
    """
    probabilities = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    count, quantiles = df.agg(
        row_count(), percentile_approx("msg_id", probabilities)
    ).first()
    min_gap = min((b - a for a, b in pairwise(quantiles or ()) if a < b), default=1)
    block_width = min_gap * _QUANTILES * rows_per_block // max(count, _QUANTILES)
    return shiftright("msg_id", min(max(block_width.bit_length() - 1, 0), 63))


def with_running_max(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str] = (),
    rows_per_block: int = 50_000,
) -> DataFrame:
    """Add column ``name`` with the running maximum of ``value`` per key, ordered by ``msg_id``.

    Rows are sorted only within id blocks. One summary row per block propagates the maximum to
    later blocks.
    """
    block_keys = [*keys, "_block"]
    bucketed = df.withColumn("_block", arrival_block(df, rows_per_block))
    block_max = materialize(
        bucketed.groupBy(*block_keys).agg(F.max(value).alias("_greatest"))
    )
    timeline = (
        Timeline.of(block_max, keys, ["_block"])
        if keys
        else Timeline.of_all(block_max, block_keys)
    )
    preceding_max = timeline.scan(_reached=RunningMax("_greatest")).scan(
        _earlier=Lag("_reached")
    )
    local_running_max = RunningMax(value).over(
        Window.partitionBy(*block_keys).orderBy("msg_id")
    )
    joined = bucketed.join(
        preceding_max.rows.select(*block_keys, "_earlier"), block_keys
    )
    return joined.select(
        *df.columns, greatest(local_running_max, "_earlier").alias(name)
    )
