"""Detect keys that are too large for a single task or its memory, and split them into slices.

Sampling only affects how rows are partitioned. It never changes a result.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, from_json, get, lit, struct, xxhash64

from civiscope.functions.columns import is_true
from civiscope.storage.workspace import materialize

MIN_HOT_ROWS_SETTING = "spark.civiscope.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 25_000
IN_MEMORY_ROWS_SETTING = "spark.civiscope.maxInMemoryGroupRows"
DEFAULT_IN_MEMORY_ROWS = 250_000

# Slicing needs extra passes over the input, so only use it for keys larger than a partition.
_PARTITIONS_PER_HOT_KEY = 1.5
_SLICES_PER_HOT_KEY = 12
_MAX_PARTITIONS = 12_500
_SAMPLES_AT_LIMIT = 500
_SAMPLES_PER_SLICE = 10
_SEED = 7


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped to keep the list of slice boundaries small."""
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            or 0
        ),
        spark.sparkContext.defaultParallelism,
    )
    return min(num_partitions, _MAX_PARTITIONS)


def _get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def _get_max_in_memory_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(IN_MEMORY_ROWS_SETTING, str(DEFAULT_IN_MEMORY_ROWS)))


def _sample_fraction(limit: int) -> float:
    """Return the fraction needed to estimate a row count near ``limit`` within a few percent."""
    return min(1.0, _SAMPLES_AT_LIMIT / limit)


def split_off_large_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in a task's memory and larger groups (None if absent).

    The limit is a fixed number of rows, so any number of groups may exceed it.
    """
    limit = _get_max_in_memory_rows(df.sparkSession)
    fraction = _sample_fraction(limit)
    sample_counts = df.select(*keys).sample(fraction, _SEED).groupBy(*keys).count()
    large_keys = materialize(sample_counts.where(col("count") > limit * fraction))
    if large_keys.isEmpty():
        return df, None
    return df.join(large_keys, list(keys), "left_anti"), df.join(
        large_keys, list(keys), "left_semi"
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have more than ``row_limit`` rows. Falsy if there are none.

    The limit is a fixed fraction of the table: 1.5 shuffle partitions. The number of hot keys and
    slices is therefore bounded by cluster parallelism rather than data volume.
    ``all_fit_in_memory`` is true if :func:`split_off_large_groups` would find no large groups.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    row_limit: float
    all_fit_in_memory: bool

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample. This costs one pass over the key columns."""
        spark = df.sparkSession
        fraction = _sample_fraction(
            min(_get_min_hot_rows(spark), _get_max_in_memory_rows(spark))
        )
        return cls.of_sizes(
            df.select(*keys).sample(fraction, _SEED), keys, lit(1 / fraction)
        )

    @classmethod
    def of_sizes(
        cls, counts: DataFrame, keys: Sequence[str], weight: Column
    ) -> "HotKeys":
        """Detect hot keys from ``counts``, where each row represents ``weight`` source rows."""
        spark = counts.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        hashed = counts.select(xxhash64(*keys).alias("key"), weight.alias("size"))
        totals = hashed.rollup("key").agg(F.sum("size").alias("size"))
        sizes = dict(totals.orderBy(desc("size")).limit(num_partitions + 1).collect())
        skew_threshold = sizes.pop(None, 0) / num_partitions * _PARTITIONS_PER_HOT_KEY
        row_limit = max(_get_min_hot_rows(spark), skew_threshold)
        return cls(
            keys=tuple(keys),
            hashes=tuple(key for key, size in sizes.items() if size > row_limit),
            row_limit=row_limit,
            all_fit_in_memory=max(sizes.values(), default=0)
            <= _get_max_in_memory_rows(spark),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def narrowed(self, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys for an equal or finer grouping, skipping the pass if none are hot now.

        ``df`` only needs to contain the rows of the current hot keys.
        """
        if not self:
            return self
        hot_keys = HotKeys.find(df, keys)
        others_fit = (
            self.all_fit_in_memory
            or self.row_limit <= _get_max_in_memory_rows(df.sparkSession)
        )
        return replace(
            hot_keys, all_fit_in_memory=hot_keys.all_fit_in_memory and others_fit
        )

    def has_row(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return xxhash64(*self.keys).isin(*self.hashes)


@dataclass(frozen=True)
class Slices:
    """Range boundaries that split the ordered rows of hot keys into slices of similar size.

    The boundaries are sampled quantiles, so slices are balanced for any distribution over time.
    They are literals in the query plan, so a retried task sees the same slices.
    """

    _position: Column
    _position_type: str
    _cuts: list[Row]

    @classmethod
    def sample(
        cls, df: DataFrame, hot_keys: HotKeys, order_cols: Sequence[str]
    ) -> "Slices":
        """Sample slice boundaries from the numeric ``order_cols`` of the hot keys' rows."""
        position = struct(xxhash64(*hot_keys.keys).alias("_key"), *order_cols)
        positions = df.select(position.alias("position"))
        rows_per_slice = max(1, int(hot_keys.row_limit / _SLICES_PER_HOT_KEY))
        step = min(_SAMPLES_PER_SLICE, rows_per_slice)
        samples = sorted(
            row.position
            for row in positions.sample(step / rows_per_slice, _SEED).collect()
        )
        return cls(position, positions.dtypes[0][1], samples[step::step])

    @property
    def has_oversized_tie(self) -> bool:
        """Whether more rows share one sort key than fit in a slice. Ties cannot be split."""
        return len(set(self._cuts)) < len(self._cuts)

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a slice ID column called ``name`` that increases with each hot key's sort order.

        This is a binary search over the boundaries, unrolled into one projection per bit so that
        it stays within Spark codegen.
        """
        slice_id = col(name)
        position = col("_position")
        df = df.withColumns({"_position": self._position, name: lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = [
                boundary.asDict()
                for boundary in self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            ]
            midpoint_array = from_json(
                lit(json.dumps(midpoints)), f"array<{self._position_type}>"
            )
            in_upper_half = is_true(get(midpoint_array, slice_id) <= position)
            df = df.withColumn(name, slice_id * 2 + in_upper_half.cast("int"))
        return df.drop("_position")
