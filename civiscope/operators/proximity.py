"""Grid-based spatial join that finds nearby rows without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
)

from civiscope.functions.columns import row_count
from civiscope.functions.geo import (
    METRES_PER_DEGREE,
    cube_id,
    distance_m,
    to_ecef,
    place,
)
from civiscope.storage.workspace import materialize

# Wider cells reduce row replication but produce more candidate pairs to filter.
_RADII_PER_CELL = 3
_RIGHT_ROWS_PER_SALT = 128
_AXES = ("_x", "_y", "_z")


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def proximity_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    radius_m: int,
    condition: Column,
    may_be_dense: bool = False,
) -> DataFrame:
    """Join rows with equal keys whose ``lat``/``lon`` positions are less than ``radius_m`` apart.

    The result has the keys, both rows as structs ``a`` and ``b``, and ``distance_m``. Distances are
    computed only for pairs that satisfy ``condition``. Each right row is assigned to one grid cell
    and each left row is replicated to the few cells in range, so an equi-join yields each pair
    once. If ``may_be_dense`` is set, right rows are counted first and dense cells are salted.
    """
    cell_size_m = radius_m * _RADII_PER_CELL
    cell_id = cube_id(*(floor(coord_m / cell_size_m) for coord_m in to_ecef(place())))
    right_cells = right.select(
        cell_id.alias("_cell"), *keys, _non_key_struct(right, keys).alias("b")
    )

    a, b = place("a"), place("b")
    left_cells = left.select(*keys, _non_key_struct(left, keys).alias("a"))
    for axis, coord_m in zip(_AXES, to_ecef(a)):
        min_cell, max_cell = (
            floor((coord_m + offset) / cell_size_m) for offset in (-radius_m, radius_m)
        )
        left_cells = left_cells.withColumn(axis, explode(sequence(min_cell, max_cell)))
    left_cells = left_cells.withColumn("_cell", cube_id(*_AXES))
    join_keys = ["_cell", *keys]
    if may_be_dense:
        left_cells, right_cells, join_keys = _salt_dense_cells(
            left_cells, right_cells, join_keys
        )

    distance = distance_m(a, b)
    in_lat_range = F.abs(a.lat - b.lat) <= (radius_m + 1) / METRES_PER_DEGREE
    return (
        left_cells.join(right_cells.hint("merge"), join_keys)
        .where(condition & in_lat_range & (distance < radius_m))
        .select(*keys, "a", "b", distance.alias("distance_m"))
    )


def _salt_dense_cells(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt dense cells and return both sides with the updated join keys.

    Right rows are hashed to one salt and left rows are replicated to every salt. Dense cells are
    small in bytes but expensive to join, so the partition count is set here instead of by AQE.
    """
    salt_counts = right.groupBy(*join_keys).agg(
        ceil(row_count() / _RIGHT_ROWS_PER_SALT).alias("_salts")
    )
    dense_cells = materialize(salt_counts.where(col("_salts") > 1))
    if dense_cells.isEmpty():
        return left, right, join_keys
    num_salts = coalesce("_salts", lit(1))
    salted_keys = [*join_keys, "_salt"]
    num_partitions = int(right.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(dense_cells, join_keys, "left")
            .withColumn("_salt", salt)
            .repartition(num_partitions, *salted_keys)
        )

    all_salts = explode(sequence(lit(0), num_salts - 1))
    hash_salt = pmod(F.hash("b"), num_salts)
    return add_salt(left, all_salts), add_salt(right, hash_salt), salted_keys
