"""Joins that Spark does not offer in a skew-safe form."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from civiscope.operators.frames import union_by_name
from civiscope.operators.scans import LastNonNull
from civiscope.operators.timeline import Timeline
from civiscope.storage.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.civiscope.maxLookupBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_SALT_BUCKETS = 64


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    as_of_time: Column,
    name: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before ``as_of_time``.

    The match is added as struct column ``name``. Right rows are ordered by ``event_ms``, then
    ``msg_id``. Both sides are unioned into one timeline, so the work is linear in the row count,
    whereas a range join would be quadratic per key.
    """
    tagged_right = right.select(
        *keys,
        "msg_id",
        col("event_ms").alias("_at"),
        lit(0).alias("_is_probe"),
        struct("*").alias("_fact"),
    )
    tagged_left = left.withColumns({"_at": as_of_time, "_is_probe": lit(1)})
    return (
        Timeline.of(
            union_by_name([tagged_left, tagged_right]),
            keys,
            ["_at", "_is_probe", "msg_id"],
        )
        .scan(**{name: LastNonNull("_fact")})
        .rows.where(col("_is_probe") == 1)
        .select(*left.columns, name)
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table snapshot for stream-static joins.

    Streaming queries cannot rely on AQE, so the table size is measured once. A small table is
    broadcast. A larger one is replicated across salt buckets to distribute the rows of hot keys.
    """

    table: DataFrame
    key: str
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "Lookup":
        snapshot = materialize(table)
        size_bytes = (
            snapshot.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        )
        max_bytes = table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return cls(snapshot, key, size_bytes <= int(max_bytes))

    def join(self, df: DataFrame, how: str, spread_by: str) -> DataFrame:
        """Join ``df`` to the lookup table using an ``inner`` or ``left`` join.

        ``spread_by`` is hashed to derive the salt and can be any column that varies within a key.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.key, how)
        salted = df.withColumn("_salt", pmod(F.hash(spread_by), lit(_SALT_BUCKETS)))
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
        )
        return salted.join(replicated.hint("merge"), [self.key, "_salt"], how).drop(
            "_salt"
        )
