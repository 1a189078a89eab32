"""Referential integrity checks between device feeds and manually maintained lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, when

from civiscope.feeds import AIR, BUSES, TRAFFIC
from civiscope.functions.columns import ColumnOrName, as_column, is_non_empty
from civiscope.functions.text import trim_whitespace
from civiscope.operators.frames import union_by_name
from civiscope.sources.history import ROUTE_SCHEDULE, ZONE_PROFILE, read_table


def unmapped_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route and zone ids that are missing from the lookup tables or unused by the feeds."""

    def read_keys(
        table: str, kind: str, ref_id: ColumnOrName, marker_column: str
    ) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            lit(kind).alias("kind"), as_column(ref_id).alias("ref_id"), marker_column
        )

    sources = [
        read_keys(BUSES.table, "route", "route_id", "arrived_at"),
        read_keys(AIR.table, "zone", "zone_id", "arrived_at"),
        read_keys(TRAFFIC.table, "zone", "zone_id", "arrived_at"),
        read_keys(ROUTE_SCHEDULE, "route", trim_whitespace("route_id"), "line_no"),
        read_keys(ZONE_PROFILE, "zone", "zone_id", "line_no"),
    ]
    message_count = count("arrived_at")
    lookup_count = count("line_no")
    return (
        union_by_name(sources)
        .where(is_non_empty("ref_id"))
        .groupBy("kind", "ref_id")
        .agg(
            when(lookup_count == 0, "UNMAPPED")
            .when(message_count == 0, "UNUSED")
            .alias("problem"),
            message_count.alias("messages"),
            lookup_count.alias("listed_lines"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where(isnotnull("problem"))
    )
