"""Load the route schedule as a lookup table and use it to enrich bus positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from civiscope.functions import json_values
from civiscope.functions.columns import is_non_empty, row_count
from civiscope.functions.text import minute_of_day, trim_whitespace
from civiscope.operators.decoding import json_object_type, parse_payloads
from civiscope.operators.joins import Lookup
from civiscope.sources.history import ROUTE_SCHEDULE, table_path
from civiscope.sources.lookups import SCHEDULE_COLUMNS, read_schedule_lines

# Default values for positions whose route is missing from the schedule.
UNMAPPED_ROUTE_DEFAULTS = {
    "route_name": "UNKNOWN_ROUTE",
    "terminal": "UNKNOWN",
    "scheduled_arrival_time": "00:00",
    "enrichment_status": "UNMAPPED_ROUTE",
}


def clean_schedule(raw_schedule: DataFrame) -> DataFrame:
    """Trim values and deduplicate by route, keeping the last row even if it has blank fields."""
    record = struct("line_no", "route_name", "terminal", "scheduled_arrival_time")
    return (
        raw_schedule.withColumns(
            {name: trim_whitespace(name) for name in SCHEDULE_COLUMNS}
        )
        .where(is_non_empty("route_id"))
        .groupBy("route_id")
        .agg(
            max_by(record, "line_no").alias("line"),
            (row_count() - 1).alias("replaced_lines"),
        )
        .select(
            "route_id",
            "line.*",
            minute_of_day("line.scheduled_arrival_time").alias("arrival_minute"),
            "replaced_lines",
        )
    )


def route_schedule_load(
    spark: SparkSession, data_dir: str, schedule: str | None = None
) -> DataFrame:
    """Load the manually maintained schedule as a clean lookup table with one row per route.

    ``schedule`` is an optional CSV path to read instead of the stored table. The file must exist.
    """
    path = schedule or table_path(data_dir, ROUTE_SCHEDULE)
    return clean_schedule(read_schedule_lines(spark, path))


def enrich_positions(messages: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add route attributes to bus messages, both as columns and in the JSON payload.

    Supports batch and streaming DataFrames. Original payload fields are preserved unless a route
    attribute overwrites them. Payloads that fail to parse (``decoded`` is false) are unchanged.
    """
    field_types = {
        "bus_id": "STRING",
        "route_id": "STRING",
        **dict.fromkeys(UNMAPPED_ROUTE_DEFAULTS, "VARIANT"),
    }
    positions = parse_payloads(messages, json_object_type(field_types)).select(
        *messages.columns,
        "body.bus_id",
        "body.route_id",
        isnotnull("body").alias("decoded"),
        coalesce(*(f"body.{name}" for name in UNMAPPED_ROUTE_DEFAULTS))
        .isNotNull()
        .alias("clashes"),
    )
    routes = schedule.withColumn("enrichment_status", lit("SUCCESS")).select(
        "route_id", struct(*UNMAPPED_ROUTE_DEFAULTS).alias("route")
    )
    route_cols = {
        name: when(isnull("route"), default).otherwise(col(f"route.{name}"))
        for name, default in UNMAPPED_ROUTE_DEFAULTS.items()
    }
    payload = col("payload")
    enriched_payload = json_values.with_members(payload, route_cols, col("clashes"))
    return (
        Lookup.of(routes, "route_id")
        .join(positions, "left", spread_by="msg_id")
        .withColumns(
            {
                **route_cols,
                "payload": when(col("decoded"), enriched_payload).otherwise(payload),
            }
        )
        .drop("route", "clashes")
    )
