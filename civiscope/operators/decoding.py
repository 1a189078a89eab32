"""Decode JSON messages into typed rows and encode rows as JSON."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from civiscope.feeds import Feed
from civiscope.functions import json_values
from civiscope.functions.columns import as_column, finite
from civiscope.functions.times import valid_epoch_ms
from civiscope.operators.frames import with_columns_once


def json_object_type(fields: Mapping[str, str]) -> str:
    """Return the SQL type for a JSON object with these fields. Extra JSON fields are ignored."""
    return f"STRUCT<{', '.join(f'`{name}`: {sql_type}' for name, sql_type in fields.items())}>"


def parse_payloads(messages: DataFrame, body_type: str) -> DataFrame:
    """Parse each payload into a struct or map ``body``, null if it is not a single JSON object.

    A field that does not match its declared type becomes null without affecting other fields.
    STRING fields accept any JSON value as text.
    """
    return with_columns_once(
        messages, {"body": json_values.parse("payload", body_type)}
    )


def decode(messages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the feeds' history table columns and a ``decoded`` flag for successfully parsed payloads.

    Fields with the wrong JSON type become null. So do epoch values outside the timestamp range,
    which could otherwise fail a streaming job.
    """
    fields = {
        column: field_spec
        for feed in feeds
        for column, field_spec in feed.fields.items()
    }
    # Parse text as VARIANT, because STRING would also accept numbers and objects.
    parse_types = {
        name: "VARIANT" if sql_type == "STRING" else sql_type
        for name, sql_type in fields.values()
    }
    converters = {"STRING": json_values.string, "DOUBLE": finite, "INT": as_column}
    columns = {
        column: converters[sql_type](col(f"body.{name}"))
        for column, (name, sql_type) in fields.items()
        if column != "event_ms"
    }
    columns |= {
        "event_ms": valid_epoch_ms("body.timestamp"),
        "decoded": isnotnull("body"),
    }
    return with_columns_once(
        parse_payloads(messages, json_object_type(parse_types)), columns
    ).drop("body")


def encoded(feed: Feed) -> Column:
    """Serialize a row of the feed's history table as a JSON message."""
    fields = (col(column).alias(field) for column, (field, _) in feed.fields.items())
    return json_values.to_json_object(*fields)


def by_topic(
    topic_col: str, feeds: Sequence[Feed], get_value: Callable[[Feed], Column]
) -> Column:
    """Select a feed's value by ``topic_col``. Unknown topics use ``otherwise`` if set, or null."""
    first_feed, *other_feeds = feeds
    case_expr = when(col(topic_col) == first_feed.topic, get_value(first_feed))
    for feed in other_feeds:
        case_expr = case_expr.when(col(topic_col) == feed.topic, get_value(feed))
    return case_expr
