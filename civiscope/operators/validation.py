"""Validate raw messages against feed constraints and route failures to the dead-letter topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    isnull,
    lit,
    when,
)

from civiscope.feeds import DEAD_LETTER_TOPIC, FEEDS, Feed, RangeConstraint
from civiscope.functions import json_values
from civiscope.functions.columns import is_non_empty
from civiscope.functions.times import arrived_ms
from civiscope.operators.decoding import by_topic, json_object_type, parse_payloads
from civiscope.operators.frames import with_columns_once

MALFORMED = "Malformed JSON"
REASON_SEPARATOR = "; "


def _parse_for_validation(messages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse payloads into ``body``. IDs and timestamps only need to be present, in any type."""
    fields = {
        **{name: "STRING" for feed in feeds for name in (feed.device, feed.area_field)},
        **{constraint.field: "DOUBLE" for feed in feeds for constraint in feed.limits},
        "timestamp": "STRING",
    }
    return parse_payloads(messages, json_object_type(fields))


def _range_error(constraint: RangeConstraint) -> Column:
    """Return the error message for a range constraint, or null if it is satisfied.

    The payload is only parsed again if the field is not a JSON number within bounds.
    """
    number = json_number = col(f"body.{constraint.field}")
    text = json_values.field_text("payload", constraint.field)
    if constraint.may_be_quoted:
        number = coalesce(json_number, json_values.parse_decimal(text))
    error = when(
        constraint.holds(number.try_cast("bigint") if constraint.truncated else number),
        None,
    )
    if constraint.when_null:
        error = error.when(text.isNull(), constraint.when_null)
    if constraint.when_not_number:
        error = error.when(number.isNull(), constraint.when_not_number)
    raw_text = json_values.raw_field_text("payload", constraint.field, json_number)
    return error.otherwise(
        format_string(constraint.refusal, coalesce(raw_text, lit("None")))
    )


def _field_errors(feed: Feed) -> dict[str, Column]:
    """Map each validated field to its error message (null if valid), in reporting order."""
    missing_ids = {
        field: when(is_non_empty(f"body.{field}"), None).otherwise(f"Missing {field}")
        for field in (feed.device, feed.area_field)
    }
    return {
        **missing_ids,
        "timestamp": when(isnull("body.timestamp"), "Missing timestamp"),
        **{constraint.field: _range_error(constraint) for constraint in feed.limits},
    }


def _error_reason(feed: Feed) -> Column:
    reasons = concat_ws(REASON_SEPARATOR, *_field_errors(feed).values())
    return when(isnull("body"), MALFORMED).otherwise(reasons)


def get_failed_fields(messages: DataFrame) -> DataFrame:
    """Return ``topic``, ``device_id`` and the ``failed`` fields for each message of a known feed.

    If a message is not a JSON object, ``payload`` is its only failed field.
    """

    def get_failed_names(feed: Feed) -> Column:
        errors = _field_errors(feed).items()
        failed_names = array(
            *(when(error.isNotNull(), field) for field, error in errors)
        )
        return when(isnull("body"), lit(["payload"])).otherwise(
            array_compact(failed_names)
        )

    feed_messages = messages.where(col("topic").isin([feed.topic for feed in FEEDS]))
    device_id = by_topic("topic", FEEDS, lambda feed: col(f"body.{feed.device}"))
    return _parse_for_validation(feed_messages, FEEDS).select(
        "topic",
        device_id.alias("device_id"),
        by_topic("topic", FEEDS, get_failed_names).alias("failed"),
    )


def validate(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate each ``payload`` against the constraints of its ``topic``, in batch or streaming.

    ``error_reason`` lists all validation errors, or is null for a valid message. Topics outside
    ``feeds`` always pass. ``out_key`` is the output message key: the feed's key field for valid
    messages, and the device ID for invalid ones.
    """
    parsed = _parse_for_validation(messages, feeds)
    validated = with_columns_once(
        parsed, {"failures": by_topic("topic", feeds, _error_reason)}
    )
    has_failed = is_non_empty("failures")

    def get_output_key(feed: Feed) -> Column:
        body = col("body")
        return when(has_failed, body[feed.device]).otherwise(body[feed.key_field])

    return validated.select(
        *messages.columns,
        when(has_failed, col("failures")).alias("error_reason"),
        by_topic("topic", feeds, get_output_key)
        .otherwise(col("msg_key"))
        .alias("out_key"),
    )


def _dead_letter_payload() -> Column:
    """Build the dead-letter payload, using arrival time as failure time for identical replays."""
    escaped_payload = when(
        col("error_reason") == MALFORMED, json_values.to_json_string("payload")
    )
    original = concat(
        lit('"original_message":'), escaped_payload.otherwise(col("payload"))
    )
    details = json_values.to_json_object(
        "error_reason",
        arrived_ms().alias("timestamp_failed"),
        col("topic").alias("source_topic"),
    )
    return json_values.prepend_members(original, details)


def route_messages(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Route valid payloads unchanged to their own topic and invalid ones to the dead-letter topic.

    The result has the message log's columns, plus ``source_topic`` and ``error_reason``.
    """
    is_valid = isnull("error_reason")
    return validate(messages, feeds).select(
        "msg_id",
        "arrived_at",
        when(is_valid, col("topic")).otherwise(DEAD_LETTER_TOPIC).alias("topic"),
        "log_partition",
        "log_offset",
        col("out_key").alias("msg_key"),
        when(is_valid, col("payload"))
        .otherwise(_dead_letter_payload())
        .alias("payload"),
        col("topic").alias("source_topic"),
        "error_reason",
    )
