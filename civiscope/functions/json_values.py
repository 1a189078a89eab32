"""Strict JSON parsing and serialisation that distinguishes ``42``, ``42.0`` and ``"42"``.

Fields whose JSON type matters are declared as VARIANT, which preserves that type.
"""

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    get_json_object,
    length,
    lit,
    ltrim,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)

from civiscope.functions.columns import ColumnOrName, as_column, is_true

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_TO_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}
_JSON_WHITESPACE = " \t\r\n"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Randomised so that a producer cannot guess the key and craft a payload that escapes the envelope.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"

# JSON type by a value's first character, with strings masked as "s". Anything else is a number.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def _parse_with_envelope(
    json_text: ColumnOrName, sql_type: str, unwrap: Callable
) -> Column:
    """Parse the text inside an envelope object and return ``unwrap(value, parsed_ok)`` or null.

    Spark's parser ignores trailing content after the first value. The envelope must contain only
    the value followed by the sentinel key, so trailing content fails the parse or the key check.
    """

    def unwrap_single_value(envelope: Column) -> Column:
        members = envelope[_SENTINEL_KEY]
        is_single_value = map_keys(members) == lit(["value", _SENTINEL_KEY])
        return when(
            is_single_value, unwrap(members["value"], envelope["flaw"].isNull())
        )

    envelope_text = concat(
        lit(f'{{"{_SENTINEL_KEY}":{{"value":'),
        json_text,
        lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    schema = f"{_SENTINEL_KEY} MAP<STRING, {sql_type}>, flaw STRING"
    # Bind the parsed result to a lambda variable so that from_json is evaluated only once.
    return get(
        transform(
            array(from_json(envelope_text, schema, _STRICT_PARSE_OPTIONS)),
            unwrap_single_value,
        ),
        0,
    )


def is_json(json_text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    return is_true(
        _parse_with_envelope(json_text, "STRING", lambda _, parsed_ok: parsed_ok)
    )


def parse(json_text: ColumnOrName, sql_type: str) -> Column:
    """Parse exactly one JSON object into a struct or map of ``sql_type``; otherwise return null.

    Spark flags both type mismatches, which only null the field, and syntax errors as corrupt
    records. Only corrupt records are parsed a second time to distinguish the two.
    """
    return _parse_with_envelope(
        json_text,
        sql_type,
        lambda value, parsed_ok: when(parsed_ok | is_json(json_text), value),
    )


def member_types(object_text: ColumnOrName) -> Column:
    """Return each member's JSON type: string, number, boolean, null, array or object.

    Parsing as STRING strips quotes, so string literals are first masked with a placeholder.
    Parsing as VARIANT would fail on values that contain duplicate keys.
    """

    def infer_type(value: Column) -> Column:
        type_lookup = map_from_arrays(
            lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
        )
        first_char = substring(coalesce(value, lit("null")), 1, 1)
        return coalesce(type_lookup[first_char], lit("number"))

    masked_text = regexp_replace(object_text, _STRING_LITERAL_PATTERN, '"s"')
    return transform(
        map_values(from_json(masked_text, "MAP<STRING, STRING>")), infer_type
    )


def string(value: Column) -> Column:
    """Cast a VARIANT to STRING if it holds a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def field_text(object_text: ColumnOrName, name: str) -> Column:
    """Extract a field as text, with strings unquoted. Return null if it is missing or null."""
    return get_json_object(object_text, f"$.{name}")


def parse_decimal(text: Column) -> Column:
    """Parse text in decimal notation as a double. Return null for any other text."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def raw_field_text(
    object_text: ColumnOrName, name: str, numeric_value: Column
) -> Column:
    """Extract field ``name`` as written in the payload, using its ``numeric_value`` if numeric.

    Parsing discards number formatting, so a literal such as ``95.00`` is read from the raw text.
    """
    literals = regexp_extract_all(
        object_text, lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)')
    )
    matches = F.filter(
        literals, lambda literal: literal.try_cast("double") == numeric_value
    )
    return coalesce(get(matches, 0), field_text(object_text, name))


def to_json_string(value: ColumnOrName) -> Column:
    """Serialise a string or null as a JSON literal."""
    return coalesce(to_json(as_column(value).cast("variant")), lit("null"))


def to_json_object(*fields: ColumnOrName) -> Column:
    """Serialise columns as a compact JSON object, keeping nulls and writing timestamps in UTC."""
    return to_json(struct(*fields), _TO_JSON_OPTIONS)


def prepend_members(members: Column, object_text: Column) -> Column:
    """Prepend zero or more serialised members to a compact, non-empty JSON object."""
    after_open_brace = concat_ws(",", members, substr(object_text, lit(2)))
    return concat(lit("{"), ltrim(after_open_brace, lit(",")))


def _strip_braces(object_text: Column) -> Column:
    """Strip the outer braces. Compact objects skip trimming, which scans the whole string."""

    def strip_outer_chars(text: Column) -> Column:
        return substring(text, 2, length(text) - 2)

    is_compact = object_text.startswith('{"') & object_text.endswith("}")
    for whitespace in _JSON_WHITESPACE:
        is_compact &= ~object_text.endswith(whitespace + "}")
    trimmed = btrim(
        strip_outer_chars(btrim(object_text, lit(_JSON_WHITESPACE))),
        lit(_JSON_WHITESPACE),
    )
    return when(is_compact, strip_outer_chars(object_text)).otherwise(trimmed)


def _members_except(object_text: Column, excluded_keys: list[str]) -> Column:
    # Parsing as STRING preserves each value's JSON representation, but strips quotes from strings.
    entries = map_entries(from_json(object_text, "MAP<STRING, STRING>"))

    def format_member(entry: Column, json_type: Column) -> Column:
        is_serialised = ~json_type.isin("string", "null")
        value_json = when(is_serialised, entry["value"]).otherwise(
            to_json_string(entry["value"])
        )
        return when(
            ~entry["key"].isin(excluded_keys),
            concat_ws(":", to_json_string(entry["key"]), value_json),
        )

    return array_join(zip_with(entries, member_types(object_text), format_member), ",")


def with_members(
    object_text: Column, new_members: Mapping[str, Column], has_key_conflict: Column
) -> Column:
    """Add members to a JSON object, overwriting existing members with the same key.

    Usually ``has_key_conflict`` is false and the new members are inserted before the closing
    brace, preserving the original text. Only objects with conflicting keys are parsed and rebuilt.
    """
    retained_members = when(
        has_key_conflict, _members_except(object_text, list(new_members))
    )
    new_json = to_json_object(
        *(value.alias(name) for name, value in new_members.items())
    )
    return prepend_members(
        coalesce(retained_members, _strip_braces(object_text)), new_json
    )
