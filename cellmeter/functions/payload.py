"""Strict parsing of the JSON payload of a device message.

By default, Spark's JSON reader is too permissive for billing: it accepts single quotes and
trailing content, and it parses ``"12:00:00"`` as noon today, so reruns would not be
reproducible. These expressions parse a payload once and accept only unambiguous input.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    length,
    lit,
    overlay,
    regexp_replace,
    substr,
    substring,
    timestamp_micros,
    try_multiply,
    try_validate_utf8,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Random, so that a device cannot spoof the sentinel to hide trailing content in a payload.
_END_SENTINEL = secrets.token_hex(8)

_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?{_TIMEZONE_PATTERN}?)?\z"
)
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_NORMALIZED_DECIMAL_PATTERN = r'\A(-?\d+\.\d+(E-?\d+)?|"-?Infinity")\z'
# The closing quote is optional so that a payload truncated inside a string is still scanned only once.
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_PREFIX = "s"


def decode_utf8(payload: Column) -> Column:
    """Decode a binary payload to a string, returning null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def parse_json_with_sentinel(json_text: Column, schema: str) -> Column:
    """Parse JSON as the first element of an array that ends with a sentinel. ``schema`` must accept a string ``id``."""
    wrapped_json = concat(lit("["), json_text, lit(f',{{"id":"{_END_SENTINEL}"}}]'))
    return from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS)


def extract_valid_object(parsed_array: Column) -> Column:
    """Return the object from ``parse_json_with_sentinel``, or null unless the input was exactly one JSON object.

    The sentinel is parsed as the second element only if the object has no trailing content.
    """
    return when(get(parsed_array, 1)["id"] == _END_SENTINEL, get(parsed_array, 0))


def _parse_json_field(json_text: Column, field_name: str, data_type: str) -> Column:
    return from_json(json_text, f"`{field_name}` {data_type}", _STRICT_JSON_OPTIONS)[
        field_name
    ]


def parse_event_time(field_value: Column, json_text: Column) -> Column:
    """Parse the string value of a ``timestamp`` field as ISO 8601 (UTC by default) or epoch seconds.

    Quoted and unquoted integers are indistinguishable once read as strings, so ``json_text`` is
    reparsed for those values only. Epoch seconds outside the timestamp range return null.
    """
    with_seconds = (
        when(length(field_value) == 10, concat(field_value, lit("T00:00:00")))
        .when(substring(field_value, 17, 1) == ":", field_value)
        .otherwise(overlay(field_value, lit(":00"), 17, 0))
    )
    with_timezone = concat(
        with_seconds,
        when(substr(field_value, lit(17)).rlike(_TIMEZONE_PATTERN), "").otherwise("Z"),
    )
    from_epoch = timestamp_micros(
        try_multiply(_parse_json_field(json_text, "timestamp", "long"), lit(1_000_000))
    )
    return when(
        field_value.rlike(_ISO_TIMESTAMP_PATTERN), with_timezone.try_cast("timestamp")
    ).when(field_value.rlike(r"\A-?\d+\z"), from_epoch)


def raw_field_text(field_value: Column, json_text: Column, field_name: str) -> Column:
    """Return a field's string value, preserving the original number formatting in ``json_text``.

    The parser normalizes ``1.50`` to ``1.5``. In that rare case the payload is reparsed with its numbers quoted.
    """
    quoted_json = regexp_replace(json_text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return when(
        field_value.rlike(_NORMALIZED_DECIMAL_PATTERN),
        _parse_json_field(quoted_json, field_name, "string"),
    ).otherwise(field_value)


def prefix_json_strings(json_text: Column) -> Column:
    """Prefix every JSON key and string value, so that ``"7"`` and ``7`` stay distinct when parsed as strings."""
    return regexp_replace(json_text, _STRING_LITERAL_PATTERN, f'"{_STRING_PREFIX}$1')


def strip_string_prefix(value: Column) -> Column:
    """Remove the prefix that ``prefix_json_strings`` added to a key or string value."""
    return substr(value, lit(len(_STRING_PREFIX) + 1))


def json_kind(value: Column) -> Column:
    """Return the JSON type of a value parsed as a string from the output of ``prefix_json_strings``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("decimal")
    )
