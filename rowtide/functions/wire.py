"""Strict parsing and lossless serialization for the JSON wire format of CDC messages."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rowtide.functions.times import format_iso, parse_iso

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# The contents of a JSON string literal, as defined by RFC 8259.
_STRING_BODY_PATTERN = (
    r'[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+'
)
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Randomly generated per process to avoid collisions with message content.
_SENTINEL = uuid.uuid4().hex[:16]


def parse_json_fields(value: Column, fields: Iterable[StructField]) -> Column:
    """Parse the given top-level fields into a struct for `from_wire`.

    Returns null unless `value` is a single JSON object. Other fields are skipped, and duplicate
    keys resolve to their last value.
    """
    # Convert each number to a sentinel-prefixed string to preserve its digits and distinguish 7
    # from "7". Any value can be read as a string, so validity never depends on the requested fields.
    next_number_pattern = (
        rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}")*+)({_NUMBER_PATTERN})(?!\s*+:)'
    )
    tagged_json = regexp_replace(
        _validate_utf8(value), next_number_pattern, f'$1"{_SENTINEL}$2"'
    )
    field_names = [*(field.name for field in fields), _SENTINEL]
    return _parse_json_object(
        tagged_json,
        StructType([StructField(name, StringType()) for name in field_names]),
    )


def parse_json_field(value: Column, field: StructField) -> Column:
    """Parse a single top-level field and cast it to its declared type using `from_wire`."""
    return _evaluate_once(
        parse_json_fields(value, [field]), lambda parsed: from_wire(parsed, field)
    )


def parse_json_entries(value: Column) -> Column:
    """Parse the top-level fields into an array of structs with string `key` and `value` fields.

    Returns null unless the input is a JSON object. Duplicate keys appear once, with their last
    value.
    """

    def deduplicate_by_key(entries: Column) -> Column:
        keys = entries["key"]
        first_occurrences = F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )
        return when(array_distinct(keys) == keys, entries).otherwise(first_occurrences)

    field_map = _parse_json_object(
        _validate_utf8(value), MapType(StringType(), StringType())
    )
    return _evaluate_once(reverse(map_entries(field_map)), deduplicate_by_key)


def infer_json_types(value: Column) -> Column:
    """Return an array with the `field_name` and `json_type` of each top-level field.

    Returns null unless `value` is a JSON object.
    """
    # Prefix every string with "s" so that the first character of a value identifies its type.
    tagged_json = regexp_replace(
        _validate_utf8(value), f'"({_STRING_BODY_PATTERN})"', '"s$1"'
    )
    return transform(
        parse_json_entries(tagged_json),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            _infer_type_from_first_char(left(entry["value"], lit(1))).alias(
                "json_type"
            ),
        ),
    )


def json_skeleton(value: Column) -> Column:
    """Normalize a message by emptying string values and truncating integers to one digit.

    Field names, types and syntax errors are preserved. A topic has few distinct skeletons
    regardless of its message count, so schema analysis only needs to parse those.
    """
    key_pattern = f'"{_STRING_BODY_PATTERN}"'
    scalar_pattern = rf'(:)\s*(?:("){_STRING_BODY_PATTERN}(")|([1-9])\d*)'
    return regexp_replace(
        _validate_utf8(value), rf"({key_pattern})\s*(?:{scalar_pattern})?", "$1$2$3$4$5"
    )


def from_wire(parsed_fields: Column, field: StructField) -> Column:
    """Cast a field from `parse_json_fields` to its declared type.

    Returns null if the value is missing, malformed or out of range. Integers must be unquoted.
    Decimals may be strings or numbers and are rounded half up.
    """
    raw = parsed_fields[field.name]
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        return when(
            raw.startswith(_SENTINEL), replace(raw, lit(_SENTINEL)).try_cast(data_type)
        )
    if isinstance(data_type, TimestampType):
        return parse_iso(raw)
    untagged = regexp_replace(raw, f'^{_SENTINEL}|"{_SENTINEL}([^"]*)"', "$1")
    return when(raw.contains(_SENTINEL), untagged).otherwise(raw).try_cast(data_type)


def to_wire(value: Column, data_type: DataType) -> Column:
    """Prepare a value for `to_json`, encoding decimals and timestamps as strings for exactness."""
    if isinstance(data_type, TimestampType):
        return format_iso(value)
    return value.cast("string") if isinstance(data_type, DecimalType) else value


def _validate_utf8(value: Column) -> Column:
    return try_validate_utf8(value.cast("string"))


def _parse_json_object(text: Column, object_schema: DataType) -> Column:
    # `from_json` ignores trailing content and may continue past a syntax error. Wrap the message in
    # an array followed by a sentinel object: it is valid only if the sentinel is the next element.
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}'))
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(object_schema)).add("fault", StringType())
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        has_end_sentinel = get(parsed[_SENTINEL], 1)[_SENTINEL].isNotNull()
        return when(parsed["fault"].isNull() & has_end_sentinel, parsed[_SENTINEL][0])

    return _evaluate_once(
        from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once per row however often `func` references it."""
    return transform(array(expr), func)[0]


def _infer_type_from_first_char(first_char: Column) -> Column:
    return (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
