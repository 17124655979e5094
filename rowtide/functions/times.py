"""UTC date and ISO-8601 helpers, based on epoch time to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    lit,
    overlay,
    pmod,
    regexp_replace,
    replace,
    substr,
    timestamp_add,
    timestamp_millis,
    transform,
    unix_date,
    unix_millis,
    unix_seconds,
    when,
)

from rowtide.functions.numbers import floor_div

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Components of an ISO-8601 timestamp in extended format.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_MINUTE_PATTERN = r"[T ]\d{2}:\d{2}"
_SECOND_PATTERN = r":\d{2}(\.\d+)?"
_ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"
# Regex replacements that convert the basic format to the extended format.
_BASIC_TO_EXTENDED_REPLACEMENTS = {
    r"\A(\d{8}T\d{2})(\d{2})(\d{2})": "$1:$2:$3",
    r"\A(\d{8}T\d{2})(\d{2})": "$1:$2",
    r"\A(\d{4})(\d{2})(\d{2})": "$1-$2-$3",
}


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor_div(unix_millis(timestamp), DAY_MS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(floor_div(unix_millis(timestamp), HOUR_MS), lit(24))


def utc_midnight(day: Column | str) -> Column:
    return timestamp_millis(unix_date(day).cast("bigint") * DAY_MS)


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601, e.g. 2024-01-31T09:05:00Z, dropping fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    return concat(replace(utc_string, lit(" "), lit("T")), lit("Z"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null if it is invalid.

    Assumes UTC when there is no offset. Supports calendar dates in extended or basic format.
    """
    normalized = replace(text, lit(","), lit("."))
    for pattern, replacement in _BASIC_TO_EXTENDED_REPLACEMENTS.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    is_extended = (substr(text, lit(5), lit(1)) == "-") & ~text.contains(",")
    return transform(
        array(when(is_extended, text).otherwise(normalized)), _parse_extended
    )[0]


def _parse_extended(text: Column) -> Column:
    """Parse an extended-format ISO-8601 string as a timestamp.

    The format is validated first because a plain cast also accepts a bare year or a time of day.
    """

    def matches_format(*patterns: str) -> Column:
        return text.rlike(rf"\A{''.join(patterns)}\z")

    # The cast only accepts a zone offset after seconds, and defaults to the session time zone.
    with_seconds = overlay(text, lit(":00"), len("2024-01-31T09:05") + 1, 0)
    normalized = (
        when(
            matches_format(
                _DATE_PATTERN, _MINUTE_PATTERN, _SECOND_PATTERN, _ZONE_PATTERN
            ),
            text,
        )
        .when(
            matches_format(_DATE_PATTERN, _MINUTE_PATTERN, _SECOND_PATTERN),
            concat(text, lit("Z")),
        )
        .when(
            matches_format(_DATE_PATTERN, _MINUTE_PATTERN, _ZONE_PATTERN), with_seconds
        )
        .when(matches_format(_DATE_PATTERN, _MINUTE_PATTERN), concat(text, lit(":00Z")))
        .when(matches_format(_DATE_PATTERN), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp_ltz")
