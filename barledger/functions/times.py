"""SQL expressions for timestamp parsing, time zone conversion and time arithmetic.

Local times are `TIMESTAMP_NTZ`. Spark's `date_trunc`, `date_format` and `timestampdiff` convert
such values through the session time zone, which shifts those that fall in a DST gap. All
arithmetic here uses seconds from a fixed origin instead, so results do not depend on session config.
"""

from datetime import datetime

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# The origin is a Monday, so weekly periods start on Mondays.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# The pattern validates the format; the subsequent cast checks that the date and time exist.
_DATE_PATTERN = r"(?:19|2[01])[0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_TIME_PATTERN = r"[ T][0-9][0-9]:[0-9][0-9](?::[0-9][0-9](?:\.[0-9]{1,6})?)?"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
# Group 1 captures the local time. The lookbehind rejects an offset after a date-only value.
_TIMESTAMP_PATTERN = rf"\A *+({_DATE_PATTERN}(?:{_TIME_PATTERN})?)(?:(?<!-\d\d)(?:{_OFFSET_PATTERN}))? *\z"


def parse_local_time(text: str) -> str:
    """Parse a string as a local time, ignoring any UTC offset; return null if it is invalid."""
    return f"try_cast(nullif(regexp_extract({text}, r'{_TIMESTAMP_PATTERN}', 1), '') AS TIMESTAMP_NTZ)"


def is_blank(text: str) -> str:
    """Check for a null, empty or all-space string, i.e. a missing rather than malformed time."""
    return f"coalesce(trim({text}) = '', true)"


def utc_offset(text: str) -> str:
    """Parse the UTC offset of a valid timestamp string, in seconds; return null if absent."""
    suffix = f"right(rtrim({text}), 6)"
    offset_seconds = (
        f"(try_cast(substr({suffix}, 2, 2) AS INT) * {HOUR}"
        f" + try_cast(substr({suffix}, 5, 2) AS INT) * 60)"
    )
    return f"""
        CASE WHEN endswith({suffix}, 'Z') THEN 0
             WHEN startswith({suffix}, '+') THEN {offset_seconds}
             WHEN startswith({suffix}, '-') AND contains({suffix}, ':') THEN -{offset_seconds} END
    """


def to_utc(local_time: str, offset: str, zone: str) -> str:
    """Convert a local time to UTC using `offset`, falling back to `zone`; null if both are null.

    Times in a DST overlap or gap use the offset in effect before the transition.
    """
    return f"""
        CASE WHEN {offset} IS NOT NULL THEN {local_time} - CAST({offset} AS INTERVAL SECOND)
             ELSE convert_timezone({zone}, 'UTC', {local_time}) END
    """


def to_seconds(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since the origin."""
    return f"CAST(({timestamp}) - {_ORIGIN} AS BIGINT)"


def from_seconds(seconds: str) -> str:
    """Convert seconds since the origin to a timestamp; the inverse of `to_seconds`."""
    return f"({_ORIGIN} + CAST({seconds} AS INTERVAL SECOND))"


def period_number(timestamp: str, period_seconds: int) -> str:
    """Return the index of the fixed-length period that contains a timestamp."""
    return f"({to_seconds(timestamp)} DIV {period_seconds})"


def period_start(timestamp: str, period_seconds: int) -> str:
    """Return the start of the fixed-length period that contains a timestamp."""
    return from_seconds(
        f"{period_number(timestamp, period_seconds)} * {period_seconds}"
    )


def truncate_to_second(timestamp: str) -> str:
    """Drop the fractional seconds from a timestamp."""
    return from_seconds(to_seconds(timestamp))


def month_label(timestamp: str) -> str:
    """Format a timestamp as `yyyy-MM`."""
    return f"left(CAST(CAST({timestamp} AS DATE) AS STRING), 7)"


def time_literal(dt: datetime) -> str:
    """Format a Python datetime as a `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{dt:%Y-%m-%d %H:%M:%S.%f}'"
