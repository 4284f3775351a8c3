"""Date and timestamp parsing, formatting and arithmetic. The session time zone is UTC."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    lit,
    regexp_replace,
    sequence,
    trunc,
    when,
)

# ISO 8601 calendar date with an optional time (hour, minute or second precision) and time zone.
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)?"
_ISO_GENERAL_PATTERN = rf"^(\d{{4}})(-?)(\d\d)\2(\d\d)(?:T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?{_ISO_ZONE_PATTERN})?\z"

# The common subset of these formats, which Spark can cast directly.
_ISO_COMMON_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?{_ISO_ZONE_PATTERN})?\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, in basic or extended format, as a timestamp. Return null if invalid.

    The time defaults to midnight and the time zone to UTC. Spark's cast alone is both too lenient
    (it accepts a bare year) and too strict (it rejects a time zone directly after the minutes).
    """
    extended_format = regexp_replace(
        text, _ISO_GENERAL_PATTERN, r"$1-$3-$4T$5:$6:$7.$8\0$9"
    )
    normalized = regexp_replace(extended_format, "(?<=[T:])(?=[:.])", "00")
    return (
        when(text.rlike(_ISO_COMMON_PATTERN), text)
        .when(text.rlike(_ISO_GENERAL_PATTERN), normalized)
        .try_cast("timestamp")
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 string with millisecond precision."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp_col, "month")


def subtract_months(as_of: datetime, months: int) -> Column:
    """Subtract calendar months, keeping the time of day. The result is a constant, allowing predicate pushdown."""
    return lit(as_of) - expr(f"INTERVAL {months:d} MONTHS")


def shift_month(month: date, months: int) -> date:
    """Return the first day of the month that is `months` months after `month`."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + months, 12)
    return date(year, month_index + 1, 1)


def month_series(start_date: date, end_date: date) -> Column:
    """Return an array with the first day of each month from `start_date` to `end_date`, inclusive."""
    return sequence(
        lit(start_date.replace(day=1)), lit(end_date), expr("INTERVAL 1 MONTH")
    )
