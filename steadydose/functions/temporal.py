"""Arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, trunc

# A caller-supplied timestamp. Dates and date-only ISO strings are interpreted as midnight.
TimestampLike = datetime | date | str

SECONDS_PER_DAY = 86_400


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal, rejecting timezone-aware values."""
    parsed = datetime.fromisoformat(str(value))
    if parsed.tzinfo is not None:
        raise ValueError(
            f"Event times have no zone, so {value} must not have one either"
        )
    return lit(parsed.isoformat()).cast("timestamp_ntz")


def whole_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, floored (-0.5 becomes -1)."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def whole_days(start: Column, end: Column) -> Column:
    """Return the 24-hour periods (not calendar days) from ``start`` to ``end``, floored."""
    return floor(whole_seconds(start, end) / SECONDS_PER_DAY)


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")
