"""Date and time helpers for timezone-naive UTC timestamps."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal; plain `lit` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def week_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(day_of(timestamp_col), "week")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp_col), "month")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return fractional seconds from `start_col` to `end_col`. `timestamp_diff` would use the session time zone."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)").cast("double")
