"""Date and time helpers. Timestamps are timezone-naive, so the session time zone has no effect."""

from calendar import monthrange
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAILY_RUN_HOUR = 12


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def subtract_months(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def daily_run_time(day: str = "batch_date") -> Column:
    """Return the daily job's scheduled run time for a date column."""
    return F.expr(f"cast({day} AS timestamp_ntz) + INTERVAL {DAILY_RUN_HOUR} HOURS")


def daily_run_stamp(day: str = "batch_date") -> Column:
    """The minute stamp under which that day's predictions are filed, such as '20250303_1200'."""
    return F.expr(f"replace(string({day}), '-', '') || '_{DAILY_RUN_HOUR:02d}00'")


def run_stamp_of(day: date) -> str:
    """Return the ``daily_run_stamp`` value for a Python date."""
    return f"{day:%Y%m%d}_{DAILY_RUN_HOUR:02d}00"


def daily_run_id(day: str = "batch_date") -> Column:
    """Return the daily run's key in the metrics table."""
    return F.expr(f"'daily_' || string({day})")


def next_sunday(day: str = "batch_date") -> Column:
    """Return the first Sunday strictly after the date, when retraining first includes its batch."""
    return F.next_day(day, "Sunday")
