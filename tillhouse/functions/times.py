"""Date and time arithmetic on timestamps without time zone.

Spark's `timestampdiff` and `date_trunc` convert through the session time zone and can be off by an hour around
daylight saving transitions. These functions are independent of the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, column

SECONDS_PER_HOUR = 3600

# Intervals are measured from this origin so that they are never negative and truncation always rounds down.
_ORIGIN = datetime.min


def parse_time(text: str) -> datetime:
    """Parse an ISO date or timestamp. Any offset is dropped, not converted, since shop timestamps have no time zone."""
    return datetime.fromisoformat(text).replace(tzinfo=None)


def timestamp_lit(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the system and session time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def interval_lit(duration: timedelta) -> Column:
    """Return an interval literal that can be added to or subtracted from a timestamp."""
    return F.expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


@dataclass(frozen=True)
class TimeWindow:
    """The half-open time range [`start`, `end`). If `start` is None, the window has no lower bound."""

    start: datetime | None
    end: datetime

    def __post_init__(self) -> None:
        if self.start is not None and self.start > self.end:
            raise ValueError(
                f"The window starts at {self.start}, after its end at {self.end}."
            )

    @classmethod
    def parse(cls, start: str | None, end: str) -> TimeWindow:
        """Create a window from ISO-formatted bounds."""
        return cls(parse_time(start) if start else None, parse_time(end))

    @classmethod
    def days_from(cls, start: datetime, days: int) -> TimeWindow:
        """Create a window spanning `days` full days from `start`."""
        return cls(start, start + timedelta(days=days))

    def holds(self, timestamp: ColumnOrName) -> Column:
        """Return whether a timestamp is in the window, or null for a null timestamp. Supports predicate pushdown."""
        timestamp = column(timestamp)
        before_end = timestamp < timestamp_lit(self.end)
        return (
            before_end
            if self.start is None
            else (timestamp >= timestamp_lit(self.start)) & before_end
        )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds, truncated toward zero."""
    return (column(end) - column(start)).cast("bigint")


def whole_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed hours, truncated toward zero."""
    return (seconds_between(start, end) / SECONDS_PER_HOUR).cast("bigint")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional elapsed hours, with microsecond precision."""
    microseconds = (column(end) - column(start)).cast("decimal(18,6)") * 1_000_000
    return microseconds.cast("bigint") / (SECONDS_PER_HOUR * 1e6)


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of day boundaries between two timestamps."""
    return F.datediff(end, start).cast("bigint")


def truncate_time(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate a timestamp to the year, quarter, month, week (starting on Sunday), day, hour or minute."""
    if unit in ("year", "quarter", "month"):
        return F.trunc(timestamp, unit).cast("timestamp_ntz")
    if unit == "week":
        return F.date_sub(timestamp, F.dayofweek(timestamp) - 1).cast("timestamp_ntz")
    if unit not in ("day", "hour", "minute"):
        raise ValueError(f"Can't truncate a time to '{unit}'.")
    return timestamp_lit(_ORIGIN) + (column(timestamp) - timestamp_lit(_ORIGIN)).cast(
        f"interval {unit}"
    )


def time_bucket(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the tumbling window of size `duration` that contains the timestamp."""
    return F.floor(
        seconds_between(timestamp_lit(_ORIGIN), timestamp) / duration.total_seconds()
    )


def trunc_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp, "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a month label, e.g. '2024-03'."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def quarter_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a quarter label, e.g. '2024-Q1'."""
    return F.concat(
        F.year(timestamp).cast("string"),
        F.lit("-Q"),
        F.quarter(timestamp).cast("string"),
    )


def sunday_week_of_year(day: ColumnOrName) -> Column:
    """Return the week of the year, with weeks starting on Sunday. Days before the first Sunday are in week 0."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
