"""Duration and date-part expressions for wall-clock timestamps.

For ``TIMESTAMP_NTZ`` input, results are independent of the session time zone. ``date_trunc`` and
``timestampdiff`` are avoided because they convert to zoned timestamps, which shifts values in the
hour skipped at the start of daylight saving time.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareword.functions.labels import Band, label_ranges, label_values

# English weekday names keyed by Spark's dayofweek value.
WEEKDAY_NAMES = {
    1: "Sunday",
    2: "Monday",
    3: "Tuesday",
    4: "Wednesday",
    5: "Thursday",
    6: "Friday",
    7: "Saturday",
}

# Time-of-day bands by hour. All other hours are Late Night.
TIME_PERIODS = (
    Band("Morning", 6, 12),
    Band("Afternoon", 12, 17),
    Band("Evening", 17, 22),
)
LATE_NIGHT = "Late Night"


class DateRange(NamedTuple):
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    @classmethod
    def month(cls, year: int, month: int) -> "DateRange":
        """Return the range covering one calendar month."""
        next_month_start = date(year + month // 12, month % 12 + 1, 1)
        return cls(date(year, month, 1), next_month_start - timedelta(days=1))

    def days(self) -> list[date]:
        """Return all dates in the range in ascending order."""
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def holds(self, ts: Column) -> Column:
        """Return a predicate for ``ts`` being in the range that supports Parquet pushdown."""
        end = self.last + timedelta(days=1)
        return (ts >= day_start(F.lit(self.first))) & (ts < day_start(F.lit(end)))


def weekday_number(day: date) -> int:
    """Return Spark's ``dayofweek`` value for a Python date: 1 (Sunday) to 7 (Saturday)."""
    return day.isoweekday() % 7 + 1


def epoch_seconds(ts: Column | str) -> Column:
    """Convert ``ts`` to seconds since the Unix epoch, rounding down."""
    seconds = F.unix_timestamp(ts)
    # Spark truncates toward zero, which rounds pre-epoch timestamps up.
    is_rounded_up = (seconds <= 0) & (F.pmod(seconds, 60) != F.second(ts))
    return seconds - is_rounded_up.cast("long")


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds after flooring both to whole seconds. May be negative."""
    return epoch_seconds(end) - epoch_seconds(start)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Return ``duration_seconds`` in fractional minutes."""
    return duration_seconds(start, end) / 60


def day_start(ts: Column | str) -> Column:
    """Truncate a date or timestamp to midnight, as ``TIMESTAMP_NTZ``."""
    return F.to_date(ts).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month containing ``ts``."""
    return F.trunc(F.to_date(ts), "month")


def epoch_hours(ts: Column) -> Column:
    """Convert ``ts`` to whole hours since the epoch. Much cheaper than extracting date parts."""
    return F.floor(epoch_seconds(ts.cast("timestamp_ntz")) / 3600)


def ceil_epoch_minutes(ts: Column) -> Column:
    """Convert ``ts`` to minutes since the epoch, rounding up."""
    seconds = epoch_seconds(ts.cast("timestamp_ntz"))
    is_whole_minute = (seconds % 60 == 0) & (F.extract(F.lit("SECOND"), ts) == 0)
    return F.floor(seconds / 60) + (~is_whole_minute).cast("long")


def epoch_to_timestamp(unit: str, offset: Column | str) -> Column:
    """Convert an epoch offset in ``HOUR`` or ``MINUTE`` units to a wall-clock timestamp."""
    return F.timestamp_add(unit, offset, day_start(F.lit(date(1970, 1, 1))))


def day_name(day_of_week: Column, default: str | None = "Saturday") -> Column:
    """Map a weekday number to its English name. Trip reports count unknown days as Saturday."""
    return label_values(day_of_week, WEEKDAY_NAMES, default)


def time_period(hour: Column) -> Column:
    """Map an hour to Morning, Afternoon, Evening or Late Night. Unknown hours are Late Night."""
    return label_ranges(hour, TIME_PERIODS, LATE_NIGHT)


def traffic_slot(ts: Column | str) -> Column:
    """Return the hourly slot of ``ts``: 0 to 23 on weekdays, 24 to 47 on weekends."""
    return F.hour(ts) + 24 * F.dayofweek(ts).isin(1, 7).cast("int")
