"""Time arithmetic that counts only business hours."""

from dataclasses import dataclass
from datetime import time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from deskmetrics.functions.clock import (
    SECONDS_PER_DAY,
    epoch_seconds,
    timestamp_from_day_offset,
)

# 5 January 1970, the first Monday after the Unix epoch, in days since the epoch.
_FIRST_MONDAY_EPOCH_DAY = 4


def _seconds_since_midnight(clock_time: time) -> int:
    return clock_time.hour * 3600 + clock_time.minute * 60 + clock_time.second


@dataclass(frozen=True)
class OfficeHours:
    """A weekly business-hours schedule. Weekdays are numbered from 0 (Monday).

    Timestamps are converted to cumulative business seconds in closed form, so the cost of the
    calculation does not depend on how long a ticket stays open.
    """

    opens: time = time(8)
    closes: time = time(18)
    weekdays: frozenset[int] = frozenset(range(5))

    def __post_init__(self) -> None:
        if self.seconds_per_day <= 0:
            raise ValueError("the office must close later than it opens")
        if not self.weekdays or not set(self.weekdays) <= set(range(7)):
            raise ValueError("weekdays must be a non-empty subset of 0 to 6")

    @property
    def seconds_per_day(self) -> int:
        """The length of one business day in seconds."""
        return _seconds_since_midnight(self.closes) - _seconds_since_midnight(
            self.opens
        )

    def reading_at(self, timestamp: Column | str) -> Column:
        """Return the whole business seconds from a fixed reference Monday to ``timestamp``."""
        seconds = epoch_seconds(timestamp)
        day = floor(seconds / SECONDS_PER_DAY) - _FIRST_MONDAY_EPOCH_DAY
        weekday = pmod(day, lit(7)).cast("int")
        open_days_before = lit(
            [sum(d < today for d in self.weekdays) for today in range(7)]
        )
        whole_days = floor(day / 7) * len(self.weekdays) + open_days_before[weekday]
        since_opening = pmod(seconds, lit(SECONDS_PER_DAY)) - _seconds_since_midnight(
            self.opens
        )
        seconds_today = least(
            greatest(since_opening, lit(0)), lit(self.seconds_per_day)
        )
        seconds_today = when(weekday.isin(*self.weekdays), seconds_today).otherwise(0)
        return whole_days * self.seconds_per_day + seconds_today

    def first_instant_at(self, business_seconds: Column) -> Column:
        """Return the earliest timestamp at which :meth:`reading_at` equals ``business_seconds``.

        On a day boundary, this is the closing time rather than the next opening time.
        """
        whole_days = floor((business_seconds - 1) / self.seconds_per_day)
        open_days = sorted(self.weekdays)
        weekday = lit(open_days)[pmod(whole_days, lit(len(open_days))).cast("int")]
        day = floor(whole_days / len(open_days)) * 7 + weekday + _FIRST_MONDAY_EPOCH_DAY
        seconds = (
            business_seconds
            - whole_days * self.seconds_per_day
            + _seconds_since_midnight(self.opens)
        )
        return timestamp_from_day_offset(date_from_unix_date(day.cast("int")), seconds)
