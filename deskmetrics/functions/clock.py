"""Time arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    extract,
    hour,
    lit,
    make_dt_interval,
    trunc,
    unix_timestamp,
    when,
)

SECONDS_PER_DAY = 86_400


def to_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def epoch_seconds(time: Column | str) -> Column:
    """Return seconds since the Unix epoch, rounded down to a whole second."""
    time = to_column(time)
    # unix_timestamp truncates towards zero, which would round pre-epoch timestamps up.
    before_epoch = time < lit("1970-01-01").cast("timestamp_ntz")
    adjusted_time = when(
        before_epoch, time - timedelta(microseconds=999_999)
    ).otherwise(time)
    return unix_timestamp(adjusted_time)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return seconds from ``start`` to ``end`` as a decimal, so sums keep microsecond precision."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def to_calendar_date(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return to_column(time).cast("date")


def week_of(time: Column | str) -> Column:
    """Return the Monday that starts the ISO week."""
    return trunc(to_calendar_date(time), "week")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_calendar_date(time), "month")


def hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_from_day_offset(to_calendar_date(time), hour(time) * 3600)


def iso_year_of(time: Column | str) -> Column:
    """Return the ISO week-numbering year, e.g. 2025 for 30 December 2024."""
    return extract(lit("YEAROFWEEK"), to_calendar_date(time))


def timestamp_from_day_offset(day: Column, seconds: Column) -> Column:
    """Return the timestamp ``seconds`` after the start of ``day``."""
    return day.cast("timestamp_ntz") + make_dt_interval(secs=seconds)
