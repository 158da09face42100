"""Timezone-naive date and time arithmetic.

Spark's ``date_trunc`` and ``timestampdiff`` use the session time zone, where a DST transition
can merge or shift hours. These expressions ignore the time zone, so every day has 24 hours.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    minute,
    month,
    second,
    timestamp_add,
    trunc,
    unix_date,
    weekday,
)

from metermill.domain import SEASONS


def make_hour_timestamp(date: Column, hour: Column) -> Column:
    """Build a timestamp for the start of ``hour`` on ``date``."""
    return timestamp_add("HOUR", hour, date.cast("timestamp_ntz"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its hour."""
    return make_hour_timestamp(timestamp.cast("date"), F.hour(timestamp))


def to_epoch_hour(date: Column, hour: Column) -> Column:
    """Return hours since the Unix epoch, so that consecutive hours differ by one."""
    return unix_date(date).cast("long") * 24 + hour


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return make_hour_timestamp(date_from_unix_date(lit(0)), epoch_hour)


def to_epoch_second(timestamp: Column) -> Column:
    """Return wall-clock seconds since the Unix epoch."""
    epoch_hour = to_epoch_hour(timestamp.cast("date"), F.hour(timestamp))
    return (epoch_hour * 60 + minute(timestamp)) * 60 + second(timestamp)


def month_start(date_or_timestamp: Column) -> Column:
    """Return the first day of the month."""
    return trunc(date_or_timestamp.cast("date"), "month")


def season(date: Column) -> Column:
    """Return the season name; winter runs from December to February."""
    return lit(list(SEASONS))[(month(date) % 12 / 3).cast("int")]


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(date) >= 5


def is_off_hours(
    date: Column, hour: Column, *, first_open_hour: int = 6, last_open_hour: int = 22
) -> Column:
    """Return whether the hour falls at night or on a weekend, when buildings should be idle."""
    return ~hour.between(first_open_hour, last_open_hour) | is_weekend(date)
