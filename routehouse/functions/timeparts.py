"""Calendar helpers for zone-less timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end time of an open version in every history table.
OPEN_END = datetime(2999, 1, 1)


def ntz(value: datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def open_end() -> Column:
    return ntz(OPEN_END)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def time_of_day(ts: Column) -> Column:
    """Time of day as text ``HH:mm:ss.SSSSSS``."""
    return F.date_format(ts, "HH:mm:ss.SSSSSS")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference in seconds, microseconds kept as the fraction."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1_000_000.0)


_EPOCH = datetime(1970, 1, 1)


def as_instant(ts: Column) -> Column:
    """A zone-less UTC wall time as a ``TIMESTAMP`` instant (event-time columns need this type)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz(_EPOCH), ts))


def as_wall_time(instant: Column) -> Column:
    """A ``TIMESTAMP`` instant back to zone-less UTC wall time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), ntz(_EPOCH))


def hour_start(ts: Column) -> Column:
    """The start of the timestamp's hour, as zone-less wall time."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def minutes_between(later: Column, earlier: Column) -> Column:
    """Difference in minutes, from whole microseconds in one division."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(60_000_000.0)
