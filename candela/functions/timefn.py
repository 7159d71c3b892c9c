"""Market-time expressions.

Stored instants are UTC.  The exchange runs on India Standard Time, and a
regular session runs from 09:15 to 15:30 local time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_ZONE = "Asia/Kolkata"
SESSION_OPEN = "09:15:00"
SESSION_CLOSE = "15:30:00"


def local_wall_time(ts: Column, zone: str = MARKET_ZONE) -> Column:
    """An instant as wall-clock time (``timestamp_ntz``) in ``zone``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))


def utc_wall_time(ts: Column) -> Column:
    """An instant as UTC wall-clock time (``timestamp_ntz``)."""
    return local_wall_time(ts, "UTC")


def local_date(ts: Column, zone: str = MARKET_ZONE) -> Column:
    """The calendar date of an instant in ``zone``."""
    return F.to_date(local_wall_time(ts, zone))


def seconds_of_day(wall: Column) -> Column:
    """Seconds since local midnight of a ``timestamp_ntz`` (fractions kept)."""
    return (F.unix_micros(wall.cast("timestamp")) -
            F.unix_micros(F.date_trunc("day", wall).cast("timestamp"))) / 1_000_000


def clock_seconds(hhmmss: str) -> int:
    h, m, s = (int(x) for x in hhmmss.split(":"))
    return h * 3600 + m * 60 + s


def in_market_hours(ts: Column, zone: str = MARKET_ZONE, open_at: str = SESSION_OPEN,
                    close_at: str = SESSION_CLOSE, weekdays: tuple[int, ...] = (0, 1, 2, 3, 4)) -> Column:
    """True when the instant falls on a trading weekday (Monday = 0) between the
    open and the close, both ends included.  Holidays are not known here."""
    wall = local_wall_time(ts, zone)
    secs = seconds_of_day(wall)
    return (F.weekday(wall).isin(list(weekdays)) &
            secs.between(clock_seconds(open_at), clock_seconds(close_at)))
