"""Arithmetic on timestamps stored as Unix epoch seconds.

Faulty cameras can log any 64-bit value, so these functions use overflow-safe integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3_600
DAY_S = 86_400
WEEK_S = 7 * DAY_S


def floor_div(value: Column | str, divisor: int) -> Column:
    """Return ``floor(value / divisor)`` without the precision loss of floating-point division."""
    value = F.col(value) if isinstance(value, str) else value
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def epoch_day(ts: Column | str, utc_offset_s: int = 0) -> Column:
    """Return days since the epoch in the time zone ``utc_offset_s`` seconds ahead of UTC."""
    day = floor_div(ts, DAY_S)
    return (
        day + floor_div(F.pmod(ts, DAY_S) + utc_offset_s, DAY_S)
        if utc_offset_s
        else day
    )


def epoch_week(ts: Column | str) -> Column:
    """Return the week number since the epoch. Weeks start on Monday, and day 0 was a Thursday."""
    return floor_div(epoch_day(ts) + 3, 7)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(floor_div(ts, HOUR_S), 24)


def follows_within(later: Column | str, earlier: Column | str, seconds: int) -> Column:
    """Return whether ``later - earlier < seconds``; false on a null timestamp or overflow."""
    return F.coalesce(F.try_subtract(later, earlier) < seconds, F.lit(False))
