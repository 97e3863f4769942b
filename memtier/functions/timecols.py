"""Epoch-aligned time arithmetic that does not depend on the session time zone.

Windows, days and hours are computed on microseconds since the epoch, so a
job gives the same answer whatever spark.sql.session.timeZone is set to.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(ms)


def window_end(ts: Column, size_ms) -> Column:
    """End of the epoch-aligned window [start, start + size) holding ts.

    A time exactly on a boundary opens the later window. size_ms may be a
    literal or a column (one row can be placed in several tiers at once).
    """
    size = as_column(size_ms).cast("bigint") * MICROS_PER_MS
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, size) + size)


def bucket_end_after(ts: Column, anchor_us: Column, size_us: int) -> Column:
    """End hi of the bucket (hi - size, hi] holding ts, on a grid through anchor.

    hi = anchor + ceil((t - anchor) / size) * size, for t > anchor.
    """
    delta = F.unix_micros(ts) - anchor_us
    steps = F.call_function("div", delta + F.lit(size_us - 1), F.lit(size_us))
    return F.timestamp_micros(anchor_us + steps * F.lit(size_us))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ts."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date(F.call_function("div", us - F.pmod(us, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """ts truncated to the start of its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_day_start(ts: Column) -> Column:
    """ts truncated to UTC midnight."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_DAY)))


def millis_between(later: Column, earlier: Column) -> Column:
    """later - earlier in whole milliseconds (floor of the microsecond gap)."""
    gap = F.unix_micros(later) - F.unix_micros(earlier)
    return F.call_function("div", gap - F.pmod(gap, F.lit(MICROS_PER_MS)), F.lit(MICROS_PER_MS))
