"""Device clock strings, sent in two formats, read as times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two clock formats devices send, as regular expressions and Spark patterns.
ISO_MICROS = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
SPACE_MILLIS = (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$", "yyyy-MM-dd HH:mm:ss.SSS")
FORMATS = (ISO_MICROS, SPACE_MILLIS)


def clock_as_utc(text: Column) -> Column:
    """Clock text read as a UTC time (independent of the session zone); null if unreadable."""
    parsed = None
    for regex, pattern in FORMATS:
        value = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
        parsed = F.when(text.rlike(regex), value) if parsed is None else parsed.when(text.rlike(regex), value)
    return parsed


def clock_as_wall_time(text: Column) -> Column:
    """Clock text read as a wall-clock time without zone (timestamp_ntz); null if unreadable."""
    parsed = None
    readable = clock_as_utc(text).isNotNull()
    for regex, pattern in FORMATS:
        value = F.to_timestamp_ntz(text, F.lit(pattern))
        cond = readable & text.rlike(regex)
        parsed = F.when(cond, value) if parsed is None else parsed.when(cond, value)
    return parsed


def offset_minutes(utc_text: Column, local_text: Column, step: int = 15) -> Column:
    """Local clock minus UTC clock in minutes, rounded to the nearest multiple of ``step``."""
    gap_us = F.unix_micros(clock_as_utc(local_text)) - F.unix_micros(clock_as_utc(utc_text))
    return (F.round(gap_us / F.lit(60_000_000 * step)) * F.lit(step)).cast("int")
