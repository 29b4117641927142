"""Trip times are text. These expressions read them as zone-less timestamps.

A value is readable only if it has exactly the expected shape and names a
real calendar date and clock time; anything else reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stored trip time format, and the ISO variant some feeds send.
SLASH_SHAPE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _ntz_from_fixed_text(text: Column) -> Column:
    # Both shapes put year, month, day, hour, minute and second at the same offsets.
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    return F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(8,6)")
    )


def strict_time(text: Column | str) -> Column:
    """``yyyy/MM/dd HH:mm:ss`` with a real date, as TIMESTAMP_NTZ; else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(SLASH_SHAPE), _ntz_from_fixed_text(text))


def readable_time(text: Column | str) -> Column:
    """``yyyy/MM/dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` as TIMESTAMP_NTZ; else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(SLASH_SHAPE) | text.rlike(ISO_SHAPE), _ntz_from_fixed_text(text)
    )


def clock_hour(time: Column) -> Column:
    """The start of the hour of a zone-less time. ``date_trunc`` would go through the session's time zone."""
    return time - F.make_dt_interval(mins=F.minute(time), secs=F.second(time))


def seconds_between(start: Column, stop: Column) -> Column:
    """Whole seconds from ``start`` to ``stop`` (may be negative)."""
    return F.timestamp_diff("SECOND", start, stop)
