"""Time expressions.

Timestamps are UTC instants.  A site reports local time with a fixed offset
such as ``+08:00`` or ``+05:30``; local calendar parts and local hour
boundaries are computed with integer arithmetic on microseconds, so the
result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_OFFSET = "+08:00"
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def offset_minutes(offset) -> Column:
    """``+08:00``, ``+0800`` or ``-03:30`` as signed minutes east of UTC."""
    o = F.regexp_replace(_c(offset), ":", "")
    sign = F.when(o.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.when(o.rlike(r"^[+-]\d{2}"), F.substring(o, 2, 2).cast("int"))
    mins = F.when(o.rlike(r"^[+-]\d{4}$"), F.substring(o, 4, 2).cast("int")).otherwise(F.lit(0))
    return sign * (hours * 60 + mins)


def offset_micros(offset) -> Column:
    return offset_minutes(offset).cast("bigint") * F.lit(MINUTE_US)


def local_hour_start(ts, offset) -> Column:
    """UTC instant at which the local hour holding ``ts`` begins."""
    us = F.unix_micros(_c(ts))
    off = offset_micros(offset)
    return F.timestamp_micros(us - F.pmod(us + off, F.lit(HOUR_US)))


def local_wall_clock(ts, offset) -> Column:
    """The local wall-clock time of ``ts`` as a timestamp read in UTC.

    Calendar parts (year, month, hour, ...) of the result are the local parts.
    """
    return F.timestamp_micros(F.unix_micros(_c(ts)) + offset_micros(offset))


def local_date(ts, offset) -> Column:
    return F.to_date(local_wall_clock(ts, offset))


def format_local_iso_millis(ts, offset) -> Column:
    """``YYYY-MM-DDTHH:mm:ss.SSS`` in local time followed by the offset text."""
    return F.concat(F.date_format(local_wall_clock(ts, offset), "yyyy-MM-dd'T'HH:mm:ss.SSS"), _c(offset))


def local_month(ts, offset) -> Column:
    return F.date_format(local_wall_clock(ts, offset), "yyyy-MM")


def from_local(date_col, clock_minutes, offset) -> Column:
    """UTC instant of a local date plus minutes after local midnight."""
    day_us = F.unix_micros(F.to_timestamp(_c(date_col)))
    return F.timestamp_micros(day_us + clock_minutes.cast("bigint") * F.lit(MINUTE_US) - offset_micros(offset))


def parse_clock_minutes(clock, hour_digits: str = "1,2") -> Column:
    """Minutes after midnight of an ``H:mm`` clock; null if not a valid clock."""
    c = F.trim(_c(clock))
    pat = rf"^(\d{{{hour_digits}}}):(\d{{2}})$"
    h = F.regexp_extract(c, pat, 1)
    m = F.regexp_extract(c, pat, 2)
    h_int = F.when(h != "", h.cast("int"))
    m_int = F.when(m != "", m.cast("int"))
    ok = c.rlike(pat) & (h_int < 24) & (m_int < 60)
    return F.when(ok, h_int * 60 + m_int)


def round_to_slot(ts, minutes: int = 15) -> Column:
    """Round to the nearest multiple of ``minutes`` (UTC aligned), halves to even."""
    slot = minutes * MINUTE_US
    us = F.unix_micros(_c(ts))
    q = F.floor(us / F.lit(slot)).cast("bigint")
    r = us - q * F.lit(slot)
    twice = r * 2
    up = (twice > slot) | ((twice == slot) & (F.pmod(q, F.lit(2)) == 1))
    return F.timestamp_micros((q + F.when(up, 1).otherwise(0)) * F.lit(slot))


def floor_to_slot(ts, minutes: int = 15) -> Column:
    slot = minutes * MINUTE_US
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(slot)))
