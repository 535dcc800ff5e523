"""Time arithmetic on TIMESTAMP_NTZ columns, exact to the microsecond.

Event times carry no zone. Spark's ``unix_micros`` and casts to ``long`` do
not accept TIMESTAMP_NTZ, and ``timestamp_diff`` or ``date_trunc`` go through
the session zone, which shifts results around daylight-saving changes. The
subtraction of two NTZ values is zone free, so every helper here is built on
it: ``end - start`` is a day-time interval whose decimal cast is its length in
seconds with six fractional digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    """The literal TIMESTAMP_NTZ '1970-01-01 00:00:00'."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole microseconds (long); NULL if either is NULL."""
    seconds = (_col(end) - _col(start)).cast("decimal(24,6)")
    return (seconds * F.lit(_MICROS_PER_SECOND)).cast("long")


def epoch_micros(t: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of an NTZ timestamp."""
    return micros_between(epoch_ntz(), t)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional minutes: microseconds / 60,000,000."""
    return micros_between(start, end).cast("double") / F.lit(60_000_000.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional seconds: microseconds / 1,000,000."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def floor_time(t: Column | str, seconds: int) -> Column:
    """Truncate an NTZ timestamp to a multiple of ``seconds`` since the epoch.

    ``floor_time(t, 3600)`` is the hour, ``floor_time(t, 60)`` the minute.
    Works without the session zone, unlike ``date_trunc``.
    """
    if seconds <= 0:
        raise ValueError(f"seconds must be positive, got {seconds}")
    us = epoch_micros(t)
    width = seconds * _MICROS_PER_SECOND
    floored = F.floor(us / F.lit(width)).cast("long") * F.lit(width)
    days = F.floor(floored / F.lit(_MICROS_PER_DAY)).cast("int")
    rest = ((floored - days.cast("long") * F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_SECOND)).cast(
        "decimal(18,6)"
    )
    return epoch_ntz() + F.make_dt_interval(days, F.lit(0), F.lit(0), rest)


def shift_micros(t: Column | str, micros: int) -> Column:
    """``t`` plus a fixed number of microseconds (may be negative)."""
    return _col(t) + F.expr(f"make_dt_interval(0, 0, 0, {micros / _MICROS_PER_SECOND:.6f})")


def from_epoch_micros(us: Column | str) -> Column:
    """TIMESTAMP_NTZ from microseconds since 1970-01-01 00:00:00, zone free."""
    us = _col(us).cast("long")
    days = F.floor(us / F.lit(_MICROS_PER_DAY)).cast("long")
    rest = ((us - days * F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_SECOND)).cast("decimal(18,6)")
    return epoch_ntz() + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest)
