"""Calendar arithmetic on dates and timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp: the time of day is dropped, no zone shift."""
    return F.to_date(_col(ts))


def months_before(d: ColumnOrName, n: int | Column = 1) -> Column:
    """Go back ``n`` calendar months keeping the day, clamped to the target month.

    2016-03-31 gives 2016-02-29 and 2016-02-29 gives 2016-01-29.
    """
    return F.add_months(_col(d), -n if isinstance(n, Column) else F.lit(-n))


def add_days(d: ColumnOrName, n: int | Column = 1) -> Column:
    """Add ``n`` calendar days; negative ``n`` goes back."""
    return F.date_add(_col(d), n if isinstance(n, Column) else F.lit(n))


def compare_dates(a: ColumnOrName, b: ColumnOrName) -> Column:
    """-1, 0 or 1 as date ``a`` is before, equal to or after date ``b``."""
    a, b = _col(a), _col(b)
    return F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).when(a == b, F.lit(0))


def clamp_date(start: ColumnOrName, floor: ColumnOrName) -> Column:
    """The later of ``start`` and ``floor``; a NULL floor means no clamp.

    A NULL start stays NULL.
    """
    start = _col(start)
    return F.when(start.isNotNull(), F.greatest(start, _col(floor)))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone.

    Built from the calendar fields (days since 1970, hour, minute, seconds with
    their fraction), so no session time zone is involved: a wall-clock time
    that a zone skips or repeats still maps to its own, distinct count.
    """
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    minutes = (F.hour(ts) * 60 + F.minute(ts)).cast("bigint")
    micros_in_minute = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return days * 86_400_000_000 + minutes * 60_000_000 + micros_in_minute


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


# Microseconds in the sub-day units :func:`truncate_time` handles by arithmetic.
_UNIT_MICROS = {"second": 10**6, "minute": 60 * 10**6, "hour": 3600 * 10**6}


def truncate_time(ts: ColumnOrName, unit: str) -> Column:
    """Start of the ``unit`` that holds a timestamp without time zone, as ``timestamp_ntz``.

    Unlike ``date_trunc``, which works on zoned timestamps in the session time
    zone, this never involves a zone: sub-day units truncate the microsecond
    count, calendar units truncate the calendar date. ``unit`` is one of
    second, minute, hour, day, week, month, quarter, year.
    """
    ts = _col(ts)
    if unit in _UNIT_MICROS:
        micros = epoch_micros(ts)
        return from_epoch_micros(micros - F.pmod(micros, F.lit(_UNIT_MICROS[unit])))
    day = F.to_date(ts)
    if unit == "day":
        return day.cast("timestamp_ntz")
    if unit in ("week", "month", "quarter", "year"):
        return F.trunc(day, unit).cast("timestamp_ntz")
    raise ValueError(f"unknown unit {unit!r}")
