"""Pick the latest observation per group with a hash aggregate.

``max(struct(date, value))`` picks the latest observation and breaks ties on
the value, but Spark plans an aggregate over a struct as a sort aggregate. The
helpers here pack a date (or a timestamp) and a ``decimal(18,4)`` value into one
exact decimal whose order is (time, value). ``max`` over it stays a hash
aggregate with map-side partial aggregation, so a per-code "latest NAV" needs
no shuffle of the NAV rows themselves. ``unpack_*`` recover both parts exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.functions.dates import epoch_micros, from_epoch_micros

# decimal(18,4) values lie strictly between -10**14 and 10**14, so after adding
# _VALUE_SHIFT they fit below _VALUE_SPAN and never borrow from the time part.
_VALUE_SHIFT = 10**14
_VALUE_SPAN = 10**15
# Day numbers since 1970 shifted to be positive for every date Spark accepts.
_DAY_SHIFT = 1_000_000
# Microsecond numbers since 1970 shifted likewise (years 1 to 9999).
_MICRO_SHIFT = 10**18


def _span() -> Column:
    return F.lit(_VALUE_SPAN).cast("decimal(16,0)")


def latest_of(time: Column, value: Column, by: str = "date") -> Column:
    """Sortable key of (time, value); ``by`` is ``"date"`` or ``"timestamp"``.

    NULL when either part is NULL, so ``max`` skips such rows.
    """
    if by == "date":
        t = (F.datediff(time, F.lit("1970-01-01").cast("date")) + F.lit(_DAY_SHIFT)).cast("decimal(7,0)")
    elif by == "timestamp":
        t = (epoch_micros(time) + F.lit(_MICRO_SHIFT)).cast("decimal(19,0)")
    else:
        raise ValueError(f"unknown time kind {by!r}")
    shifted = value.cast("decimal(18,4)") + F.lit(_VALUE_SHIFT).cast("decimal(15,0)")
    return t * _span() + shifted


def unpack_value(packed: Column) -> Column:
    """The ``decimal(18,4)`` value of a key made by :func:`latest_of`."""
    return ((packed % _span()) - F.lit(_VALUE_SHIFT).cast("decimal(15,0)")).cast("decimal(18,4)")


def _time_part(packed: Column) -> Column:
    return ((packed - (packed % _span())) / _span()).cast("decimal(20,0)").cast("bigint")


def unpack_date(packed: Column) -> Column:
    """The date of a key made by :func:`latest_of` with ``by="date"``."""
    return F.date_add(F.lit("1970-01-01").cast("date"), (_time_part(packed) - F.lit(_DAY_SHIFT)).cast("int"))


def unpack_time(packed: Column) -> Column:
    """The timestamp of a key made by :func:`latest_of` with ``by="timestamp"``."""
    return from_epoch_micros(_time_part(packed) - F.lit(_MICRO_SHIFT))
