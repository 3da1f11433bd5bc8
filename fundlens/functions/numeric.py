"""Numeric conversions and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double(c: Column | str) -> Column:
    """Exact decimal or integer to the nearest double; NULL stays NULL."""
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def guarded_return(end: Column | str, start: Column | str) -> Column:
    """``end / start - 1`` in doubles; NULL when ``start`` is zero or either side is NULL."""
    end = to_double(end)
    start = to_double(start)
    return F.try_divide(end, F.when(start != 0, start)) - F.lit(1.0)
