"""Rendering values as text and normalising free-text names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def plain_integer_text(c: Column | str) -> Column:
    """An integer code as plain decimal text: no sign padding or separators."""
    return (F.col(c) if isinstance(c, str) else c).cast("bigint").cast("string")


def decimal_text(c: Column | str, missing: str = "") -> Column:
    """A value as text, keeping a decimal's scale ('1.0000'); NULL becomes ``missing``.

    Doubles print in Spark's shortest round-trip form, so the text parses back
    to the same double.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(missing))


def pair_line(field: Column | str, value: Column | str) -> Column:
    """The text-sink line of a pair: ``(field,value)``."""
    field = F.col(field) if isinstance(field, str) else field
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("("), field, F.lit(","), value, F.lit(")"))


@F.pandas_udf(StringType())
def _nfkc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFKC", t) if isinstance(t, str) else None)


def normalize_text(c: Column | str, lower: bool = False) -> Column:
    """Unicode NFKC, trimmed, inner white space collapsed to one space; empty is NULL.

    Only the NFKC step runs in Python (Arrow batches); trimming, collapsing and
    case folding are JVM expressions. ``(?U)`` makes ``\\s`` match Unicode
    white space, so full-width and no-break spaces count.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(_nfkc(c), r"(?U)\s+", " ")
    text = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    if lower:
        text = F.lower(text)
    return F.when(text != "", text)
