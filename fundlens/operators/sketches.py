"""Cheap skew and cardinality estimates that stay exact where it matters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import materialize


def heavy_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """``key, rows``: keys carrying more than ``share`` of all rows (repeats count).

    Counting per key is a hash aggregate whose partial step leaves one row per
    key and task, so it costs no more than a sketch and its counts are exact.
    The per-key counts are materialised and the total is summed from them, so
    the input is read once.
    """
    counts = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")))
    total = counts.select(F.sum("rows")).scalar()
    return counts.where(F.col("rows") > F.lit(share) * total)


def distinct_count_per_group(df: DataFrame, group: str, key: str) -> DataFrame:
    """``group, n_distinct``: distinct non-NULL ``key`` values per ``group``, exactly.

    The distinct pairs are spread by both columns, so no task holds a group.
    """
    return df.select(group, key).distinct().groupBy(group).agg(F.count(key).alias("n_distinct"))
