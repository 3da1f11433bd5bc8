"""Aggregates built from partial and final steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_mean(df: DataFrame, value: str) -> DataFrame:
    """One row ``total, n, mean`` over the non-NULL values of ``value``.

    The sum runs in ``decimal(38, s)`` so it cannot overflow for realistic
    tables; Spark computes partial sums and counts per task and merges them, so
    the slicing of the input never changes the result. An empty input gives
    ``total`` NULL, ``n`` 0 and ``mean`` NULL.
    """
    scale = df.schema[value].dataType.scale if hasattr(df.schema[value].dataType, "scale") else 0
    wide = F.col(value).cast(f"decimal(38,{scale})")
    agg = df.agg(F.sum(wide).cast(f"decimal(38,{scale})").alias("total"), F.count(value).alias("n"))
    return agg.select("total", "n",
                      F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n")).alias("mean"))


def two_level_aggregate(df: DataFrame, by: list[str], bucket: Column | str, value: str,
                        seed, inner=F.max, outer=F.sum) -> DataFrame:
    """Per key: ``inner`` over each bucket (floored at ``seed``), then ``outer`` over buckets.

    ``bucket`` is a column of the data, never the physical slicing, so the
    result does not depend on partitioning. Output: the key columns and
    ``total``.
    """
    bucket_col = F.col(bucket) if isinstance(bucket, str) else bucket
    per_bucket = (df.groupBy(*by, bucket_col.alias("_bucket"))
                  .agg(F.greatest(F.lit(seed).cast(df.schema[value].dataType), inner(value)).alias("_inner")))
    return per_bucket.groupBy(*by).agg(outer("_inner").alias("total"))
