"""Small local collections as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def local_source(spark: SparkSession, rows: list, schema: str, slices: int | None = None) -> DataFrame:
    """A DataFrame of ``rows`` with an explicit DDL ``schema``, spread over ``slices`` partitions.

    Meant for small reference inputs (parameter lists, demo rows); the rows
    pass through the Spark driver, so large data belongs in a table instead.
    """
    df = spark.createDataFrame(rows, schema)
    return df.repartition(slices) if slices else df
