"""An idempotent upsert table for ``foreachBatch`` sinks.

Each micro-batch's changed rows go to their own folder ``batch_id=<n>``,
written with overwrite, so a batch replayed after a restart replaces its own
earlier attempt instead of adding to it. The table's current state is each
key's row from the highest batch.

:func:`compact` bounds what readers scan in long-running streams: it writes
the current state once as a snapshot folder and records, in a versioned
pointer file, up to which batch the snapshot reaches. Readers then read that
snapshot plus the later batches only. Nothing is deleted; old batch folders
can be archived by the table's owner.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.sources.files import path_exists, read_small_text, write_small_text


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


SNAPSHOT_POINTER = "_SNAPSHOT"


def _snapshot(spark: SparkSession, path: str) -> dict | None:
    text = read_small_text(spark, f"{path.rstrip('/')}/{SNAPSHOT_POINTER}")
    return json.loads(text) if text else None


def read_batches(spark: SparkSession, path: str, schema: str, up_to: int | None = None) -> DataFrame:
    """All rows written by :func:`write_batch` (with ``batch_id``), empty when none yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    df = spark.read.schema(f"{schema}, batch_id int").parquet(path)
    return df if up_to is None else df.where(F.col("batch_id") <= up_to)


def current_state(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """Each key's row from its highest batch (a compacted snapshot counts as its last batch)."""
    df = read_batches(spark, path, schema)
    snap = _snapshot(spark, path)
    if snap:
        df = (df.where(F.col("batch_id") > snap["up_to"])
              .unionByName(spark.read.schema(schema).parquet(snap["folder"])
                           .withColumn("batch_id", F.lit(snap["up_to"]).cast("int"))))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def compact(spark: SparkSession, path: str, schema: str, keys: list[str]) -> int | None:
    """Snapshot the current state so readers skip the batches it covers; returns the batch it reaches."""
    if not path_exists(spark, path):
        return None
    up_to = read_batches(spark, path, schema).agg(F.max("batch_id")).first()[0]
    if up_to is None:
        return None
    folder = f"{path.rstrip('/')}_snapshots/upto={up_to}-{uuid.uuid4().hex}"
    state = current_state(spark, path, schema, keys)
    state.write.mode("errorifexists").parquet(folder)
    write_small_text(spark, f"{path.rstrip('/')}/{SNAPSHOT_POINTER}", json.dumps({"up_to": up_to, "folder": folder}))
    return up_to
