"""Streaming NAV jobs: latest valued observation per code and one-minute intraday bars.

Both are stateful streaming aggregations without a watermark: late rows are
never dropped, and Spark keeps each group's state in the checkpoint, so a
restarted query resumes without losing or double-counting rows. The update
output mode emits only the groups a micro-batch changed; ``foreachBatch``
upserts them into an idempotent table (see :mod:`fundlens.streaming.upserts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.functions import epoch_micros, truncate_time
from fundlens.streaming.upserts import compact, current_state, write_batch
from fundlens.tables import SOURCE_SCHEMAS

LATEST_SCHEMA = "inner_code bigint, end_date timestamp_ntz, unit_nv decimal(18,4), update_time timestamp_ntz"
BAR_SCHEMA = ("inner_code bigint, minute timestamp_ntz, open decimal(18,4), high decimal(18,4), "
              "low decimal(18,4), close decimal(18,4), n bigint")


def read_table_stream(spark: SparkSession, path: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A Parquet folder of ``table`` rows as a stream, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def latest_nav(stream: DataFrame) -> DataFrame:
    """Per code, the valued row with the greatest ``end_date``, then ``update_time``, then ``id``."""
    valued = stream.where(F.col("end_date").isNotNull() & F.col("unit_nv").isNotNull())
    best = valued.groupBy("inner_code").agg(F.max(F.struct("end_date", "update_time", "id", "unit_nv")).alias("_b"))
    return best.select("inner_code", "_b.end_date", "_b.unit_nv", "_b.update_time")


def iopv_minute_bars(stream: DataFrame) -> DataFrame:
    """Per code and minute: open, high, low, close and count of intraday indicative values.

    Repeated deliveries (same ``id``) are dropped first by a streaming
    de-duplication whose state holds the ids seen.
    """
    rows = (stream.where((F.col("nv_source") == "iopv") & F.col("end_date").isNotNull()
                         & F.col("unit_nv").isNotNull())
            .dropDuplicates(["id"])
            .withColumn("minute", truncate_time("end_date", "minute")))
    first_key = F.struct(F.col("end_date"), (-epoch_micros("update_time")).alias("u"),
                         (-F.col("id")).alias("i"), F.col("unit_nv"))
    bars = rows.groupBy("inner_code", "minute").agg(
        F.min(first_key).alias("_open"), F.max(F.struct("end_date", "update_time", "id", "unit_nv")).alias("_close"),
        F.max("unit_nv").alias("high"), F.min("unit_nv").alias("low"), F.count(F.lit(1)).alias("n"))
    return bars.select("inner_code", "minute", F.col("_open.unit_nv").alias("open"), "high", "low",
                       F.col("_close.unit_nv").alias("close"), "n")


def start_upsert_stream(updates: DataFrame, output_path: str, checkpoint: str, available_now: bool = False,
                        keys: list[str] | None = None, compact_every: int | None = None) -> StreamingQuery:
    """Run ``updates`` in update mode, upserting each micro-batch into ``output_path``.

    With ``keys`` and ``compact_every``, every ``compact_every``-th batch also
    snapshots the table (see :func:`fundlens.streaming.upserts.compact`), so
    readers never scan more than that many batch folders plus one snapshot.
    """
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in updates.schema)

    def sink(df, batch_id):
        write_batch(df, batch_id, output_path)
        if keys and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(df.sparkSession, output_path, ddl, keys)

    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, output_path: str) -> DataFrame:
    return current_state(spark, output_path, LATEST_SCHEMA, ["inner_code"])


def read_bars(spark: SparkSession, output_path: str) -> DataFrame:
    return current_state(spark, output_path, BAR_SCHEMA, ["inner_code", "minute"])
