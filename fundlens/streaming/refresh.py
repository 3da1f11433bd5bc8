"""Streaming refresh of trailing returns as NAV and factor rows arrive.

NAV and factor rows are read as two streams and merged into one. Each
micro-batch is handled in ``foreachBatch``:

1. its rows are landed under ``batch_id=<n>`` (overwritten on replay, so a
   restarted batch never lands twice);
2. the codes it touched are read from the landed rows as a small DataFrame;
3. the trailing-return job runs on the landed history of those codes only,
   against the static fund tables, so only funds whose inputs changed are
   recomputed;
4. their fields are upserted into the named hash.

No watermark is set, so late rows are never dropped; progress lives in the
stream's checkpoint. Upserts are idempotent, which makes replays safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.plans.publish import return_pairs
from fundlens.plans.returns import DEFAULT_RULES, ReturnRules, fund_trailing_return
from fundlens.sources.hashes import write_hash
from fundlens.streaming.upserts import read_batches, write_batch
from fundlens.tables import SOURCE_SCHEMAS, FundTables

_NAV_COLS = [c.split()[0] for c in SOURCE_SCHEMAS["net_value"].split(", ")]
_FACTOR_COLS = [c.split()[0] for c in SOURCE_SCHEMAS["adjusting_factor"].split(", ")]


def _tagged(nav_stream: DataFrame, factor_stream: DataFrame) -> DataFrame:
    """One stream of both kinds: ``kind`` plus a struct of each kind's columns."""
    nav = nav_stream.select(F.lit("nav").alias("kind"), "inner_code", F.struct(*_NAV_COLS).alias("nav"),
                            F.lit(None).cast(f"struct<{SOURCE_SCHEMAS['adjusting_factor']}>")
                            .alias("factor"))
    factor = factor_stream.select(F.lit("factor").alias("kind"), "inner_code",
                                  F.lit(None).cast(nav.schema["nav"].dataType).alias("nav"),
                                  F.struct(*_FACTOR_COLS).alias("factor"))
    return nav.unionByName(factor)


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, static: FundTables, landing: str,
                  store, hash_name: str, rules: ReturnRules = DEFAULT_RULES) -> None:
    """Land one micro-batch and re-publish the returns of the funds it touches.

    The touched codes are read back from the landed rows, one column of them, so no batch is held in memory.
    """
    landed = {"nav": f"{landing}/net_value", "factor": f"{landing}/adjusting_factor"}
    for kind, folder in landed.items():
        write_batch(batch.where(F.col("kind") == kind).select(f"{kind}.*"), batch_id, folder)
    codes = [read_batches(spark, folder, "inner_code bigint").where(F.col("batch_id") == batch_id).select("inner_code")
             for folder in landed.values()]
    touched = codes[0].unionByName(codes[1]).distinct().checkpoint(eager=True)
    nav = read_batches(spark, landed["nav"], SOURCE_SCHEMAS["net_value"], batch_id).drop("batch_id")
    factors = read_batches(spark, landed["factor"], SOURCE_SCHEMAS["adjusting_factor"], batch_id).drop("batch_id")
    t = static.replace(net_value=nav.join(touched, "inner_code", "left_semi"),
                       adjusting_factor=factors.join(touched, "inner_code", "left_semi"))
    pairs = return_pairs(fund_trailing_return(t, rules)).checkpoint(eager=True)
    write_hash(pairs, hash_name, store)


def start_return_refresh(spark: SparkSession, nav_stream: DataFrame, factor_stream: DataFrame, static: FundTables,
                         landing: str, store, hash_name: str, checkpoint: str, available_now: bool = False,
                         rules: ReturnRules = DEFAULT_RULES) -> StreamingQuery:
    """Start the refresh stream; ``static`` supplies the six non-streaming tables."""
    writer = (_tagged(nav_stream, factor_stream).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: refresh_batch(spark, df, batch_id, static, landing, store,
                                                               hash_name, rules)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
