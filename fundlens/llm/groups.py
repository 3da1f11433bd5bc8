"""Candidate pairs for grouping, without comparing all members of a group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.graph import connected_components

BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``max_rows`` rows; the join shuffles it otherwise.

    For narrow, already computed tables only: ``df`` is counted.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def id_bitmap(ids: DataFrame, size: int) -> np.ndarray:
    """The bytes of a bitmap of ``size`` bits, a power of two, in which the bit of every ``id``, modulo that size, is set."""
    bit = F.col("id").bitwiseAND(size - 1)
    words = (ids.select(F.shiftright(bit, 6).alias("word"), F.expr("1L << int(id & 63)").alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    bitmap = np.zeros(size // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def shared_keys(rows: DataFrame) -> DataFrame:
    """The rows ``key, id, ...`` whose key belongs to more than one id. Most keys have one, and go after one shuffle."""
    key = Window.partitionBy("key")
    return (rows.withColumn("shared", F.min("id").over(key) < F.max("id").over(key))
            .where("shared").drop("shared").distinct())


def leader_pairs(rows: DataFrame, comparable: Column, leaders: int = 16, least: int = 1) -> DataFrame:
    """``a < b``: every id with a few leaders of each key it has, if the two meet in ``least`` keys.

    ``rows``: ``key``, ``id`` and what ``comparable`` reads; that condition sees the two sides as ``x`` and ``y``. The
    leaders are the ids that come first under ``leaders`` random orders, the same for all keys. At most ``leaders`` pairs
    a row, however large a key's group is.
    """
    rest = F.struct(*(c for c in rows.columns if c != "key"))
    first = [F.min(F.struct(F.xxhash64("id", F.lit(k)).alias("turn"), rest.alias("row"))).alias(f"y{k}") for k in range(leaders)]
    chosen = (rows.groupBy("key").agg(F.count("*").alias("k"), *first).where("k > 1")
              .select("key", F.explode(F.array_distinct(F.array(*(f"y{k}.row" for k in range(leaders))))).alias("y")))
    return (rows.select("key", rest.alias("x")).join(chosen, "key").where((F.col("x.id") != F.col("y.id")) & comparable)
            .select("key", F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
            .groupBy("a", "b").agg(F.count("*").alias("k")).where(F.col("k") >= least).select("a", "b"))


def pairs_between_groups(rows: DataFrame, links: DataFrame, comparable: Column, least: str = "1") -> DataFrame:
    """``a < b``: every two ids that share ``least`` keys or more and that ``links`` don't connect yet.

    ``rows`` as for ``leader_pairs``. Of each key's rows, only those outside its largest group meet the others, so a
    large group that is already connected costs nothing, and one more id costs a pair for each member.
    """
    groups = connected_components(links, "a", "b").select(F.col("vertex").alias("id"), "component")
    rows = rows.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).checkpoint()
    largest = (rows.groupBy("key", "component").agg(F.count("*").alias("k"))
               .groupBy("key").agg(F.max_by("component", F.struct("k", "component")).alias("largest"),
                                   F.count("*").alias("n_groups")).where("n_groups > 1").select("key", "largest"))
    rest = [c for c in rows.columns if c != "key"]
    outside = rows.join(largest, "key").where(F.col("component") != F.col("largest")).select("key", "largest", F.struct(*rest).alias("x"))
    # Two ids that are both outside meet twice in a key; it counts once, and all their keys count together.
    once = (F.col("y.component") == F.col("largest")) | (F.col("x.id") < F.col("y.id"))
    met = (outside.join(rows.select("key", F.struct(*rest).alias("y")), "key")
           .where((F.col("x.component") != F.col("y.component")) & once & comparable)
           .groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
           .agg(F.count("*").alias("k"), F.min(F.expr(least)).alias("least")))
    return met.where("k >= least").select("a", "b")
