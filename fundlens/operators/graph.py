"""Graph operators on code links: connected components and pointer walks.

Both iterate joins from the Spark driver until a fixed point. Each round's
result is written to the shared checkpoint folder, which keeps the plan short
and lets a lost executor be recovered from the last round, not from the start
of the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import RunTables


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component``: smallest vertex reachable through undirected edges.

    Randomised contraction: in each round every vertex merges into the one among itself and its neighbours that comes
    first in a random order, new in each round. On average this halves the vertices left at least, whatever the graph's
    shape, so a chain of a million links takes some twenty rounds. The merges are then followed back.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    with RunTables(edges.sparkSession, "components") as tables:
        e = tables.keep("edges", e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
        merges = []
        while not merges or not e.isEmpty():
            turn = lambda v: F.struct(F.xxhash64(v, F.lit(len(merges))).alias("turn"), F.col(v).alias("v"))
            first = e.groupBy("a").agg(F.min(turn("b")).alias("b")).select("a", F.least("b", turn("a")).getField("v").alias("into"))
            merges.append(tables.keep(f"merges {len(merges)}", first))
            e = tables.keep("edges", e.join(merges[-1], "a").select("b", F.col("into").alias("x"))
                            .join(merges[-1].withColumnRenamed("a", "b"), "b").where(F.col("x") != F.col("into"))
                            .select(F.col("x").alias("a"), F.col("into").alias("b")).distinct())
        last = merges.pop()
        while merges:
            last = tables.keep("last", merges.pop().join(last.toDF("into", "last"), "into", "left")
                               .select("a", F.coalesce("last", "into").alias("into")))
        smallest = last.groupBy("into").agg(F.min("a").alias("component"))
        return last.join(smallest, "into").select(F.col("a").alias("vertex"), "component").checkpoint()


def _link_ends(tables: RunTables, name: str, links: DataFrame) -> DataFrame:
    """``code, at, hops, going`` for each code with a link: where its walk ends, or some code far along it if it never does.

    Each round joins the walks with themselves, which doubles their length. ``going`` tells whether ``at`` has a link too.
    """
    has_link = links.select(F.col("code").alias("next_code"), F.lit(True).alias("going"))
    walks = tables.keep(name, links.join(has_link, "next_code", "left").select(
        "code", F.col("next_code").alias("at"), F.lit(1).alias("hops"), F.coalesce("going", F.lit(False)).alias("going")))
    length, longest = 1, float("inf")
    while (going := walks.where("going").count()) and length < longest:
        # A walk that ends later passes one code after the other that is still going, so it can't end after this.
        longest = min(longest, length + going)
        onward = walks.select(F.col("code").alias("at"), F.col("at").alias("at_2"), F.col("hops").alias("hops_2"), F.col("going").alias("going_2"))
        further = walks.where("going").join(onward, "at").select("code", F.col("at_2").alias("at"), F.expr("hops + hops_2").alias("hops"), F.col("going_2").alias("going"))
        walks = tables.keep(name, walks.where("NOT going").unionByName(further))
        length *= 2
    return walks


def follow_links(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Walk each start along ``links`` (``code -> next_code``, at most one per code).

    ``starts``: column ``code``. Returns ``code, final_code, hops, cycle``: the
    walk stops at a code without a link, or after moving onto a code it has
    already visited (``cycle`` true). The number of joins grows with the
    logarithm of the longest walk.
    """
    links = links.where(F.col("code").isNotNull() & F.col("next_code").isNotNull())
    with RunTables(starts.sparkSession, "walks") as tables:
        links = tables.keep("links", links)
        walks = _link_ends(tables, "ends", links)
        endless = walks.where("going")
        ended = walks.where("NOT going").select("code", F.col("at").alias("final_code"), "hops", F.lit(False).alias("cycle"))
        if not endless.isEmpty():
            # Walks this long are on their cycle, and reach all of it from its own codes.
            on_cycle = tables.keep("on cycle", endless.select(F.col("at").alias("code")).distinct())
            cycles = connected_components(links.join(on_cycle, "code", "left_semi"), "code", "next_code")
            sizes = cycles.join(cycles.groupBy("component").agg(F.count("*").alias("size")), "component").select(F.col("vertex").alias("final_code"), "size")
            before = links.join(endless.select("code"), "code", "left_semi").join(on_cycle, "code", "left_anti")
            entered = _link_ends(tables, "entries", before).select("code", F.col("at").alias("final_code"), "hops")
            own = on_cycle.select("code", F.col("code").alias("final_code"), F.lit(0).alias("hops"))
            ended = ended.unionByName(entered.unionByName(own).join(sizes, "final_code").select(
                "code", "final_code", F.expr("hops + size").alias("hops"), F.lit(True).alias("cycle")))
        return starts.select("code").join(ended, "code", "left").select(
            "code", F.coalesce("final_code", "code").alias("final_code"), F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
            F.coalesce("cycle", F.lit(False)).alias("cycle")).checkpoint()
