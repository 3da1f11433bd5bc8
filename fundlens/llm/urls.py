"""Allow and block lists for web addresses.

A listed address is a host and the beginning of a path; it covers all
subdomains and longer paths. Pages look up every listed address that could
cover them. A blocked Bloom filter of the list, one 64-bit block an address,
passes only possible hits on to an exact join with the list, which removes the
chance ones. The filter's size is fixed, so it can always be broadcast; a list
of any length works, longer ones with more chance hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.tables import read_table

FILTER_BLOCKS = 1 << 20
BITS_PER_ENTRY = 4
# Top-level and page rules: verdict, host, beginning of the path.
DEFAULT_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
                 ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path without query and fragment; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _bits(key: Column) -> Column:
    """The bits of an entry within its block, four numbers of six bits taken from a second hash."""
    h = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("long")
    for k in range(BITS_PER_ENTRY):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")))
    return bits


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page; the longest rule that covers a page decides.

    Of equally long ones it is that of the longer host.

    ``pages``: a unique, non-null ``page_id`` and ``url``; other columns are ignored. ``rules``: ``verdict`` (``allow`` or
    ``block``), ``host`` and ``path``, the beginning of one. Pages that no rule covers, null addresses among them, are
    allowed and have a null ``rule``. Of one address listed twice, ``block`` wins. An empty list allows everything.
    """
    listed = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    entry = F.struct("host", "path")
    bloom = listed.select(_block(entry).alias("block"), _bits(entry).alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("filter"))
    # How many labels and characters listed addresses have: a few combinations, however long the list.
    shapes = [tuple(r) for r in listed.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()]

    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    fits = lambda labels, length: F.when(
        (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length),
        F.struct(F.substring_index("host", ".", -labels).alias("host"), F.substring("path", 1, length).alias("path")))
    keys = parsed.select("page_id", F.explode(F.array_compact(F.array(*(fits(*s) for s in shapes)))).alias("key")) \
        if shapes else parsed.select("page_id", F.lit(None).cast("struct<host:string,path:string>").alias("key")).where(F.lit(False))
    possible = (keys.withColumn("block", _block(F.col("key"))).join(F.broadcast(bloom), "block")
                .where(F.col("filter").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key"))))
    hits = (possible.select("page_id", F.col("key.host").alias("host"), F.col("key.path").alias("path")).join(listed, ["host", "path"])
            .groupBy("page_id").agg(F.max_by(F.struct(F.concat("host", "path").alias("rule"), "verdict"),
                                             F.struct(F.length("host") + F.length("path"), F.length("host"))).alias("hit")))
    return parsed.join(hits, "page_id", "left").select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit("allow")).alias("verdict"))


def page_verdicts_job(spark, root):
    rules = spark.createDataFrame(DEFAULT_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, root, "pages"), rules)
