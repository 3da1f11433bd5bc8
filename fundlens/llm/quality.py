"""Quality rules whose cut-offs rarely reject good documents.

Each document gets counts from its whole text, and a few shares from these.
Fixed base rules fail texts that are too short or repeat themselves. For every
share, labelled documents then choose a cut-off per language: among those
that, with high confidence, reject few good documents, the one that best tells
low quality from high. The confidence comes from the exact binomial tail and
holds for all cut-offs tried together. Everything is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.groups import small_side
from fundlens.session import materialize
from fundlens.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
# Of a language's good documents, the cut-offs together may reject this share, but for one set of languages in 20.
FALSE_REJECTIONS = 0.05
ERROR = 0.05
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.7)
# What each share compares: a column of counts and the one it is divided by.
SHARES = {"symbols": ("n_symbols", "word_chars"), "marks": ("n_marks", "n_words"), "capitals": ("n_capitals", "word_chars"),
          "repeated_lines": ("n_dup_lines", "n_lines"), "repeated_words": ("n_repeat_words", "n_words")}
_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, wherever the optimiser moves the expression."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs at least twice."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeats(by_hash: Column) -> Column:
        hash_at = lambda i: F.get(by_hash, i)["hash"]
        return F.sort_array(F.array_compact(F.transform(by_hash, lambda x, i: F.when(
            x["hash"].eqNullSafe(hash_at(i - 1)) | x["hash"].eqNullSafe(hash_at(i + 1)), x["at"]))))

    def count(windows: Column) -> Column:
        by_hash = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _let(by_hash, lambda s: _let(repeats(s), covered)))

    starts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return _let(F.transform(starts, lambda _, i: F.xxhash64(F.slice(words, i + 1, WINDOW))), count)


def _without(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, lang`` and the counts of each text: words, their characters, symbols, repeats and more. Null is empty."""
    text = F.coalesce("text", F.lit(""))
    from_words = lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
                                    _repeated_words(w).alias("n_repeat_words"))
    from_lines = lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"),
                         _let(F.array_remove(F.split(text, _SPACE), ""), from_words).alias("w"), _let(lines, from_lines).alias("l"),
                         _without(text, r"[#*$%&|<>]").alias("n_symbols"), _without(text, r"!").alias("n_marks"),
                         _without(text, r"\p{Lu}").alias("n_capitals")).select("doc_id", "lang", "w.*", "l.*", "n_symbols", "n_marks", "n_capitals")
    return counts.select("doc_id", "lang", *(F.col(c).cast("long").alias(c) for c in counts.columns[2:]))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` draws that hit with probability ``p``, exactly. For ``k`` below ``n``."""
    start = F.struct((n * F.log1p(F.lit(-p))).alias("term"), F.lit(0.0).alias("total"))
    step = lambda s, i: F.struct((s["term"] + F.log((n - i) / (i + 1)) + F.log(F.lit(p / (1 - p)))).alias("term"),
                                 (s["total"] + F.exp(s["term"])).alias("total"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, step, lambda s: s["total"])


def _levels() -> Column:
    """Per share, how many of the cut-offs the document exceeds."""
    return F.array(*(F.struct(F.lit(name).alias("share"), F.size(F.filter(
        F.array(*map(F.lit, CUTOFFS)), lambda c: F.col(part) > c * F.col(whole))).alias("level")) for name, (part, whole) in SHARES.items()))


def select_cutoffs(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang, share, level``: the chosen cut-off, as a place in ``CUTOFFS`` from 1, where one is safe and useful.

    ``labels``: ``doc_id`` and ``quality``, 1 for good and 0 for bad; other and null values are ignored. The documents
    are all those with a label that pass the base rules. With too few good ones, a language gets no cut-offs.
    """
    marked = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("good"))
    each = (measured.where(~base_failed()).join(marked, "doc_id").select("lang", "good", F.explode(_levels()).alias("s"))
            .groupBy("lang", "s.share", "s.level").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    totals = each.groupBy("lang", "share").agg(F.sum("good").alias("n"))
    tried = (each.where("level > 0").withColumn("level", F.explode(F.sequence(F.lit(1), "level")))
             .groupBy("lang", "share", "level").agg(F.sum("good").alias("k"), F.sum("bad").alias("caught")).join(totals, ["lang", "share"]))
    allowed = FALSE_REJECTIONS / len(SHARES)
    safe = F.when(F.col("k") < allowed * F.col("n"), binomial_tail(F.col("n"), F.col("k"), allowed)) <= ERROR / (len(SHARES) * len(CUTOFFS))
    return (tried.where(safe & (F.col("caught") > F.col("k"))).groupBy("lang", "share")
            .agg(F.max_by("level", F.struct(F.col("caught") - F.col("k"), "level")).alias("level")))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's counts, ``base_failed``, ``broken`` (the shares above their cut-off) and ``kept``.

    ``docs`` has a unique, non-null ``doc_id``, ``text`` and ``lang``; other columns are ignored. Null texts count as
    empty and fail the base rules; documents without a language form a group of their own.
    """
    measured = materialize(measure(docs))
    cutoffs = (select_cutoffs(measured, labels).groupBy("lang")
               .agg(F.collect_list(F.struct("share", "level")).alias("cutoffs")))
    # A language needs hundreds of good documents to get a cut-off, so this table is very small.
    judged = measured.join(small_side(materialize(cutoffs)), "lang", "left").withColumn("levels", _levels())
    broken = F.transform(F.filter("cutoffs", lambda c: F.exists("levels", lambda x: (x["share"] == c["share"]) & (x["level"] >= c["level"]))),
                         lambda c: c["share"])
    return (judged.withColumn("base_failed", base_failed()).withColumn("broken", F.coalesce(broken, F.array().cast("array<string>")))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)).drop("cutoffs", "levels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that pass all rules."""
    rejected = materialize(judge(docs, labels).where(~F.col("kept")).select("doc_id"))
    return docs.join(small_side(rejected), "doc_id", "left_anti").select(docs.columns)


def document_quality_job(spark, root):
    return judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
