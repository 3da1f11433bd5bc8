"""Collocations: phrases whose words occur together far more often than apart.

A phrase of two to four words is cut in two wherever it scores lowest, and the
score is the share of the two parts' occurrences that the phrase makes up. The
best phrases of each language are found without counting all longer phrases:

* A phrase occurs no more often than its first words do, so these words' counts
  bound the score of every phrase that starts with them; its last words bound
  it alike.
* Starting with the pairs, only phrases whose bound reaches a floor grow by a
  word. The floor of a language is the score of so many of its best pairs; it
  drops until enough phrases at or above it survive.
* A phrase at or above the floor has both bounds there, so every phrase one word
  longer has been counted, which decides whether it is only a part of a longer
  one.

Counting is a scan over whole texts, summed by Spark. Tasks get bitmaps of fixed
size that say which phrases may grow; a chance hit costs time only. Phrases are
told apart by 64-bit hashes within a batch, and by their text between batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.groups import id_bitmap
from fundlens.llm.words import batch_words, mix, shingle_hashes, small_batches, utf8_buffer
from fundlens.session import materialize
from fundlens.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
BEST = 2000
# A phrase goes when a longer one has at least this share of its occurrences.
PART_PERCENT = 80
SCALE = 1_000_000
BITMAP_BITS = 1 << 26
UNKNOWN = "und"

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _ENDS_PIECE.copy()
_GAPS[[0x20, 0x09]] = True


def _has(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    bit = grams & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _pieces(texts: pa.Array, first: np.ndarray) -> np.ndarray:
    """For each word a number that it shares with the words of its piece."""
    data, offsets = utf8_buffer(texts)
    solid = ~_GAPS[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = solid[heads]
    return np.cumsum(_ENDS_PIECE[data], dtype=np.int64)[begins] + np.repeat(np.arange(len(texts)), np.diff(first))


def count_phrases(texts: DataFrame, size: int, allowed: dict[str, np.ndarray], named: bool = True) -> DataFrame:
    """Phrases of ``size`` words with their counts, one row for each of a task's batches: ``lang, phrase, gram, n``.

    ``gram`` is a hash of language and phrase; without ``named``, only ``gram, n`` are returned. ``allowed`` holds bitmaps
    of such hashes: ``words`` and ``pairs`` that a phrase must consist of, and phrases one word shorter of which it must
    begin with one of ``heads`` or end with one of ``tails``. For single words, rows with a null ``phrase`` count all
    words of a language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, first = batch_words(batch.column("text"), lower=True, gaps=_GAPS)
            places = len(words) - size + 1
            if places < 1:
                continue
            index = words.indices.to_numpy()
            own = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)[index]
            names = batch.column("lang").dictionary_encode()
            lang = np.repeat(names.indices.to_numpy(), np.diff(first))
            salt = pd.util.hash_array(names.dictionary.to_numpy(zero_copy_only=False), categorize=False)[lang]
            grams = lambda n: mix(shingle_hashes(own, n) ^ salt[:len(own) - n + 1], n)
            piece = _pieces(batch.column("text"), first)
            good = piece[size - 1:] == piece[:places]
            for part, bitmap in ((1, allowed.get("words")), (2, allowed.get("pairs"))):
                if bitmap is not None:
                    hit = _has(bitmap, grams(part))
                    for k in range(size - part + 1):
                        good &= hit[k:k + places]
            if "heads" in allowed:
                shorter = grams(size - 1)
                good &= _has(allowed["heads"], shorter[:-1]) | _has(allowed["tails"], shorter[1:])
            at = np.flatnonzero(good)
            found, example, n = np.unique(grams(size)[at], return_index=True, return_counts=True)
            columns = {"gram": pa.array(found.view(np.int64)), "n": pa.array(n)}
            if named:
                at = at[example]
                phrase = [words.dictionary.take(pa.array(index[at + k])).cast(pa.large_string()) for k in range(size)]
                columns = {"lang": names.dictionary.take(pa.array(lang[at])),
                           "phrase": pc.binary_join_element_wise(*phrase, pa.scalar(" ", pa.large_string())).cast(pa.string()), **columns}
            yield pa.RecordBatch.from_pydict(columns)
            if size == 1:
                total = np.bincount(lang, minlength=len(names.dictionary))
                none = pa.nulls(len(total))
                yield pa.RecordBatch.from_pydict({"lang": names.dictionary, "phrase": none.cast(pa.string()), "gram": none.cast(pa.int64()), "n": pa.array(total)})

    return texts.mapInArrow(run, ("lang string, phrase string, " if named else "") + "gram long, n long")


def _frequent(counted: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, gram, a``: phrases that occur ``least`` times or more, and the totals of the languages."""
    return materialize(counted.groupBy("lang", "phrase").agg(F.first("gram").alias("gram"), F.sum("n").alias("a"))
                       .where((F.col("a") >= least) | F.col("phrase").isNull()))


def _share(a: str, parts: str) -> Column:
    """``2 * a / parts`` in millionths, rounded down."""
    return F.expr(f"{2 * SCALE} * cast({a} AS decimal(20, 0)) div ({parts})")


def score_phrases(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrases`` (``lang, phrase, a``) with ``l, r, score`` of their lowest-scoring cut; of equal cuts the first counts.

    ``known`` (``lang, phrase, a``) has the counts of the parts. A phrase without all of them is left out.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", words.alias("words")).select(
        "*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    part = lambda start, n: F.array_join(F.slice("words", start, n), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", F.size("words").alias("size"), part(1, F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.size("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    return (cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.count("*").alias("cuts"), F.first("size").alias("size"),
                                               F.min(F.struct(_share("a", "l + r").alias("score"), "k", "l", "r")).alias("cut"))
            .where("cuts = size - 1").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _growing(phrases: DataFrame, words: DataFrame, floors: DataFrame) -> dict[str, np.ndarray]:
    """Bitmaps of the phrases whose bound reaches their language's floor, by their first (``heads``) and last words (``tails``)."""
    bounded = phrases.join(floors, "lang")
    found = {}
    for name, place in (("heads", 1), ("tails", -1)):
        ends = words.select("lang", F.col("phrase").alias("word"), F.col("a").alias("w"))
        reach = bounded.withColumn("word", F.element_at(F.split("phrase", " "), place)).join(ends, ["lang", "word"]).where(_share("a", "w + a") >= F.col("floor"))
        found[name] = id_bitmap(reach.select(F.col("gram").alias("id")), BITMAP_BITS)
    return found


def _best(found: DataFrame, best: int) -> DataFrame:
    """The first ``best`` rows of each language, with their ``rank``. Parts of a language are cut down first, so no task sorts it whole."""
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    return (found.withColumn("rank", part).where(F.col("rank") <= best)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best))


def collocations(docs: DataFrame, best: int = BEST, least: int = LEAST_COUNT, first_pairs: int | None = None) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of each language by score, then ``a``, then text.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null counts as empty); other columns are ignored. Words
    are lower-cased (A-Z), and no phrase reaches over punctuation or a line's end. ``a`` counts the phrase, at least
    ``least``, ``l`` and ``r`` its two parts and ``n`` all words of the language. A phrase is left out when a longer one
    around it has ``PART_PERCENT`` percent of its occurrences. A language without such phrases has no rows.
    ``first_pairs`` sets how many of the best pairs the first floor takes in, and with it the work, not the result.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    counted = _frequent(count_phrases(texts, 1, {}), least)
    words, totals = counted.where("phrase IS NOT NULL"), counted.where("phrase IS NULL").select("lang", F.col("a").alias("n"))
    common = {"words": id_bitmap(words.select(F.col("gram").alias("id")), BITMAP_BITS)}
    often = count_phrases(texts, 2, common, named=False).groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    common = {"pairs": id_bitmap(often.select(F.col("gram").alias("id")), BITMAP_BITS)}
    pairs = _frequent(count_phrases(texts, 2, common), least)
    scored = materialize(score_phrases(pairs, words))
    at_least = scored.groupBy("lang", "score").count().withColumn(
        "count", F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score"))))

    taken, open_langs, done = first_pairs or 2 * best, totals.select("lang"), None
    while True:
        # The score of that many pairs; without so many, everything grows.
        floors = materialize(open_langs.join(at_least.where(F.col("count") >= taken), "lang", "left")
                             .groupBy("lang").agg(F.coalesce(F.max("score"), F.lit(0)).alias("floor")))
        known, longest = words.unionByName(pairs), pairs
        for size in range(3, LONGEST + 1):
            longest = _frequent(count_phrases(texts, size, common | _growing(longest, words, floors)), least)
            known = known.unionByName(longest)
        longer = known.where(F.size(F.split("phrase", " ")) > 2)
        high = scored.unionByName(score_phrases(longer, known)).join(floors, "lang").where("score >= floor")
        without = lambda end: F.regexp_replace("phrase", end, "")
        around = (longer.select("lang", "a", F.explode(F.array(without("^[^ ]+ "), without(" [^ ]+$"))).alias("phrase"))
                  .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
        whole = materialize(high.join(around, ["lang", "phrase"], "left").where(
            F.col("around").isNull() | (100 * F.col("around") < PART_PERCENT * F.col("a"))).drop("around"))
        settled = (floors.join(whole.groupBy("lang").count(), "lang", "left")
                   .where((F.col("floor") == 0) | (F.col("count") >= best)).select("lang"))
        found = materialize(_best(whole.join(settled, "lang", "left_semi"), best))
        done = found if done is None else done.unionByName(found)
        open_langs = materialize(floors.join(settled, "lang", "left_anti").select("lang"))
        if open_langs.isEmpty():
            return done.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        taken *= 8


def document_collocations_job(spark, root):
    return collocations(read_table(spark, root, "documents"))
