"""Language-model scores of documents from the corpus' own n-gram counts.

Stupid backoff over word pairs: a word scores the share in which it follows
the word before it. At a text's start there is no pair, so the word's own share
counts, times 0.4. Every document's words count.

A score is a sum of logarithms of counts: each pair adds its own, and each word
before another takes its own away. So one table of counts, of words and pairs by
hash, is joined to the documents' words and pairs, and the products are summed.
What occurs once in the corpus has the logarithm 0 and needn't be joined. The
most frequent words and pairs, a list of bounded length, are looked up in the
tasks that read the texts, so no join key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.groups import id_bitmap
from fundlens.llm.words import hashed_words, mix, small_batches
from fundlens.session import materialize, shuffles_removed
from fundlens.tables import read_table

BACKOFF = 0.4
# Bits of the bitmap that tells tasks which words and pairs occur more than once (16 MB).
REPEATED_BITS = 1 << 27
# Most frequent words and pairs whose counts are sent to tasks (8 MB); all others are joined.
FREQUENT = 500_000


def _grams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a batch's words and of its pairs, the text each belongs to, and per text the index of its first word."""
    words, first = hashed_words(batch.column("text"), lower=True)
    owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
    inside = owner[1:] == owner[:-1]
    pairs = mix(mix(words[:-1], 1) + words[1:], 2)[inside]
    return words, pairs, owner, owner[1:][inside], first


def _sums(keys: np.ndarray, values: np.ndarray, owner: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct keys (of each owner) and the sums of their values."""
    order = np.argsort(keys, kind="stable") if owner is None else np.lexsort((keys, owner))
    keys, values = keys[order], values[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    if owner is not None:
        owner = owner[order]
        new[1:] |= owner[1:] != owner[:-1]
    at = np.flatnonzero(new)
    return (keys[at], np.add.reduceat(values, at), *(() if owner is None else (owner[at],)))


def gram_counts(docs: DataFrame) -> DataFrame:
    """``gram, count``: how often each word and each word pair occurs in all texts; ``gram`` null counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, pairs, *_ = _grams(batch)
            if len(words):
                grams = np.concatenate((words, pairs))
                grams, counts = _sums(grams, np.ones(len(grams), dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], names=["gram", "count"])
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([len(words)])], names=["gram", "count"])

    return docs.select("text").mapInArrow(run, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def document_grams(docs: DataFrame, repeated: np.ndarray, frequent: np.ndarray, logs: np.ndarray) -> DataFrame:
    """``doc_id, gram, weight, n_words, part``: how often the logarithm of each gram's count adds to a document's score.

    Grams whose bit isn't set in ``repeated`` are left out. One row a document has its ``n_words`` and no weight, and as
    ``part`` the sum for its ``frequent`` grams (sorted), whose logarithms are ``logs``; its id takes the place of a
    gram, so that these rows spread over a join's tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, pairs, word_owner, pair_owner, first = _grams(batch)
            sizes = np.diff(first)
            # A word counts against the score where another follows, and for it at the start.
            weights = np.full(len(words), -1, dtype=np.int32)
            weights[first[1:][sizes > 0] - 1] += 1
            weights[first[:-1][sizes > 0]] += 1
            grams = np.concatenate((words, pairs))
            weights = np.concatenate((weights, np.ones(len(pairs), dtype=np.int32)))
            owner = np.concatenate((word_owner, pair_owner))
            part = np.zeros(len(sizes))
            if len(frequent) and len(grams):
                at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
                found = frequent[at] == grams
                part = np.bincount(owner[found], weights[found] * logs[at[found]], len(sizes))
                grams, weights, owner = grams[~found], weights[~found], owner[~found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("doc_id"), pa.nulls(len(sizes), pa.int32()),
                                              pa.array(sizes), pa.array(part)], names=names)
            bit = grams & np.uint64(REPEATED_BITS - 1)
            known = (repeated[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
            if known.any():
                grams, weights, owner = _sums(grams[known], weights[known], owner[known])
                used = weights != 0
                n = int(used.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner[used])), pa.array(grams[used].view(np.int64)),
                     pa.array(weights[used].astype(np.int32)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64())], names=names)

    names = ["doc_id", "gram", "weight", "n_words", "part"]
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, gram long, weight int, n_words long, part double")


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_score, per_word``: the sum of the words' log scores (natural) and its mean.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``; other columns are ignored. Words are lower-cased. A null
    text and one without words have ``n_words`` 0, ``log_score`` 0 and a null mean.
    """
    with shuffles_removed(docs.sparkSession):  # the count of all pairs shuffles more than what follows
        counts = materialize(gram_counts(docs).where("count > 1 OR gram IS NULL"))
    total = counts.where("gram IS NULL").select("count").first()
    repeated = counts.where("gram IS NOT NULL")
    most = repeated.orderBy(F.desc("count"), "gram").limit(FREQUENT).toArrow()
    frequent, logs = most["gram"].to_numpy().view(np.uint64), np.log(most["count"].to_numpy())
    order = np.argsort(frequent)
    rows = document_grams(docs, id_bitmap(repeated.select(F.col("gram").alias("id")), REPEATED_BITS), frequent[order], logs[order])
    start = float(np.log(BACKOFF) - np.log(total[0] if total else 1))
    # Documents' own rows have no weight, and grams of chance hits no count; neither adds to the sum.
    return (rows.join(repeated, "gram", "left").groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), F.sum(F.coalesce("part", F.col("weight") * F.log("count"), F.lit(0.0))).alias("sum"))
            .select("doc_id", "n_words", F.expr(f"if(n_words > 0, sum + {start!r}D, 0D)").alias("log_score"))
            .withColumn("per_word", F.expr("if(n_words > 0, log_score / n_words, NULL)")))


def document_scores_job(spark, root):
    return score_documents(read_table(spark, root, "documents"))
