"""Near-duplicate documents by an exact Jaccard join of word shingles.

Two documents link when their sets of lower-cased five-word shingles have a
Jaccard similarity of at least 0.8. The join finds every such link's group and
never compares all members of a group with each other:

1. One pass gives each document its set's identity and size, and the set's
   smallest shingle under several random orders. Equal sets are one set from
   here on, however many copies there are.
2. Sets that share smallest shingles are compared with a few leaders each. Large
   groups of near copies become connected by a few comparisons a member.
3. Prefix filter, which loses nothing: under any global order of shingles, two
   similar sets share a token among their first fifth, and a tenth of their
   tokens among their first three tenths. Candidates come from a join on the
   longer prefixes and must also share a token of the shorter ones under each
   of several other orders before their sets are compared. Only sets of different
   groups from step 2 meet here. All orders put frequent shingles last, so
   common passages rarely make candidates.
4. Connected groups of all confirmed links.

Frequent shingles are counted by lossy counting over all documents. The counts
shape the order, and with it the work, but not the result. Shingles are
compared by 64-bit hashes, as are whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.groups import id_bitmap, leader_pairs, pairs_between_groups, shared_keys, small_side
from fundlens.llm.words import mix, shingle_sets, small_batches
from fundlens.operators.graph import connected_components
from fundlens.session import materialize
from fundlens.tables import read_table

SIMILAR_PERCENT = 80
LEADER_ORDERS = 6
FILTER_ORDERS = 3
# Longest list of frequent shingles sent to tasks (8 MB); a longer one is cut to the most frequent.
MAX_FREQUENT = 500_000
# Bits of the bitmap that tells tasks which documents' sets are wanted (2 MB).
WANTED_BITS = 1 << 24


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(next(iter(columns.values()))), f.type)
         for f in schema], schema=schema)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays) if arrays else np.zeros(0, np.int64))


def _set_id(s: np.ndarray) -> int:
    return int(mix(np.array([mix(s, 90).sum() + np.uint64(len(s))], dtype=np.uint64), 91).view(np.int64)[0])


def shingle_profile(docs: DataFrame) -> DataFrame:
    """One pass over the texts: a row per document, and rows counting shingles that repeat between documents.

    Document rows: ``doc_id, n_shingles, set_id, minima`` (null ``set_id`` and ``minima`` for an empty set).
    Count rows (``doc_id`` null): ``token, repeats``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()),
                        ("minima", pa.list_(pa.int64())), ("token", pa.int64()), ("repeats", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, ids, minima, distinct = [], [], [], {}
            for s in shingle_sets(batch.column("text")):
                sizes.append(len(s))
                ids.append(_set_id(s) if len(s) else None)
                minima.append(_signed(np.array([mix(s, k).min() for k in range(LEADER_ORDERS)])) if len(s)
                              else np.zeros(0, np.int64))
                if len(s):
                    distinct[ids[-1]] = s
            yield _rows(schema, doc_id=batch.column("doc_id"), n_shingles=sizes, set_id=ids, minima=_lists(minima))
            if distinct:
                tokens = np.sort(np.concatenate(list(distinct.values())))
                runs = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1], [True])))
                repeats = np.diff(runs)
                often = repeats > 1
                if often.any():
                    yield _rows(schema, token=_signed(tokens[runs[:-1][often]]), repeats=repeats[often])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id long, minima array<long>, token long, repeats long")


def frequent_tokens(profile: DataFrame, least: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Shingles counted at least ``least`` times and their levels (log2 of the count), sorted by shingle."""
    found = (profile.where(F.col("token").isNotNull()).groupBy("token").agg(F.sum("repeats").alias("n"))
             .where(F.col("n") >= least).orderBy(F.desc("n"), "token").limit(MAX_FREQUENT).toArrow())
    tokens = found["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.minimum(np.log2(found["n"].to_numpy()[order]), 31).astype(np.uint64)


def prefix_tokens(s: np.ndarray, order: int, frequent: tuple[np.ndarray, np.ndarray], shared: int = 1) -> np.ndarray:
    """The tokens of a set that come first under global order ``order``: enough that a similar set has ``shared`` of them.

    A token's place is its frequency level, then a hash that differs by order.
    """
    tokens, levels = frequent
    key = mix(s, 100 + order) >> np.uint64(5)
    if len(tokens):
        at = np.minimum(np.searchsorted(tokens, s), len(tokens) - 1)
        key |= np.where(tokens[at] == s, levels[at], np.uint64(0)) << np.uint64(59)
    n = len(s)
    length = n - (SIMILAR_PERCENT * n + 99) // 100 + shared
    return _signed(np.partition(key, length - 1)[:length])


def _prefix_rows(docs: DataFrame, frequent) -> DataFrame:
    """``key, id, n``: the prefix tokens of every set under the first order, the set and its size."""
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = {_set_id(s): s for s in shingle_sets(batch.column("text")) if len(s)}
            if found:
                prefixes = [prefix_tokens(s, 0, frequent, 1 + len(s) // 10) for s in found.values()]
                lengths = [len(p) for p in prefixes]
                yield _rows(schema, key=np.concatenate(prefixes), id=np.repeat(list(found), lengths),
                            n=np.repeat([len(s) for s in found.values()], lengths))

    return docs.select("text").mapInArrow(run, "key long, id long, n long")


def _sets(docs: DataFrame, sets: DataFrame, pairs: DataFrame, frequent) -> DataFrame:
    """``set_id, shingles, first1, ...``: the sets named in ``pairs``, and their prefixes under the other orders.

    Each set is computed from one document. A bitmap of bounded size picks the documents inside the scan, so texts
    are not shuffled to be matched; a chance hit costs time only, as joins with the pairs drop it.
    """
    named = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    picked = materialize(sets.join(named, "set_id", "left_semi").select("example"))
    wanted = id_bitmap(picked.select(F.col("example").alias("id")), WANTED_BITS)
    lists = ["shingles", *(f"first{k}" for k in range(1, FILTER_ORDERS))]
    schema = pa.schema([("example", pa.int64()), ("set_id", pa.int64()), *((x, pa.list_(pa.int64())) for x in lists)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            bit = batch.column("doc_id").to_numpy() % WANTED_BITS
            batch = batch.filter(pa.array((wanted[bit >> 3] >> (bit & 7)) & 1 == 1))
            if not batch.num_rows:
                continue
            found = [(i, s) for i, s in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"))) if len(s)]
            if found:
                own = {f"first{k}": _lists([prefix_tokens(s, k, frequent) for _, s in found]) for k in range(1, FILTER_ORDERS)}
                yield _rows(schema, example=[i for i, _ in found], set_id=[_set_id(s) for _, s in found],
                            shingles=_lists([_signed(s) for _, s in found]), **own)

    rows = docs.select("doc_id", "text").mapInArrow(
        run, "example long, set_id long, " + ", ".join(f"{x} array<long>" for x in lists))
    return rows.join(small_side(picked), "example", "left_semi").drop("example")


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, frequent) -> DataFrame:
    """The pairs ``a, b`` of set ids whose sets are similar."""
    found = materialize(_sets(docs, sets, pairs, frequent))
    a, b = (found.select(F.col("set_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in found.columns[1:])) for x in "ab")
    both = pairs.select("a", "b").join(a, "a").join(b, "b")
    for k in range(1, FILTER_ORDERS):
        both = both.where(F.arrays_overlap(f"first{k}_a", f"first{k}_b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.where(100 * common >= SIMILAR_PERCENT * (F.size("shingles_a") + F.size("shingles_b") - common)).select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: each document's group of near duplicates.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``; other columns are ignored. ``n_shingles`` is the size
    of the shingle set; a text of one to four words has one shingle, the whole sequence. ``component_id`` is the
    smallest ``doc_id`` that links reach, the document's own included. A null text and one without words have an empty
    set and link with nothing. Equal texts share a group. An empty table gives an empty result.
    """
    profile = materialize(shingle_profile(docs))
    members = profile.where(F.col("doc_id").isNotNull())
    sets = materialize(members.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(
        F.min("doc_id").alias("example"), F.first("n_shingles").alias("n"), F.first("minima").alias("minima")))
    frequent = frequent_tokens(profile)

    # Sets of sizes too different can't be similar.
    comparable = F.expr(f"100 * x.n >= {SIMILAR_PERCENT} * y.n AND 100 * y.n >= {SIMILAR_PERCENT} * x.n")
    smallest = sets.select(F.posexplode("minima").alias("order", "token"), F.col("set_id").alias("id"), "n")
    near = materialize(leader_pairs(smallest.select(F.struct("order", "token").alias("key"), "id", "n"), comparable, least=2))
    links = materialize(_links(docs, sets, near, frequent))

    rows = shared_keys(_prefix_rows(docs, frequent))
    meet = materialize(pairs_between_groups(rows, links, comparable, least="1 + least(x.n, y.n) div 10"))
    links = links.unionByName(_links(docs, sets, meet, frequent))
    groups = connected_components(links, "a", "b").select(F.col("vertex").alias("set_id"), "component")

    labelled = members.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    smallest = labelled.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents left when each group of near duplicates keeps the one with the smallest ``doc_id``.

    Columns are those of ``docs``. Documents without words are kept.
    """
    others = materialize(near_duplicate_groups(docs).where(F.col("component_id") != F.col("doc_id")).select("doc_id"))
    return docs.join(small_side(others), "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark, root):
    return near_duplicate_groups(read_table(spark, root, "documents"))
