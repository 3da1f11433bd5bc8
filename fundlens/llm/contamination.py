"""Benchmark passages in training documents: find them, cut them out or drop the documents.

The windows of ten words of all benchmark items form a hash set that every task
receives. Tasks scan the windows of whole documents, look them up in the set and
compare the words themselves at each hit. Terms are runs of letters and digits,
lower-cased, so changed case, punctuation and spacing hide nothing.

What tasks receive is bounded: items are taken in slices of about
``SLICE_BYTES`` of text, with one scan of the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.words import NOT_TERM, batch_words, mix, shingle_hashes, small_batches, utf8_buffer
from fundlens.session import materialize
from fundlens.tables import read_table

WINDOW_WORDS = 10
SLICE_BYTES = 16 << 20
SPANS = "array<struct<first_word:int,end_word:int,start:int,end:int>>"


class PassageSet:
    """The windows of some items, as sorted hashes by window length, and the items' words to verify hits."""

    def __init__(self, names: list[str | None], texts: pa.Array, window: int = WINDOW_WORDS):
        words, first = batch_words(texts, lower=True, gaps=NOT_TERM)
        self.names, self.vocabulary, self.ids = np.array(names, dtype=object), words.dictionary, words.indices.to_numpy()
        lengths = np.diff(first)
        width = np.minimum(lengths, window)
        self.windows = {}  # length: sorted distinct hashes, where each begins, its first entry among owners, owners
        for self.seed in count():
            if all(self._add(int(size), np.flatnonzero(width == size), first, lengths) for size in np.unique(width[width > 0])):
                break

    def _add(self, size: int, items: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> bool:
        """Add all windows of ``size`` words; False if two different ones share a hash."""
        n = lengths[items] - size + 1
        starts = np.repeat(first[:-1][items] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        hashes = shingle_hashes(mix(self.ids.astype(np.uint64), self.seed), size)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        cuts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        self.windows[size] = hashes[cuts], starts[cuts], np.append(cuts, len(hashes)), np.repeat(items, n)[order]
        example = np.repeat(starts[cuts], np.diff(np.append(cuts, len(hashes))))
        return all((self.ids[starts + k] == self.ids[example + k]).all() for k in range(size))

    def search(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of a batch's words, which are hit, and the pairs (text, item) with a window in common.

        ``ids``: each word's place in the vocabulary, or -1; ``first``: as from ``batch_words``.
        """
        edges = np.zeros(len(ids) + 1, dtype=np.int64)
        text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        pairs = [np.zeros(0, dtype=np.int64)]
        places = np.arange(len(ids))
        stop = np.minimum.accumulate(np.where(ids < 0, places, len(ids))[::-1])[::-1] if len(ids) else places
        room = np.minimum(stop, first[1:][text_of]) - places  # known words from here on
        for size, (hashes, starts, cuts, owners) in self.windows.items():
            at = np.flatnonzero(room >= size)
            if not len(at):
                continue
            own = shingle_hashes(mix(ids.astype(np.uint64), self.seed), size)[at]
            found = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            at, found = at[hashes[found] == own], found[hashes[found] == own]
            same = np.ones(len(at), dtype=bool)
            for k in range(size):
                same &= ids[at + k] == self.ids[starts[found] + k]
            at, found = at[same], found[same]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + size, -1)
            met = np.unique(text_of[at] * len(hashes) + found)
            text, found = met // len(hashes), met % len(hashes)
            n = cuts[found + 1] - cuts[found]
            item = owners[np.repeat(cuts[found] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            pairs.append(np.repeat(text, n) * len(self.names) + item)
        pairs = np.unique(np.concatenate(pairs))
        return np.cumsum(edges[:-1]) > 0, pairs // max(len(self.names), 1), pairs % max(len(self.names), 1)


def _character_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each term of the texts starts and ends, in characters of its text."""
    data, offsets = utf8_buffer(texts)
    solid = np.concatenate(([False], ~NOT_TERM[data], [False]))
    head = np.zeros(len(data) + 1, dtype=bool)
    head[offsets] = True  # terms end with their text
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | head[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | head[1:])) + 1
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
    base = characters[offsets[np.searchsorted(offsets, starts, side="right") - 1]]
    return characters[starts] - base, characters[ends] - base


def _lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32), values)


def _scan(docs: DataFrame, items: PassageSet) -> DataFrame:
    """``doc_id, n_words, spans, items``: the hits of one set of items in every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text")
            words, first = batch_words(texts, lower=True, gaps=NOT_TERM)
            known = pc.fill_null(pc.index_in(words.dictionary, items.vocabulary), -1).to_numpy(zero_copy_only=False)
            hit, text, item = items.search(known[words.indices.to_numpy()] if len(known) else np.zeros(0, np.int32), first)
            padded = np.concatenate(([False], hit, [False]))
            head = np.zeros(len(hit) + 1, dtype=bool)
            head[first] = True
            begin = np.flatnonzero(hit & (~padded[:-2] | head[:-1]))
            end = np.flatnonzero(hit & (~padded[2:] | head[1:]))
            owner = np.searchsorted(first, begin, side="right") - 1
            starts, ends = _character_places(texts) if len(begin) else (first, first)
            columns = [begin - first[owner], end + 1 - first[owner], starts[begin], ends[end]]
            spans = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], ["first_word", "end_word", "start", "end"])
            named = np.array([x is not None for x in items.names], dtype=bool)[item]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), _lists(spans, owner, len(texts)),
                 _lists(pa.array(items.names[item[named]], pa.string()), text[named], len(texts))], names=["doc_id", "n_words", "spans", "items"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_words long, spans {SPANS}, items array<string>")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` for every document.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``; ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. An item's windows are all its runs of ``window`` words, or the whole item if it has fewer. A document
    word within any occurrence of a window is hit. ``spans`` are the runs of hit words, as word numbers and as
    characters of the text, the end excluded, by place; those of different slices may overlap. ``items`` are the ids,
    as strings in ascending order, of the items with a window in the document. Rows that share an ``item_id`` are one
    item; rows without one count for hits but aren't named. Null texts and those without words hit nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull()).distinct()
    slices = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // slice_bytes)
    found = None
    for k in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).toArrow()
        part = _scan(docs, PassageSet(own["item_id"].to_pylist(), own["text"].combine_chunks(), window))
        part = part if slices == 1 else materialize(part)
        found = part if found is None else found.unionByName(part)
    merged = found if slices == 1 else found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.flatten(F.collect_list("items")).alias("items"))
    # Over the spans by place: the last word counted so far, and how many.
    n_hit = F.expr("aggregate(spans, struct(0 AS at, 0L AS n), (s, x) -> struct(greatest(s.at, x.end_word) AS at, "
                   "s.n + greatest(0, x.end_word - greatest(s.at, x.first_word)) AS n), s -> s.n)")
    return merged.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", F.array_sort(F.array_distinct("items")).alias("items"))


def remove_passages(docs: DataFrame, found: DataFrame, drop_share: float = 0.5) -> DataFrame:
    """``docs`` without the passages that ``find_passages`` found in them, all other columns as they are.

    Each span goes with its punctuation inside; a blank takes its place. Documents of whose words at least
    ``drop_share`` are hit are dropped whole.
    """
    hit = found.where("n_hit > 0").select("doc_id", F.col("spans").alias("__spans"), (F.col("n_hit") >= drop_share * F.col("n_words")).alias("__drop"))
    marked = docs.join(hit, "doc_id", "left").where(~F.coalesce("__drop", F.lit(False)))
    # The text before each span, from the furthest end of the spans before it, and the text after the last.
    kept = F.expr("""concat(aggregate(__spans, struct(0 AS at, '' AS kept), (s, x) -> struct(greatest(s.at, x.end) AS at,
        if(x.start < s.at, s.kept, concat(s.kept, substring(text, s.at + 1, x.start - s.at), ' ')) AS kept), s -> s.kept),
        substring(text, array_max(transform(__spans, x -> x.end)) + 1))""")
    return marked.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(kept)).select(docs.columns)


def benchmark_leaks_job(spark, root):
    """Every document's benchmark passages: how many words and items, and a digest of the items' ids."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
