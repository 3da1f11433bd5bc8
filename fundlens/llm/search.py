"""Ranked lexical search of many queries at once, sharing common sub-sums.

Documents are scored for each query by the terms they have in common: rare
terms weigh more, repeats in a document count less and less, and long documents
need more of them. All arithmetic but the logarithm is in whole numbers.

Queries on one subject have many terms in common. Sets of terms that several
queries share are mined first: the pair of operands found in most queries
becomes a new operand, again and again. The result is a graph of sums in which
a document's share of a query is added up once, however many queries use it.
Tasks evaluate this graph for blocks of documents and keep each query's best.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.words import NOT_TERM, batch_words, small_batches
from fundlens.session import new_run_folder
from fundlens.tables import read_table

BEST = 20
# Queries whose terms tasks receive together: so many bytes of text, or one longer query.
SLICE_BYTES = 4 << 20
# Queries searched for shared terms together: so many pairs of terms, or one longer query.
BLOCK_PAIRS = 400_000
# Numbers held at once while a task adds up a block.
BLOCK_CELLS = 4 << 20


class SharedSums:
    """The terms of a block of queries, the sums that queries share, and each query's operands.

    Operands are numbered: first the block's distinct (term, repeats in the query), then one sum of two earlier
    operands after the other.
    """

    def __init__(self, queries: list[dict[int, int]]):
        self.leaves = sorted({x for q in queries for x in q.items()})
        number = {x: i for i, x in enumerate(self.leaves)}
        own = [{number[x] for x in q.items()} for q in queries]
        users = defaultdict(set)  # of each pair of operands: the queries that have both
        for i, operands in enumerate(own if len(own) > 1 else []):
            for pair in combinations(sorted(operands), 2):
                users[pair].add(i)
        queue = [(-len(who), pair) for pair, who in users.items() if len(who) > 1]
        heapq.heapify(queue)
        self.sums = []
        while queue:
            n, pair = heapq.heappop(queue)
            who = users[pair]
            if len(who) != -n:  # used up by other sums in part
                if len(who) > 1:
                    heapq.heappush(queue, (-len(who), pair))
                continue
            new = len(self.leaves) + len(self.sums)
            self.sums.append(pair)
            grown = set()
            for i in list(who):
                own[i] -= {*pair}
                for x in own[i]:
                    for gone in pair:
                        users[min(x, gone), max(x, gone)].discard(i)
                    users[x, new].add(i)
                    grown.add(x)
                own[i].add(new)
            users[pair] = set()
            for x in grown:
                if len(users[x, new]) > 1:
                    heapq.heappush(queue, (-len(users[x, new]), (x, new)))
        self.operands = [np.array(sorted(x), dtype=np.int64) for x in own]
        self.terms = np.unique([t for t, _ in self.leaves]).astype(np.int64)
        self.rows = np.searchsorted(self.terms, [t for t, _ in self.leaves])
        self.repeats = np.array([c for _, c in self.leaves], dtype=np.int64)

    def evaluate(self, parts: np.ndarray) -> np.ndarray:
        """Scores (queries by documents) from the documents' shares of each of ``terms`` (terms by documents)."""
        total = np.empty((len(self.leaves) + len(self.sums), parts.shape[1]), dtype=np.int64)
        np.multiply(parts[self.rows], self.repeats[:, None], out=total[:len(self.leaves)])
        for i, (a, b) in enumerate(self.sums, len(self.leaves)):
            np.add(total[a], total[b], out=total[i])
        return np.stack([total[x].sum(axis=0) for x in self.operands])


def query_blocks(queries: list[dict[int, int]]) -> list[tuple[int, SharedSums]]:
    """The queries in blocks, each with the number of its first query. Every query has terms."""
    blocks, start, pairs = [], 0, 0
    for i, q in enumerate(queries):
        pairs += len(q) ** 2 // 2
        if pairs > BLOCK_PAIRS and i > start:
            blocks.append((start, SharedSums(queries[start:i])))
            start, pairs = i, len(q) ** 2 // 2
    return blocks + ([(start, SharedSums(queries[start:]))] if queries else [])


def count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id, n, terms, counts`` of documents with terms: how many, and those of the vocabulary with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, first = batch_words(batch.column("text"), lower=True, gaps=NOT_TERM)
            known = pc.fill_null(pc.index_in(words.dictionary, vocabulary), -1).to_numpy(zero_copy_only=False)
            ids = known[words.indices.to_numpy()].astype(np.int64) if len(known) else np.zeros(0, np.int64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            pairs, counts = np.unique((owner * len(vocabulary) + ids)[ids >= 0], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            found = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(ends, (pairs % max(len(vocabulary), 1)).astype(np.int32)),
                 pa.ListArray.from_arrays(ends, counts.astype(np.int32))], names=["doc_id", "n", "terms", "counts"])
            yield found.filter(pa.array(np.diff(first) > 0))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def _best_of_tasks(counted: DataFrame, blocks: list[tuple[int, SharedSums]], weights: np.ndarray, total: int, words: int,
                   best: int) -> DataFrame:
    """``query, doc_id, score``: the best documents of each query in every partition."""

    def shares(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every document and term: the document's place, the term and the score for one occurrence in a query."""
        sizes = pc.list_value_length(batch.column("terms")).to_numpy()
        owner = np.repeat(np.arange(batch.num_rows), sizes)
        terms, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        length = 100 - 25 + 25 * batch.column("n").to_numpy() * total // words
        return owner, terms, weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * length[owner]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = {start: (np.zeros((len(block.operands), 0), np.int64), np.zeros((len(block.operands), 0), np.int64)) for start, block in blocks}
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            owner, terms, score = shares(batch)
            for start, block in blocks:
                at = np.minimum(np.searchsorted(block.terms, terms), len(block.terms) - 1)
                mine = block.terms[at] == terms
                step = max(1, BLOCK_CELLS // (len(block.leaves) + len(block.sums)))
                for low in range(0, len(ids), step):
                    high = min(low + step, len(ids))
                    parts = np.zeros((len(block.terms), high - low), dtype=np.int64)
                    here = mine & (owner >= low) & (owner < high)
                    parts[at[here], owner[here] - low] = score[here]
                    scores, docs = top[start]
                    scores = np.hstack([scores, block.evaluate(parts)])
                    docs = np.hstack([docs, np.broadcast_to(ids[low:high], (len(scores), high - low))])
                    order = np.lexsort((docs, -scores), axis=1)[:, :best]
                    top[start] = np.take_along_axis(scores, order, 1), np.take_along_axis(docs, order, 1)
        for start, (scores, docs) in top.items():
            query, column = np.nonzero(scores > 0)
            yield pa.RecordBatch.from_arrays([pa.array(query + start), pa.array(docs[query, column]), pa.array(scores[query, column])],
                                             names=["query", "doc_id", "score"])

    return counted.mapInArrow(run, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` highest-scoring documents of each query, all if fewer score above 0.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``; ``queries`` has ``item_id`` and ``text``; other columns are
    ignored. Terms are runs of letters and digits, lower-cased. Equal scores rank by ``doc_id``. Repeated rows of
    ``queries`` count once; different texts of one ``item_id`` are one query. Null texts and those without terms find
    nothing and are never found.
    """
    spark = docs.sparkSession
    texts = (queries.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
             .groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")))
    slices = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // slice_bytes)
    found = None
    for k in range(slices):
        own = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == k).orderBy("item_id").toArrow()
        words, first = batch_words(own["text"].combine_chunks(), lower=True, gaps=NOT_TERM)
        asked = [dict(zip(*(x.tolist() for x in np.unique(words.indices.to_numpy()[a:b], return_counts=True)))) for a, b in zip(first, first[1:])]
        named = [(i, q) for i, q in zip(own["item_id"].to_pylist(), asked) if q]
        folder = new_run_folder(spark, "term-counts")
        count_terms(docs, words.dictionary).write.parquet(folder)
        counted = spark.read.schema("doc_id long, n long, terms array<int>, counts array<int>").parquet(folder)
        total, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
        holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        weights = np.zeros(len(words.dictionary), dtype=np.int64)
        weights[holding["term"].to_numpy()] = [math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in holding["count"].to_pylist()]
        part = _best_of_tasks(counted, query_blocks([q for _, q in named]), weights, total, length, best)
        names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(named)], f"query long, item_id {texts.schema['item_id'].dataType.simpleString()}")
        part = part.join(names, "query").drop("query")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_search_job(spark, root):
    """The documents most like each benchmark item."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
