"""Nearest neighbours through a hierarchical k-means tree.

The tree grows in two steps. Its upper part is fitted on a sample in the Spark
driver; then tasks split each of its leaves further, on samples of their own, so
that leaves stay small while the table grows. Every vector is put into the leaf
it descends to. A query walks the tree best bin first: a priority queue holds
all branches not taken, nearest centre first, and leaves are visited in that
order. How many it visits is calibrated on all vectors: some queries' true
neighbours are computed, and the walk widens until they are found at the recall
asked for. Queries then meet the vectors of the leaves they visit in blocks of
bounded size, and exact distances rank them.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize
from fundlens.tables import read_table

NEIGHBOURS = 10
SAMPLE_VECTORS = 20_000
BRANCHES = 8
LEAF_VECTORS = 100
# Vectors a leaf of the whole tree should hold, and the most parts a leaf of its upper part is split into; beyond about
# 20 million vectors, leaves grow again, as the tree has to fit into every task.
FINAL_LEAF_VECTORS = 500
MAX_PARTS = 200
PART_SAMPLE = 20
RECALL = 0.97
CALIBRATION_QUERIES = 300
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 256


def _nearest(centres: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * vectors @ centres.T).argmin(1)


class KMeansTree:
    """Inner nodes hold their children's centres; leaves are numbered from 0."""

    def __init__(self, vectors: np.ndarray, leaf_vectors: int = LEAF_VECTORS, seed: int = 7):
        self.centres: list[np.ndarray] = []  # by inner node
        self.children: list[list[int]] = []  # by inner node: inner nodes, or leaves as -1 - leaf
        self.leaf_sizes: list[int] = []
        self._leaf_vectors = leaf_vectors
        self._random = np.random.default_rng(seed)
        self.root = self._grow(vectors)

    def _grow(self, vectors: np.ndarray) -> int:
        centres = self._split(vectors) if len(vectors) > self._leaf_vectors else vectors[:0]
        if len(centres) < 2:
            self.leaf_sizes.append(len(vectors))
            return -len(self.leaf_sizes)
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        owner = _nearest(centres, vectors)
        self.children[node] = [self._grow(vectors[owner == k]) for k in range(len(centres))]
        return node

    def parts(self) -> tuple:
        """What the tree consists of, as plain lists and arrays."""
        return self.root, self.centres, self.children, self.leaf_sizes

    def graft(self, found: dict[int, tuple]) -> None:
        """Put other trees, as their ``parts``, in the places of leaves. New leaves get new numbers; those replaced stay empty."""
        places, old = {}, len(self.children)
        for leaf, (root, centres, children, leaf_sizes) in found.items():
            if root < 0:  # one leaf, as all its vectors are equal
                continue
            nodes, leaves = len(self.centres), len(self.leaf_sizes)
            places[-1 - leaf] = nodes + root
            self.centres += centres
            self.children += [[c + nodes if c >= 0 else c - leaves for c in own] for own in children]
            self.leaf_sizes += leaf_sizes
        self.children[:old] = [[places.get(c, c) for c in own] for own in self.children[:old]]
        self.root = places.get(self.root, self.root)

    def _split(self, vectors: np.ndarray) -> np.ndarray:
        """Centres of k-means with every cluster in use; fewer than two if all vectors are equal."""
        distinct = np.unique(vectors, axis=0)
        centres = distinct[self._random.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
        for _ in range(10):
            owner = _nearest(centres, vectors)
            centres = np.array([vectors[owner == k].mean(0) for k in np.unique(owner)])
        return centres[np.unique(_nearest(centres, vectors))]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector descends to."""
        found = np.zeros(len(vectors), dtype=np.int64)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                found[rows] = -1 - node
            elif len(rows):
                owner = _nearest(self.centres[node], vectors[rows])
                todo += [(child, rows[owner == k]) for k, child in enumerate(self.children[node])]
        return found

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
            else:
                for distance, child in zip(((self.centres[node] - query) ** 2).sum(1).tolist(), self.children[node]):
                    heapq.heappush(queue, (distance, child))

    def visited(self, query: np.ndarray, visits: int, least: int) -> list[int]:
        """The first ``visits`` leaves that hold vectors, and more until they hold ``least`` of them."""
        found, held = [], 0
        for leaf in self.walk(query):
            if len(found) >= visits and held >= least:
                break
            if not self.leaf_sizes[leaf]:
                continue
            found.append(leaf)
            held += self.leaf_sizes[leaf]
        return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without null, empty and zero vectors and those with null, infinite or undefined components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.select("vec_id", "embedding").where(
        F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=float)


def _split_leaves(placed: DataFrame, counts: dict[int, int]) -> dict[int, tuple]:
    """The parts of a tree for each leaf that holds too many vectors, fitted in tasks on about ``PART_SAMPLE`` vectors a part."""
    shares = [(leaf, PART_SAMPLE * min(MAX_PARTS, n // FINAL_LEAF_VECTORS) / n) for leaf, n in counts.items() if n >= 2 * FINAL_LEAF_VECTORS]
    if not shares:
        return {}
    share = F.broadcast(placed.sparkSession.createDataFrame(shares, "leaf long, share double"))
    place = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    sample = placed.join(share, "leaf").where(place < F.col("share")).select("leaf", "embedding")

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        tree = KMeansTree(np.array(own["embedding"].tolist(), dtype=float), PART_SAMPLE)
        return pd.DataFrame({"leaf": own["leaf"].iloc[:1], "tree": [pickle.dumps(tree.parts())]})

    return {r.leaf: pickle.loads(r.tree) for r in sample.groupBy("leaf").applyInPandas(fit, "leaf long, tree binary").collect()}


def _visits_needed(placed: DataFrame, tree: KMeansTree, queries: DataFrame, recall: float, k: int) -> int:
    """How many leaves to visit so that some queries find this share of their true ``k`` nearest among all vectors."""
    chosen = queries.orderBy(F.xxhash64("vec_id", F.lit(2)), "vec_id").limit(CALIBRATION_QUERIES).select("vec_id", "embedding").toArrow()
    ids, asked = chosen["vec_id"].to_numpy(), _matrix(chosen["embedding"])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's nearest of the whole task, kept from batch to batch."""
        best, leaves = np.full((len(ids), k), np.inf), np.full((len(ids), k), -1)
        for batch in batches:
            own = _matrix(batch.column("embedding")) if batch.num_rows else asked[:0]
            squares = np.maximum((own ** 2).sum(1) - 2 * asked @ own.T + (asked ** 2).sum(1)[:, None], 0)
            squares[batch.column("vec_id").to_numpy() == ids[:, None]] = np.inf
            both = np.hstack([best, squares])
            held = np.hstack([leaves, np.broadcast_to(batch.column("leaf").to_numpy(), squares.shape)])
            order = np.argpartition(both, k - 1, axis=1)[:, :k]
            best, leaves = np.take_along_axis(both, order, 1), np.take_along_axis(held, order, 1)
        row, _ = np.nonzero(leaves >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(best[leaves >= 0]), pa.array(leaves[leaves >= 0])], names=["query", "square", "leaf"])

    found = placed.mapInArrow(nearest, "query long, square double, leaf long").where("square < double('infinity')")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("square"))
    needed = []
    for query, leaves in found.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("query").agg(F.collect_list("leaf")).collect():
        full = (leaf for leaf in tree.walk(asked[query]) if tree.leaf_sizes[leaf])
        place = {leaf: n + 1 for n, leaf in enumerate(full)}
        needed += [place[x] for x in leaves]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def nearest_neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors found for each row for which ``is_query`` holds.

    ``vectors``: a unique, non-null ``vec_id`` and an ``embedding``, all of one length; other columns are ignored, and
    so are rows that ``usable`` drops. ``score`` is the Euclidean distance in double precision, smallest first, ties to
    the smaller ``vec_id``. A query has fewer rows only if there are fewer other vectors. Equal vectors are neighbours
    at distance 0. Without usable vectors the result is empty.
    """
    clean = usable(vectors)
    sample = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toArrow()["embedding"]
    if not len(sample):
        return clean.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).where("false")
    width = vectors.schema["embedding"].dataType.simpleString()
    tree = KMeansTree(_matrix(sample))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaves_of(_matrix(batch.column("embedding"))))],
                                                 names=["vec_id", "embedding", "leaf"])

    def place_all() -> DataFrame:
        return clean.mapInArrow(place, f"vec_id long, embedding {width}, leaf long")

    def count_leaves(placed: DataFrame) -> dict[int, int]:
        return {r.leaf: r.n for r in placed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}

    tree.graft(_split_leaves(place_all(), count_leaves(place_all())))
    placed = materialize(place_all())
    counts = count_leaves(placed)
    tree.leaf_sizes = [counts.get(leaf, 0) for leaf in range(len(tree.leaf_sizes))]
    visits = _visits_needed(placed, tree, clean.where(is_query), recall, k)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.visited(q, visits, 4 * k) for q in _matrix(batch.column("embedding"))]
            rows = np.repeat(np.arange(batch.num_rows), [len(x) for x in leaves])
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, pa.array([x for own in leaves for x in own], pa.int64())],
                                             names=["query_id", "embedding", "leaf"])

    queries = materialize(clean.where(is_query).mapInArrow(route, f"query_id long, embedding {width}, leaf long"))
    blocks = lambda n, size: F.ceil(F.col(n) / size).cast("int")
    # One row a leaf.
    sizes = F.broadcast(placed.groupBy("leaf").agg(F.count("*").alias("n")).join(
        queries.groupBy("leaf").agg(F.count("*").alias("q")), "leaf")
        .select("leaf", blocks("n", BLOCK_VECTORS).alias("n"), blocks("q", BLOCK_QUERIES).alias("q")))
    slot = lambda of, n: F.pmod(F.xxhash64(of), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = placed.join(sizes, "leaf").withColumn("n", slot("vec_id", "n")).withColumn("q", each("q"))
    right = queries.join(sizes, "leaf").withColumn("q", slot("query_id", "q")).withColumn("n", each("n"))

    def rank(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, points = own["vec_id"].to_numpy(), np.array(own["embedding"].tolist(), dtype=float)
        rows = []
        if len(own):
            squares = (points ** 2).sum(1)
            for query, vector in zip(asked["query_id"].to_numpy(), asked["embedding"]):
                vector = np.asarray(vector, dtype=float)
                rough = squares - 2 * points @ vector
                # One more than asked for, as the query may be among them; rounding can't hide an equal one.
                limit = np.partition(rough, k)[k] + 1e-9 * (1 + vector @ vector + squares.max()) if len(rough) > k else np.inf
                near = np.flatnonzero((rough <= limit) & (ids != query))
                exact = np.sqrt(((points[near] - vector) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[:k]
                rows.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (left.select("leaf", "n", "q", "vec_id", "embedding").groupBy("leaf", "n", "q")
             .cogroup(right.select("leaf", "n", "q", "query_id", "embedding").groupBy("leaf", "n", "q"))
             .applyInPandas(rank, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark, root):
    """The ten nearest neighbours of every hundredth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
