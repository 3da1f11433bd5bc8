"""Neighbour search against brute force."""

import numpy as np

from fundlens.llm import neighbours
from pyspark.sql import functions as F
from tests.conftest import data_dir


def brute_force(rows, asked):
    ids = np.array([i for i, _ in rows])
    points = np.array([v for _, v in rows], dtype=float)
    out = {}
    for i in asked:
        distances = np.sqrt(((points - points[ids == i][0]) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, distances)) if ids[j] != i][:neighbours.NEIGHBOURS]
        out[int(i)] = [(int(ids[j]), distances[j]) for j in order]
    return out


def compare(vectors, rows, is_query, asked, least):
    got = {}
    for r in neighbours.nearest_neighbours(vectors, is_query).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    truth = brute_force(rows, asked)
    assert got.keys() == {i for i, own in truth.items() if own}
    assert all(len(own) == len(truth[i]) for i, own in got.items())
    hits = sum(len({i for i, _ in own} & {i for i, _ in truth[q]}) for q, own in got.items())
    assert hits >= least * sum(map(len, truth.values()))
    points = {i: np.array(v, dtype=float) for i, v in rows}
    for q, own in got.items():
        assert own == sorted(own, key=lambda x: (x[1], x[0]))
        for i, score in own:
            assert np.isclose(score, np.sqrt(((points[q] - points[i]) ** 2).sum()), rtol=1e-12, atol=0)


def test_recall_on_tables(spark):
    for name in ("sf0.1", "odd"):
        vectors = spark.read.parquet(f"{data_dir(name)}/embeddings.parquet")
        rows = [(r.vec_id, r.embedding) for r in vectors.collect()
                if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
        compare(vectors, rows, F.col("vec_id") % 100 == 0, [i for i, _ in rows if i % 100 == 0], 0.9)


def test_equal_vectors_and_odd_rows(spark):
    # Made-up vectors, most of them equal; the extra column has the name of an inner one.
    rows = [(i, [1.0, 2.0]) for i in range(300)] + [(i, [float(i), 0.5]) for i in range(300, 330)]
    odd = [(900, None), (901, [0.0, 0.0]), (902, [float("nan"), 1.0]), (903, [None, 1.0]), (904, [float("inf"), 1.0]), (905, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, leaf int")
    compare(vectors, rows, F.col("vec_id") % 5 == 0, [i for i, _ in rows if i % 5 == 0], 1.0)
    compare(vectors.where("vec_id < 3"), rows[:3], F.lit(True), [0, 1, 2], 1.0)
    assert neighbours.nearest_neighbours(vectors.where("vec_id >= 900"), F.lit(True)).collect() == []


def test_leaves_stay_small_in_a_larger_table(spark, monkeypatch):
    # Made-up clusters; the sample behind the upper part of the tree is a small share of them.
    monkeypatch.setattr(neighbours, "SAMPLE_VECTORS", 400)
    random = np.random.default_rng(4)
    points = random.normal(size=(60, 8))[random.integers(0, 60, 12_000)] * 5 + random.normal(size=(12_000, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    sizes = []
    visited = neighbours._visits_needed
    monkeypatch.setattr(neighbours, "_visits_needed", lambda placed, tree, *rest: sizes.extend(tree.leaf_sizes) or visited(placed, tree, *rest))
    compare(vectors, rows, F.col("vec_id") % 100 == 0, [*range(0, 12_000, 100)], 0.9)
    assert sum(sizes) == 12_000 and max(sizes) < 4 * neighbours.FINAL_LEAF_VECTORS
