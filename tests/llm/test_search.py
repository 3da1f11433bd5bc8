"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fundlens.llm import search
from tests.conftest import data_dir


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, best=20):
    counted = {i: Counter(terms(text)) for i, text in docs}
    counted = {i: c for i, c in counted.items() if c}
    total, length = len(counted), sum(sum(c.values()) for c in counted.values())
    df = Counter(t for c in counted.values() for t in c)
    for name, text in items:
        scores = []
        for i, c in counted.items():
            m = 100 - 25 + 25 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i))
        yield from ((name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_equal_brute_force(spark, folder):
    docs, items = (spark.read.parquet(f"{data_dir(folder)}/{x}.parquet") for x in ("documents", "benchmark"))
    expected = [*brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])]
    assert sorted(tuple(r) for r in search.benchmark_search_job(spark, data_dir(folder)).collect()) == sorted(expected)


# Made-up texts with ties, repeats, a very long one and ones without terms.
DOCS = [(1, "Red fox"), (2, "red, FOX!"), (3, None), (4, "??"), (5, "fox fox fox dog"), (6, "wolf " * 50000 + "fox"), (7, "dog"), (8, "été 7"), (9, "cat")]
ITEMS = [(1, "red fox"), (1, "red fox"), (2, "the fox fox, the dog"), (3, None), (4, "..."), (5, "Été"), (6, "nothing"), (7, "red fox dog")]


@pytest.mark.parametrize("slice_bytes", [1 << 20, 12])
def test_odd_rows_in_one_slice_or_more(spark, slice_bytes):
    docs = spark.createDataFrame([(*r, 0) for r in DOCS], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame([(*r, 0) for r in ITEMS], "item_id long, text string, rank int")
    got = search.search_documents(docs, items, best=3, slice_bytes=slice_bytes)
    assert sorted(tuple(r) for r in got.collect()) == sorted(brute_force(DOCS, dict(ITEMS).items(), 3))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search.search_documents(docs.limit(0), items).collect() == []
    assert search.search_documents(docs, items.limit(0)).collect() == []


def test_shared_sums_give_each_query_its_own_total():
    random = np.random.default_rng(1)
    queries = [{int(t): int(random.integers(1, 3)) for t in random.choice(60, 20, replace=False)} for _ in range(40)]
    queries += queries[:5]
    parts = random.integers(0, 1000, (60, 7))
    block = search.SharedSums(queries)
    expected = [sum(parts[t] * n for t, n in q.items()) for q in queries]
    assert (block.evaluate(parts[block.terms]) == expected).all()
    assert len(block.sums) + sum(len(x) for x in block.operands) < 0.7 * sum(map(len, queries))
