"""Benchmark passages in documents against a brute-force search."""

import hashlib
import re

import pytest

from fundlens.llm import contamination
from tests.conftest import data_dir


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(docs, items):
    windows = {}
    for name, text in items:
        words = terms(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(name)
    for doc_id, text in docs:
        words, hit, names = terms(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i:i + size]))) is not None:
                    hit |= {*range(i, i + size)}
                    names |= found
        yield doc_id, len(words), len(hit), sorted(str(x) for x in names if x is not None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_equal_brute_force(spark, folder):
    docs, items = (spark.read.parquet(f"{data_dir(folder)}/{x}.parquet") for x in ("documents", "benchmark"))
    expected = {(i, n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0)
                for i, n, hit, names in brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])}
    assert any(x[-1] for x in expected)
    assert {tuple(r) for r in contamination.benchmark_leaks_job(spark, data_dir(folder)).collect()} == expected


# Made-up texts. Items: a long one, two short ones, one without words, one without text, a repeated row, one without id.
LONG = "One two three, four five six seven eight nine ten eleven."
ITEMS = [(1, LONG), (2, "Short item"), (3, "été"), (4, "?!"), (5, None), (2, "Short item"), (None, "no name here"), (7, LONG + " Twelve")]
DOCS = [(1, "x ONE two three four five six seven eight nine-ten! Eleven y", 0), (2, "short. ITEM short item", 1), (3, None, 2), (4, "", 3),
        (5, "été", 4), (6, "zwei, " * 30000 + "short item", 5), (7, "short", 6), (8, "item", 7), (9, "Well, no name here: a b c d. ", 8),
        (10, "one two three four five six seven eight nine", 9), (11, "a b c d e f short item g h i j short item", 10)]


@pytest.mark.parametrize("slice_bytes", [1 << 20, 40])
def test_odd_rows_in_one_slice_or_more(spark, slice_bytes):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, spans int").repartition(2)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = contamination.find_passages(docs, items, slice_bytes=slice_bytes)
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect())
    assert got == sorted(brute_force([r[:2] for r in DOCS], ITEMS))
    clean = {r.doc_id: r.text for r in contamination.remove_passages(docs, found).collect()}
    assert contamination.remove_passages(docs, found).columns == docs.columns
    assert clean == {3: None, 4: "", 6: "zwei, " * 30000 + " ", 7: "short", 8: "item", 9: "Well,  : a b c d. ", 10: DOCS[9][1],
                     11: "a b c d e f   g h i j  "}


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS[:3], "doc_id long, text string, spans int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert [r.n_hit for r in contamination.find_passages(docs, items.limit(0)).collect()] == [0, 0, 0]
    assert contamination.find_passages(docs.limit(0), items).collect() == []
