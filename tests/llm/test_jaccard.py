"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from fundlens.llm import jaccard
from fundlens.llm.words import shingle_sets
from tests.conftest import data_dir


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            common = len(s & sets[j])
            if 100 * common >= 80 * (len(s) + len(sets[j]) - common):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {(i, len(s), top(i)) for i, s in sets.items()}


def invented_documents():
    """Made-up texts: a chain of edited copies, equal copies, a shared passage and odd rows."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(3000)]
    text = rng.choices(words, k=120)
    texts = []
    for _ in range(40):  # each copy differs from the one before in one more word, so the ends aren't similar
        text = [*text]
        text[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(text))
    passage = " ".join(rng.choices(words, k=60))
    texts += [passage + " " + " ".join(rng.choices(words, k=30)) for _ in range(30)]
    texts += ["Same small text", "same\tSMALL  text", "same small text here", "one", "one", "", None, " \n ", "É é", "é é"]
    texts += ["a b c d e " * 50, "a b c d e " * 900]
    return list(enumerate(texts, start=-3))


def test_groups_equal_brute_force(spark):
    rows = invented_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {tuple(r) for r in jaccard.near_duplicate_groups(docs).collect()}
    assert got == expected_groups(rows)


def test_tables_equal_brute_force(spark):
    for name in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        got = {tuple(r) for r in jaccard.near_duplicate_groups(docs).collect()}
        assert got == expected_groups(rows)


def test_one_document_of_a_group_stays(spark):
    docs = spark.createDataFrame([(5, "a b c d e f", 1), (3, "A b c d e f", 2), (9, None, 3), (8, "", 4)],
                                 "doc_id long, text string, token int")
    kept = jaccard.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 8, 9}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.near_duplicate_groups(docs).collect() == []


def test_memory_for_shingles_does_not_grow_with_the_batch():
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["red", "Green", "blue", "é"], k=n)) for n in (0, 3, 5, 4000) * 500]  # made-up texts
    batch = pa.array(texts)
    tracemalloc.start()
    for _ in shingle_sets(batch):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert batch.nbytes > 8e6 and peak < 8 * batch.nbytes
    some = slice(400, 440)
    for own, text in zip(list(shingle_sets(batch))[some], texts[some]):
        assert np.array_equal(own, next(shingle_sets(pa.array([text]))))
