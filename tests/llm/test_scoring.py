"""Document scores against plain counting."""

import math
import re
from collections import Counter

import pytest

from fundlens.llm import scoring
from tests.conftest import data_dir


def expected(texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts.items()}
    single = Counter(w for own in words.values() for w in own)
    pairs = Counter(p for own in words.values() for p in zip(own, own[1:]))
    total = sum(single.values())

    def score(before, word):
        n = pairs[before, word]
        return math.log(n / single[before]) if n else math.log(0.4 * single[word] / total)

    return {i: (len(own), sum(score(a, b) for a, b in zip([None, *own], own))) for i, own in words.items()}


def test_scores(spark):
    # Made-up texts; the extra column has the name of an inner one.
    odd = ["a b a b c", "A b", None, "", " \n", "x", "a b " * 3000, "c a b", "é É"]
    invented = spark.createDataFrame([(i, t, "w") for i, t in enumerate(odd)], "doc_id long, text string, word string").repartition(3)
    for docs in (invented, spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet"), spark.read.parquet(f"{data_dir('odd')}/documents.parquet")):
        truth = expected({r.doc_id: r.text for r in docs.collect()})
        rows = scoring.score_documents(docs).collect()
        assert {r.doc_id: r.n_words for r in rows} == {i: n for i, (n, _) in truth.items()}
        for r in rows:
            assert r.log_score == pytest.approx(truth[r.doc_id][1], rel=1e-9)
            assert (r.per_word is None) == (r.n_words == 0)
    assert scoring.score_documents(invented.limit(0)).collect() == []


def test_scores_without_frequent_counts_are_the_same(spark, monkeypatch):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    usual = {r.doc_id: r.log_score for r in scoring.score_documents(docs).collect()}
    monkeypatch.setattr(scoring, "FREQUENT", 10)  # nearly all counts are joined
    assert {r.doc_id: r.log_score for r in scoring.score_documents(docs).collect()} == pytest.approx(usual, rel=1e-9)


def test_counting_runs_with_its_shuffle_files_removed(spark, monkeypatch):
    name, seen = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", []
    before, keep = spark.conf.get(name, None), scoring.materialize
    monkeypatch.setattr(scoring, "materialize", lambda df: seen.append(spark.conf.get(name, None)) or keep(df))
    docs = spark.createDataFrame([(1, "a b a b")], "doc_id long, text string")
    assert scoring.score_documents(docs).count() == 1
    assert seen == ["true"] and spark.conf.get(name, None) == before
