"""Quality counts against plain Python, cut-offs against exact binomial tails."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundlens.llm import quality
from tests.conftest import data_dir


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_counts_of_tables(spark, name):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir(name)}/labels.parquet")
    rows = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        r, own = rows[i], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own, text[:200]
        assert r.base_failed == (own[0] < 10 or 100 * own[4] > 20 * own[0])
        assert not (r.base_failed and r.kept)


def test_odd_texts(spark):
    # Made-up texts: windows that overlap, touch and repeat, and unusual white space.
    texts = [None, "", " \n\t ", "a", "a b c d e", "a a a a a a", "a b c d e a b c d e", "a b c d e x a b c d e",
             "x\x0by\x0cz\rq\n\n x y \n x y ", "a b c d e " * 3000, "é|É<b>&", "a b c d\ne a b c d\ne f"]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, w string")
    rows = {r.doc_id: r for r in quality.measure(docs).collect()}
    for i, text in enumerate(texts):
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == counts(text)
    assert quality.judge(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")).collect() == []


def test_binomial_tail(spark):
    for n, k, p in ((50, 2, 0.1), (2000, 7, 0.01), (100_000, 900, 0.01)):
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p))
                    for i in range(k + 1))
        row = spark.range(1).select(F.lit(n).alias("n"), F.lit(k).cast("long").alias("k")).select(quality.binomial_tail(F.col("n"), F.col("k"), p))
        assert row.first()[0] == pytest.approx(exact, rel=1e-6)


def test_cutoffs_catch_bad_texts_and_spare_good_ones(spark):
    # Made-up texts: good ones hold few symbols, bad ones many; the second language has too few labels for a rule.
    plain, noisy = " ".join(f"word{i}" for i in range(20)), " ".join(f"w{i}##" for i in range(20))
    rows = [(i, noisy if i % 10 == 0 else plain, "en" if i < 2000 else "de") for i in range(2100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("text").contains("#"), 0).otherwise(1).alias("quality"))
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    assert kept == {i for i, text, lang in rows if lang == "de" or text == plain}
