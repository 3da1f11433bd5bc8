"""Language identification: the model's arithmetic, held-out accuracy and odd rows."""

import numpy as np
import pyarrow as pa
import pytest

from fundlens.llm import language
from tests.conftest import data_dir


def test_windows_of_each_text():
    grams, ends = language.windows(pa.array(["Ab", None, "", "12 ", "a, b!", "é"]))
    code = language.letter_codes()
    a, b, e = (int(code[ord(c)]) for c in "abé")

    def number(*codes):
        return sum(c << 12 * k for k, c in enumerate(reversed(codes)))

    assert np.diff(ends).tolist() == [3, 0, 0, 0, 4, 2]
    assert grams.tolist() == [number(a), number(a, b), number(a, b, 0), number(a), number(a, 0), number(a, 0, b),
                              number(a, 0, b, 0), number(e), number(e, 0)]
    assert (code[ord("É")], code[ord("7")]) == (e, 0)


def test_probabilities_after_each_history_sum_to_one():
    grams, _ = language.windows(pa.array(["the cat sat on the mat", "that hat", "a cat"]))
    model = language.KneserNey(*np.unique(grams, return_counts=True))
    for history in (0, int(grams[7]) & (2**48 - 1), 12345):
        following = (history << 12) + np.arange(2**12)
        assert model.probability(following).sum() == pytest.approx(1)


def test_held_out_accuracy(spark):
    root = data_dir("sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages_job(spark, root).join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    tested = [r for r in rows if r.held_out]
    assert 100 < len(tested) < 300
    assert np.mean([r.lang_pred == r.lang for r in tested]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.rejected for r in rows]) < 0.01


def test_odd_rows(spark):
    # Made-up texts; the extra columns have the names of result columns.
    rows = [(i, "the dog and the bird", "en", "x") for i in range(20)] + [(i, "der hund und vogel", "de", "x") for i in range(20, 40)]
    rows += [(50, None, "en", None), (51, "", None, None), (52, "12 34!", "en", None), (53, "und der", None, None),
             (54, "the " * 100_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    models = language.learn_languages(docs)
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in language.identify_languages(docs, models).collect()}
    assert [found[i] for i in (0, 20, 50, 51, 52, 53, 54)] == [
        ("en", False), ("de", False), ("und", True), ("und", True), ("und", True), ("de", False), ("en", False)]
    kept = language.keep_identified(docs, models)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(40), 53, 54}


def test_a_language_with_long_texts_only_is_learned(spark):
    # Made-up texts: the second language's are longer than what is learned from one.
    rows = [(i, "abc bca cab " * 20, "one") for i in range(20)] + [(100 + i, "xyz yzx zxy " * 3000, "two") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.learn_languages(docs)
    assert models.languages == ["one", "two"]
    assert {(r.lang, r.lang_pred) for r in docs.join(language.identify_languages(docs, models), "doc_id").collect()} == {("one", "one"), ("two", "two")}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    for some in (docs, docs.limit(0)):
        models = language.learn_languages(some)
        assert models is None
        assert all(r.lang_pred == "und" for r in language.identify_languages(some, models).collect())
        assert language.keep_identified(some, models).collect() == []


def test_few_labelled_texts_still_reject(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    models = language.learn_languages(docs)
    assert np.isfinite(models.limits).all()
    # Made-up text in no language.
    unlike = pa.array(["qxzj vkqw zzxq jjvk wqxz kvjq xxqz " * 5, "ꙮꙮ ⴰⴱⴳ ꙮⴷ"])
    assert models.judge(unlike)[3].all()


def test_limits_by_number_of_labelled_texts():
    letters = np.array([0, 4, 4, 4, 4])
    assert language.entropy_limit(np.arange(2000) / 1000, letters) == 1.998
    assert language.entropy_limit(np.array([1.0, 3.0]), letters) == 3
    assert language.entropy_limit(np.array([1.0]), letters) == 2
    assert language.entropy_limit(np.array([]), letters) == language.BITS
