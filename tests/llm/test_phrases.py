"""Collocations against counting every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fundlens.llm import phrases
from tests.conftest import data_dir


def brute_force(docs, best, least):
    words, counts = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i:i + n]) for n in range(1, 5) for i in range(len(own) - n + 1))
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        parts = {p[i:i + n] for p in candidates for n in range(2, len(p)) for i in range(len(p) - n + 1)
                 if 100 * f[p] >= 80 * f[p[i:i + n]]}
        rows = []
        for p in set(candidates) - parts:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        yield from ((lang, rank, p.decode(), -a, left, right, words[lang], -score)
                    for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1))


@pytest.mark.parametrize("folder, best, least, first_pairs", [("sf0.01", 2000, 30, None), ("odd", 40, 5, 10)])
def test_tables_equal_brute_force(spark, folder, best, least, first_pairs):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    got = phrases.collocations(docs, best, least, first_pairs).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force([(r.lang, r.text) for r in docs.collect()], best, least))


@pytest.mark.parametrize("best, first_pairs", [(3, 1), (25, 4), (10_000, 1)])
def test_few_words_in_many_orders(spark, best, first_pairs):
    # Made-up texts of a few words, so that phrases of all lengths compete, with ties; one text is very long.
    rng = random.Random(best)
    text = lambda n: "".join(rng.choice("abcdefgh") + rng.choice("abABé") + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(n))
    stock = ["of the one kind", "New York City hall", "x y"]
    rows = [(rng.choice(["en", "fr", None]), text(rng.randrange(9)) + rng.choice(stock) + " " + text(4), i) for i in range(300)]
    rows += [("en", None, 0), ("xx", "", 0), ("en", " .. ", 0), ("fr", text(20_000), 0), *rows[:20]]
    docs = spark.createDataFrame(rows, "lang string, text string, rank int").repartition(3)
    got = phrases.collocations(docs, best, 4, first_pairs).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force([r[:2] for r in rows], best, 4))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
