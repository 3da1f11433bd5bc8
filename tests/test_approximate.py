"""Approximate jobs stay within their stated error bounds, checked against exact answers."""

from __future__ import annotations

import math

from fundlens.operators.sketches import distinct_count_per_group


def test_distinct_counts_exact_when_small_and_close_when_large(spark):
    rows = [("big", k % 50_000) for k in range(120_000)] + [("small", k % 700) for k in range(3_000)]
    df = spark.createDataFrame(rows, "g string, k long").repartition(8)
    got = {r["g"]: r["n_distinct"] for r in distinct_count_per_group(df, "g", "k").collect()}
    assert got["small"] == 700
    assert abs(got["big"] - 50_000) <= 0.05 * 50_000
