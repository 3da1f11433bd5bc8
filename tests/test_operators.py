"""Operators against brute force, the demo inputs and partitioning changes."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlens.operators.aggregates import global_mean, two_level_aggregate
from fundlens.operators.asof import argmax_by_key, asof_join, latest_per_key
from fundlens.operators.graph import connected_components, follow_links
from fundlens.operators.sketches import distinct_count_per_group, heavy_keys
from fundlens.sources.local import local_source

BASE = dt.datetime(2016, 1, 30)

obs_strategy = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 90 * 24),
                                  st.sampled_from([Decimal("1.0000"), Decimal("-2.5000"), Decimal("3.2500"), None])),
                        max_size=25)
probe_strategy = st.lists(st.tuples(st.sampled_from([1, 2, 4, None]), st.integers(0, 90 * 24)), max_size=10)


def _brute(probes, obs):
    out = []
    for pid, key, hours in probes:
        t = BASE + dt.timedelta(hours=hours)
        cands = [(ot, v) for k, ot, v in obs if key is not None and k == key and v is not None and ot <= t]
        best = max(cands) if cands else (None, None)
        out.append((pid, best[0], best[1]))
    return sorted(out, key=lambda r: r[0])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(obs=obs_strategy, probes=probe_strategy,
       buckets=st.sampled_from([("month", "day"), ("year", "month", "day", "hour"), ("day",), ("year",)]))
def test_asof_join_equals_brute_force(spark, obs, probes, buckets):
    obs_rows = [(k, BASE + dt.timedelta(hours=h), v) for k, h, v in obs]
    probe_rows = [(i, k, h) for i, (k, h) in enumerate(probes)]
    o = spark.createDataFrame(obs_rows, "k bigint, t timestamp_ntz, v decimal(18,4)").repartition(3)
    p = spark.createDataFrame([(i, k, BASE + dt.timedelta(hours=h)) for i, k, h in probe_rows],
                              "pid int, k bigint, pt timestamp_ntz")
    got = asof_join(p, o, "k", "pt", "t", "v", buckets=buckets).select("pid", "matched_time", "matched_value")
    got = sorted([tuple(r) for r in got.collect()], key=lambda r: r[0])
    assert got == _brute(probe_rows, obs_rows)


def test_asof_join_keeps_probe_repeats_and_never_adds_rows(spark):
    o = spark.createDataFrame([(1, BASE, Decimal("1")), (1, BASE, Decimal("2"))], "k bigint, t timestamp_ntz, v decimal(18,4)")
    p = spark.createDataFrame([(1, BASE), (1, BASE), (2, BASE)], "k bigint, pt timestamp_ntz")
    rows = asof_join(p, o, "k", "pt", "t", "v").collect()
    assert len(rows) == 3
    assert sorted((r["k"], r["matched_value"]) for r in rows) == [(1, Decimal("2.0000")), (1, Decimal("2.0000")),
                                                                   (2, None)]


def test_latest_per_key_nulls_last(spark):
    df = spark.createDataFrame([(1, None, 5), (1, dt.date(2020, 1, 1), 1), (2, None, 3)], "k int, d date, u int")
    out = {r["k"]: r for r in latest_per_key(df, ["k"], [F.col("d").desc_nulls_last(), F.col("u").desc()]).collect()}
    assert out[1]["d"] == dt.date(2020, 1, 1) and out[2]["u"] == 3


def test_argmax_by_key_cutoff_and_ties(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1), Decimal("1")), (1, dt.date(2020, 1, 1), Decimal("3")),
                                (1, dt.date(2021, 1, 1), Decimal("9")), (2, dt.date(2022, 1, 1), Decimal("1"))],
                               "k int, d date, v decimal(18,4)")
    out = {r["k"]: r for r in argmax_by_key(df, "k", "d", "v", "2020-12-31").collect()}
    assert out == {1: out[1]} and out[1]["v"] == Decimal("3.0000") and out[1]["d"] == dt.date(2020, 1, 1)


def test_global_mean_demo_and_empty(spark):
    df = local_source(spark, [(v,) for v in [1, 2, 3, 4, 5]], "value int", slices=3)
    assert df.rdd.getNumPartitions() == 3
    r = global_mean(df, "value").collect()[0]
    assert (int(r["total"]), r["n"], r["mean"]) == (15, 5, 3.0)
    r = global_mean(df.where("value > 10"), "value").collect()[0]
    assert (r["total"], r["n"], r["mean"]) == (None, 0, None)


@pytest.mark.parametrize("buckets, expected", [([16, 33, 49, 66, 83, 99], {1: 304, 2: 13}),
                                               ([0, 0, 1, 1, 2, 2], {1: 300, 2: 9}),
                                               ([0] * 6, {1: 200, 2: 5})])
def test_two_level_aggregate_demo(spark, buckets, expected):
    pairs = [(1, 3), (1, 200), (1, 100), (2, 3), (2, 4), (2, 5)]
    df = local_source(spark, [(k, v, b) for (k, v), b in zip(pairs, buckets)], "key int, value int, bucket int")
    for parts in (1, 4):
        out = two_level_aggregate(df.repartition(parts), ["key"], "bucket", "value", 4).collect()
        assert {r["key"]: r["total"] for r in out} == expected


def test_connected_components_brute_force(spark):
    edges = [(1, 2), (2, 3), (10, 11), (11, 10), (5, 5), (3, 1), (20, None), (30, 31), (31, 32), (32, 33), (33, 34)]
    comp = {r["vertex"]: r["component"] for r in
            connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 5: 5, 30: 30, 31: 30, 32: 30, 33: 30, 34: 30}


def test_connected_components_of_a_long_chain_twice(spark):
    codes = [*range(1000)]
    random.Random(3).shuffle(codes)
    links = spark.createDataFrame(list(zip(codes, codes[1:])), "src bigint, dst bigint")
    once = connected_components(links)
    # The second search reads what the first returned, with each code's component one higher.
    again = connected_components(once.select("vertex", (F.col("component") + 1).alias("component")), "vertex", "component")
    assert {r["component"] for r in once.collect()} == {0}
    assert {(r["vertex"], r["component"]) for r in again.collect()} == {(c, 0) for c in codes}
    # Spark's size estimate of the result is that of real rows, not a product over the rounds.
    assert again._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**40


def test_follow_links_stops_on_cycles(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (7, 7), (8, 9)], "code bigint, next_code bigint")
    starts = spark.createDataFrame([(1,), (7,), (8,), (4,)], "code bigint")
    out = {r["code"]: (r["final_code"], r["hops"], r["cycle"]) for r in follow_links(starts, links).collect()}
    assert out == {1: (1, 3, True), 7: (7, 1, True), 8: (9, 1, False), 4: (4, 0, False)}


def test_follow_links_equals_walking(spark):
    import random

    rng = random.Random(3)
    nxt = {i: i + 1 for i in range(300)} | {i: rng.randrange(400, 460) for i in range(400, 440)} | {500: 0, 501: 501}
    starts = [0, 7, 299, 300, 999, 500, 501, *range(400, 460)]
    expected = {}
    for code in starts:
        at, seen = code, [code]
        while at in nxt and len(set(seen)) == len(seen):
            at = nxt[at]
            seen.append(at)
        expected[code] = (at, len(seen) - 1, len(set(seen)) < len(seen))
    got = follow_links(spark.createDataFrame([(c,) for c in starts], "code bigint"),
                       spark.createDataFrame([*nxt.items()], "code bigint, next_code bigint"))
    assert {r["code"]: (r["final_code"], r["hops"], r["cycle"]) for r in got.collect()} == expected


def test_heavy_keys_and_distinct_counts(spark):
    rows = [(1, "a")] * 50 + [(2, "b")] * 3 + [(k, "c") for k in range(100, 147)]
    df = spark.createDataFrame(rows, "k int, g string")
    assert {r["k"]: r["rows"] for r in heavy_keys(df, "k", 0.1).collect()} == {1: 50}
    counts = {r["g"]: r["n_distinct"] for r in distinct_count_per_group(df, "g", "k").collect()}
    assert counts == {"a": 1, "b": 1, "c": 47}


def test_truncate_time_ignores_the_session_time_zone(spark):
    from fundlens.functions import truncate_time

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on 2016-03-13 does not exist in Los Angeles (clocks jump an hour); it must stay 02:30.
        df = spark.createDataFrame([(dt.datetime(2016, 3, 13, 2, 30, 45),)], "t timestamp_ntz")
        row = df.select(*[truncate_time("t", u).alias(u) for u in ("minute", "hour", "day", "month", "year")]).first()
        assert row["minute"] == dt.datetime(2016, 3, 13, 2, 30)
        assert row["hour"] == dt.datetime(2016, 3, 13, 2, 0)
        assert row["day"] == dt.datetime(2016, 3, 13)
        assert row["month"] == dt.datetime(2016, 3, 1)
        assert row["year"] == dt.datetime(2016, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
