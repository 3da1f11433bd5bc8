"""Sinks: hash upserts, text folders, atomic table replacement, partition-scoped overwrite."""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
import pytest

from fundlens.plans.quality import fund_master_clean
from fundlens.sources.hashes import FolderHashStore, RedisHashStore, write_hash
from tests.frames import frame


def _hash(spark, store, name):
    return {r["field"]: r["value"] for r in store.read(spark, name).collect()}


def test_hash_upserts_and_keeps_other_fields(spark):
    store = FolderHashStore(tempfile.mkdtemp(prefix="hash-"))
    first = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "")], "field string, value string")
    write_hash(first, "h", store)
    second = spark.createDataFrame([("2", "B"), ("4", "d")], "field string, value string").repartition(2)
    write_hash(second, "h", store)
    write_hash(second, "h", store)
    assert _hash(spark, store, "h") == {"1": "a", "2": "B", "3": "", "4": "d"}


def test_hash_refuses_repeated_fields(spark):
    store = FolderHashStore(tempfile.mkdtemp(prefix="hash-"))
    pairs = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c")], "field string, value string")
    with pytest.raises(ValueError, match="repeats"):
        write_hash(pairs, "h", store)
    assert not os.path.exists(store.hash_folder("h"))


def test_redis_settings_hide_password():
    store = RedisHashStore(host="example.invalid", password="made-up-secret-for-test")
    assert "made-up-secret-for-test" not in repr(store)


def test_redis_batches_and_read_back(spark):
    folder = tempfile.mkdtemp(prefix="hash-commands-")

    def connect(host, port, password, db):
        """Stands in for a Redis client: keeps every command as a file, from whichever process it comes."""
        import json
        import os
        import time
        import uuid

        class Client:
            def hset(self, name, mapping):
                with open(f"{folder}/{time.time_ns()}-{uuid.uuid4().hex}", "w") as f:
                    json.dump([host, port, db, name, mapping], f)

            def hmget(self, name, fields):
                held = {}
                for path in sorted(os.listdir(folder)):
                    with open(f"{folder}/{path}") as f:
                        *_, own, mapping = json.load(f)
                    held.update(mapping if own == name else {})
                return [held.get(x) for x in fields]

            def close(self):
                pass

        return Client()

    store = RedisHashStore(host="h", port=7, db=2, connect=connect)
    pairs = spark.range(25).selectExpr("cast(id as string) field", "cast(id * 2 as string) value").repartition(2)
    write_hash(pairs, "n", store, batch_size=10)
    write_hash(pairs.where("field = 3").withColumn("value", F.lit("new")), "n", store)
    commands = []
    for path in sorted(os.listdir(folder)):
        with open(f"{folder}/{path}") as f:
            commands.append(json.load(f))
    assert all(c[:4] == ["h", 7, 2, "n"] for c in commands) and max(len(c[4]) for c in commands) == 10
    assert sum(len(c[4]) for c in commands) == 26
    asked = spark.createDataFrame([("3",), ("4",), ("missing",)], "field string")
    assert {tuple(r) for r in store.read_fields(asked, "n").collect()} == {("3", "new"), ("4", "8")}


def _norm(text, lower=False):
    if text is None:
        return None
    t = " ".join(unicodedata.normalize("NFKC", text).split())
    t = t.lower() if lower else t
    return t or None


def test_fund_master_clean_brute_force(spark):
    # Made-up fund names for the test: case, full-width and doubled spaces, CJK text.
    basics = [dict(inner_code=1, fund_code="000001", fund_name="  Alpha　Growth  Fund ", company_name="ACME  Capital"),
              dict(inner_code=1, fund_code="000001", fund_name="  Alpha　Growth  Fund ", company_name="ACME  Capital"),
              dict(inner_code=2, fund_code="０００００２", fund_name="华夏成长",
                   company_name="　 "),
              dict(inner_code=3, fund_code=None, fund_name=None, company_name="acme capital")]
    sec = [dict(inner_code=1, related_code=11), dict(inner_code=2, related_code=None)]
    out = fund_master_clean(frame(spark, "fund_basic", basics), frame(spark, "security_main", sec)).toPandas()
    out = out.sort_values("inner_code").reset_index(drop=True)
    expected = pd.DataFrame([(1, 11, "000001", "Alpha Growth Fund", "acme capital", 17),
                             (2, None, "000002", "华夏成长", None, 4),
                             (3, None, None, None, "acme capital", None)],
                            columns=["inner_code", "market_code", "fund_code", "fund_name", "company", "name_length"])
    for row, exp in zip(out.astype(object).itertuples(index=False), expected.astype(object).itertuples(index=False)):
        assert [None if pd.isna(v) else v for v in row] == [None if pd.isna(v) else v for v in exp]
    for b in basics:
        assert _norm(b["fund_name"]) in set(out["fund_name"].where(out["fund_name"].notna(), None))


def test_hash_rerun_after_interrupted_write_converges(spark):
    store = FolderHashStore(tempfile.mkdtemp(prefix="hash-"))
    pairs = spark.createDataFrame([(str(i), f"v{i}") for i in range(50)], "field string, value string").repartition(4)
    # A made-up failure in one task stops the first write midway.
    failing = pairs.withColumn("value", F.when(F.col("field") == "17", F.raise_error(F.lit("made-up failure")))
                               .otherwise(F.col("value")))
    with pytest.raises(Exception):
        write_hash(failing, "h", store)
    assert not os.path.exists(store.hash_folder("h")) or _hash(spark, store, "h") == {}
    write_hash(pairs, "h", store)
    assert _hash(spark, store, "h") == {str(i): f"v{i}" for i in range(50)}


def test_merge_restarts_after_last_committed_batch(spark):
    import datetime as dt

    from fundlens.plans.publish import merge_deliveries

    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(40):
        year = 2020 + i % 4
        rows.append(dict(id=i, inner_code=i % 5, end_date=base + dt.timedelta(days=i % 7), unit_nv=1 + i,
                         insert_time=dt.datetime(year, 6, 1), update_time=dt.datetime(year, 6, 1, i % 3)))
    nav = frame(spark, "net_value", rows)
    root = tempfile.mkdtemp(prefix="merge-")
    merge_deliveries(spark, nav.where("year(insert_time) <= 2021"), os.path.join(root, "a"))
    merge_deliveries(spark, nav, os.path.join(root, "a"))
    merge_deliveries(spark, nav, os.path.join(root, "b"))
    cols = ["inner_code", "end_date", "id", "unit_nv"]
    a = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "a")).select(*cols).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "b")).select(*cols).collect())
    assert a == b and len(a) == len({(r["inner_code"], r["end_date"]) for r in rows})


def test_merge_applies_rows_delivered_later_in_the_same_year(spark):
    import datetime as dt

    from fundlens.plans.publish import merge_deliveries

    def nav(*months):
        return frame(spark, "net_value", [dict(id=m, inner_code=m, end_date=dt.datetime(2021, m, 1), unit_nv=m,
                                               insert_time=dt.datetime(2021, m, 2)) for m in months])

    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "nav")
    merge_deliveries(spark, nav(1, 3), path)
    merge_deliveries(spark, nav(1, 3, 9), path)
    assert {r["inner_code"] for r in spark.read.parquet(path).collect()} == {1, 3, 9}


def test_return_text_export_checks_its_path_first(spark):
    from fundlens.plans.publish import export_return_text
    from tests.frames import tables

    for path, error in (("", ValueError), (tempfile.mkdtemp(prefix="taken-"), FileExistsError)):
        with pytest.raises(error):
            export_return_text(tables(spark), path)


def test_history_export_replaces_only_touched_partitions(spark):
    import datetime as dt

    from fundlens.plans.publish import export_nav_history

    def nav(year, n):
        return frame(spark, "net_value", [dict(id=year * 100 + i, inner_code=1, end_date=dt.datetime(year, 1 + i % 3, 5),
                                               unit_nv=1) for i in range(n)])

    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "nav")
    export_nav_history(nav(2016, 6), path)
    export_nav_history(nav(2017, 3), path)
    export_nav_history(nav(2016, 3), path)
    export_nav_history(nav(2016, 3), path)
    counts = {(r["year"], r["month"]): r["n"] for r in
              spark.read.parquet(path).groupBy("year", "month").agg(F.count("*").alias("n")).collect()}
    assert counts == {(2016, 1): 1, (2016, 2): 1, (2016, 3): 1, (2017, 1): 1, (2017, 2): 1, (2017, 3): 1}
