"""Streaming jobs: results over arrival order, restarts from the checkpoint, late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from fundlens.plans.publish import publish_returns
from fundlens.sources.hashes import FolderHashStore
from fundlens.streaming.nav import (iopv_minute_bars, latest_nav, read_bars, read_latest, read_table_stream,
                                    start_upsert_stream)
from fundlens.streaming.refresh import _tagged, refresh_batch, start_return_refresh
from fundlens.tables import FundTables
from tests.frames import frame
from tests.test_returns_golden import _rows

T = dt.datetime(2020, 3, 2, 9, 30)


def _nav(i, code, end, nv, update=T, source="vendor"):
    return dict(id=i, inner_code=code, end_date=end, unit_nv=nv, update_time=update, nv_source=source)


def _run(query):
    query.awaitTermination()


def test_latest_nav_survives_restart_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, out, ck = (os.path.join(root, p) for p in ("src", "out", "ck"))
    first = [_nav(1, 1, T, 1.0), _nav(2, 1, T + dt.timedelta(days=1), 2.0), _nav(3, 2, T, 5.0)]
    frame(spark, "net_value", first).write.mode("append").parquet(src)
    _run(start_upsert_stream(latest_nav(read_table_stream(spark, src, "net_value")), out, ck, available_now=True))
    # A late row with an older date, a correction of the latest date, a repeat and a NULL value arrive later.
    later = [_nav(4, 1, T - dt.timedelta(days=30), 9.0), _nav(5, 2, T, 6.0, update=T + dt.timedelta(hours=1)),
             _nav(2, 1, T + dt.timedelta(days=1), 2.0), _nav(6, 3, T, None)]
    frame(spark, "net_value", later).write.mode("append").parquet(src)
    _run(start_upsert_stream(latest_nav(read_table_stream(spark, src, "net_value")), out, ck, available_now=True))
    got = {r["inner_code"]: (r["end_date"], float(r["unit_nv"])) for r in read_latest(spark, out).collect()}
    assert got == {1: (T + dt.timedelta(days=1), 2.0), 2: (T, 6.0)}


def test_minute_bars_count_each_id_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="bars-")
    src, out, ck = (os.path.join(root, p) for p in ("src", "out", "ck"))
    a = [_nav(1, 7, T + dt.timedelta(seconds=5), 1.0, source="iopv"),
         _nav(2, 7, T + dt.timedelta(seconds=50), 3.0, source="iopv"),
         _nav(3, 7, T + dt.timedelta(seconds=20), 0.5, source="iopv"),
         _nav(9, 7, T + dt.timedelta(seconds=20), 8.0, source="vendor")]
    frame(spark, "net_value", a).write.mode("append").parquet(src)
    _run(start_upsert_stream(iopv_minute_bars(read_table_stream(spark, src, "net_value")), out, ck, available_now=True))
    b = [_nav(2, 7, T + dt.timedelta(seconds=50), 3.0, source="iopv"),
         _nav(4, 7, T + dt.timedelta(seconds=5), 2.0, update=T + dt.timedelta(hours=1), source="iopv"),
         _nav(5, 7, T + dt.timedelta(minutes=1), 4.0, source="iopv")]
    frame(spark, "net_value", b).write.mode("append").parquet(src)
    _run(start_upsert_stream(iopv_minute_bars(read_table_stream(spark, src, "net_value")), out, ck, available_now=True))
    bars = {r["minute"]: (float(r["open"]), float(r["high"]), float(r["low"]), float(r["close"]), r["n"])
            for r in read_bars(spark, out).collect()}
    assert bars == {T: (2.0, 3.0, 0.5, 3.0, 4), T + dt.timedelta(minutes=1): (4.0, 4.0, 4.0, 4.0, 1)}


def test_return_refresh_equals_batch_publish(spark):
    rows = _rows()
    static = {k: frame(spark, k, v) for k, v in rows.items()}
    tables = FundTables(**static)
    root = tempfile.mkdtemp(prefix="refresh-")
    nav_src, fac_src = os.path.join(root, "nav"), os.path.join(root, "fac")
    nav_rows, fac_rows = rows["net_value"], rows["adjusting_factor"]
    half = len(nav_rows) // 2
    frame(spark, "net_value", nav_rows[:half]).write.parquet(nav_src)
    frame(spark, "adjusting_factor", fac_rows[:1]).write.parquet(fac_src)
    store = FolderHashStore(os.path.join(root, "hash"))
    args = dict(landing=os.path.join(root, "landing"), store=store, hash_name="h",
                checkpoint=os.path.join(root, "ck"), available_now=True)
    _run(start_return_refresh(spark, read_table_stream(spark, nav_src, "net_value"),
                              read_table_stream(spark, fac_src, "adjusting_factor"), tables, **args))
    frame(spark, "net_value", nav_rows[half:]).write.mode("append").parquet(nav_src)
    frame(spark, "adjusting_factor", fac_rows[1:]).write.mode("append").parquet(fac_src)
    _run(start_return_refresh(spark, read_table_stream(spark, nav_src, "net_value"),
                              read_table_stream(spark, fac_src, "adjusting_factor"), tables, **args))
    streamed = {r["field"]: r["value"] for r in store.read(spark, "h").collect()}
    batch_store = FolderHashStore(os.path.join(root, "batch"))
    publish_returns(tables, batch_store, "h")
    batch = {r["field"]: r["value"] for r in batch_store.read(spark, "h").collect()}
    assert streamed == batch and len(batch) == 15


def test_refresh_lands_a_batch_without_caching_it(spark, monkeypatch):
    rows = _rows()
    static = FundTables(**{k: frame(spark, k, v) for k, v in rows.items()})
    root = tempfile.mkdtemp(prefix="refresh-batch-")
    batch = _tagged(static.net_value, static.adjusting_factor)
    cached = []
    monkeypatch.setattr(type(batch), "persist", lambda df, *level: cached.append(df) or df)
    refresh_batch(spark, batch, 0, static, os.path.join(root, "landing"), FolderHashStore(os.path.join(root, "hash")), "h")
    assert not cached
    for table in ("net_value", "adjusting_factor"):
        assert spark.read.parquet(os.path.join(root, "landing", table)).count() == len(rows[table])


def test_compaction_keeps_the_state_and_later_updates_win(spark):
    from fundlens.streaming.upserts import compact, current_state, write_batch

    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    schema = "k bigint, v string"
    write_batch(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0, path)
    write_batch(spark.createDataFrame([(2, "c")], schema), 1, path)
    before = sorted(tuple(r) for r in current_state(spark, path, schema, ["k"]).collect())
    assert compact(spark, path, schema, ["k"]) == 1
    assert sorted(tuple(r) for r in current_state(spark, path, schema, ["k"]).collect()) == before
    write_batch(spark.createDataFrame([(1, "z"), (3, "d")], schema), 2, path)
    assert compact(spark, path, schema, ["k"]) == 2
    write_batch(spark.createDataFrame([(3, "e")], schema), 3, path)
    assert sorted(tuple(r) for r in current_state(spark, path, schema, ["k"]).collect()) == [(1, "z"), (2, "c"), (3, "e")]
