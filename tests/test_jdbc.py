"""JDBC: parameter binding, connection settings, and scans against embedded Derby."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlens.sources.jdbc import (MYSQL_STREAMING_FETCH_SIZE, NAV_SHAPE, JdbcConnection, code_ranges, default_fetch_size,
                                   read_partitioned, read_query, read_split, render_template, shape_rows, split_with,
                                   sql_literal)


def test_literals_are_typed_and_escaped():
    assert sql_literal(5) == "5"
    assert sql_literal(Decimal("1.5000")) == "1.5000"
    assert sql_literal("O'Brien") == "'O''Brien'"
    assert sql_literal(dt.date(2016, 2, 29)) == "{d '2016-02-29'}"
    assert sql_literal(dt.datetime(2016, 2, 29, 1, 2, 3)) == "{ts '2016-02-29 01:02:03.000000'}"
    assert sql_literal("a\\' b", "jdbc:mysql://h/d") == "'a\\\\'' b'"
    assert sql_literal("基金", "jdbc:sqlserver://h") == "N'基金'"
    for bad in (True, None, [1], float("nan")):
        with pytest.raises(TypeError):
            sql_literal(bad)


def test_render_template():
    sql = render_template("select * from t where a >= :lo and a < :hi and s = :s", {"lo": 1, "hi": 9, "s": "x'y"})
    assert sql == "select * from t where a >= 1 and a < 9 and s = 'x''y'"
    with pytest.raises(KeyError):
        render_template("select :missing", {})


def test_fetch_size_defaults():
    assert default_fetch_size("jdbc:mysql://h/db") == MYSQL_STREAMING_FETCH_SIZE
    assert default_fetch_size("jdbc:sqlserver://h") is None
    assert default_fetch_size("jdbc:mysql://h/db", 500) == 500


def test_connection_from_conf_hides_password(spark):
    spark.conf.set("spark.fundlens.jdbc.url", "jdbc:sqlserver://example.invalid")
    spark.conf.set("spark.fundlens.jdbc.password", "made-up-password-for-test")
    try:
        conn = JdbcConnection.from_conf(spark, database="funds")
        assert conn.options()["url"].endswith(";databaseName=funds")
        assert "made-up-password-for-test" not in repr(conn)
        assert JdbcConnection.from_conf(spark, url="jdbc:derby:memory:x").url == "jdbc:derby:memory:x"
    finally:
        spark.conf.unset("spark.fundlens.jdbc.url")
        spark.conf.unset("spark.fundlens.jdbc.password")


def test_common_table_expressions_stand_before_the_query():
    tables = "WITH a AS (SELECT ')' AS x -- select (\n FROM t), \"select\" AS (SELECT /* ) */ 1 AS y)\n"
    assert split_with(tables + "select * from a") == (tables, "select * from a")
    assert split_with("select 'with' from a") == ("", "select 'with' from a")


@pytest.fixture(scope="module")
def derby(spark):
    conn = JdbcConnection(url=f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true",
                          driver="org.apache.derby.jdbc.EmbeddedDriver")
    rows = [(i, code, dt.datetime(2016, 1, 1 + i % 20, 10 if i % 3 else 0), Decimal(i) / 4 if i % 7 else None)
            for i, code in enumerate([1, 1, 2, 3, 5, 8, 13, 13, 13, 21, None, 34], start=1)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "ID bigint, INNER_CODE bigint, END_DATE timestamp_ntz, UNIT_NV decimal(18,4)")
    df.write.format("jdbc").options(**conn.options()).option("dbtable", "NAV").mode("overwrite").save()
    return conn, df


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_query_scan_keeps_types_and_repeats(spark, derby):
    conn, df = derby
    out = read_query(spark, conn, "select id, inner_code, end_date, unit_nv from nav", lowercase_names=True)
    assert [f.dataType.simpleString() for f in out.schema] == ["bigint", "bigint", "timestamp_ntz", "decimal(18,4)"]
    assert out.columns == ["id", "inner_code", "end_date", "unit_nv"]
    assert _sorted(out) == _sorted(df)


def test_partitioned_scan_is_bag_union(spark, derby):
    conn, df = derby
    template = "select id, inner_code, end_date, unit_nv from nav where inner_code >= :lo and inner_code < :hi"
    parts = code_ranges(spark, conn, "NAV", "INNER_CODE", 4)
    assert parts[0]["lo"] == 1 and parts[-1]["hi"] == 35 and len(parts) > 2
    assert all(a["hi"] == b["lo"] for a, b in zip(parts, parts[1:]))
    out = read_partitioned(spark, conn, template, parts)
    assert out.rdd.getNumPartitions() == len(parts)
    assert _sorted(out) == _sorted(df.where("INNER_CODE IS NOT NULL"))
    overlap = read_partitioned(spark, conn, template, [{"lo": 1, "hi": 10}, {"lo": 5, "hi": 35}])
    assert overlap.count() == df.where("INNER_CODE IS NOT NULL").count() + df.where("INNER_CODE BETWEEN 5 AND 9").count()


def test_split_scan_reads_every_row_once(spark, derby):
    conn, df = derby
    out = read_split(spark, conn, "NAV", ["INNER_CODE"], 4, schema="UNIT_NV decimal(18,4)")
    assert out.rdd.getNumPartitions() == 4
    assert _sorted(out) == _sorted(df)


def test_where_split_reads_matching_rows_once(spark, derby):
    conn, df = derby
    out = read_split(spark, conn, "NAV", ["INNER_CODE"], 3, "ID > 3")
    assert out.rdd.getNumPartitions() >= 2
    assert _sorted(out) == _sorted(df.where("ID > 3"))


def test_parts_of_clustered_codes_hold_like_numbers_of_rows(spark, derby):
    conn, _ = derby
    # Most codes lie close together, one far away; code 7 holds a third of the rows, and many rows have no code.
    codes = [7] * 4000 + [10**12] * 10 + [None] * 2000 + [i % 500 + 100 for i in range(6000)]
    df = spark.createDataFrame(list(enumerate(codes)), "ID bigint, INNER_CODE bigint")
    df.write.format("jdbc").options(**conn.options()).option("dbtable", "CLUSTERED").mode("overwrite").save()
    out = read_split(spark, conn, "CLUSTERED", ["INNER_CODE", "ID"], 12)
    sizes = [r["n"] for r in out.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == out.rdd.getNumPartitions() <= 12 and max(sizes) <= 2 * sum(sizes) / len(sizes)
    assert _sorted(out) == _sorted(df)
    ranges = code_ranges(spark, conn, "CLUSTERED", "INNER_CODE", 5)
    held = [df.where(F.col("INNER_CODE").between(r["lo"], r["hi"] - 1)).count() for r in ranges]
    assert sum(held) == len(codes) - 2000 and max(held) <= 4000
    assert read_split(spark, conn, "CLUSTERED", ["INNER_CODE"], 4, "ID < 0").count() == 0


def test_rows_take_the_callers_shape(spark, derby):
    conn, df = derby
    rows = read_query(spark, conn, "select * from nav", lowercase_names=True)
    assert shape_rows(rows).schema == rows.schema
    shaped = shape_rows(rows, NAV_SHAPE)
    assert shaped.dtypes == [("id", "bigint"), ("inner_code", "bigint"), ("nav_date", "date"), ("nav", "double")]
    assert shaped.where("id = 2").first()[2:] == (dt.date(2016, 1, 3), 0.5)


def _fund_database(spark):
    """The golden fund tables, as frames and loaded into a fresh in-memory Derby database."""
    from fundlens.tables import FUND_SOURCES
    from tests.frames import tables
    from tests.test_returns_golden import _rows

    frames = tables(spark, **_rows())
    conn = JdbcConnection(url=f"jdbc:derby:memory:g{uuid.uuid4().hex[:10]};create=true",
                          driver="org.apache.derby.jdbc.EmbeddedDriver")
    for name in FUND_SOURCES:
        df = getattr(frames, name)
        (df.toDF(*[c.upper() for c in df.columns]).write.format("jdbc").options(**conn.options())
         .option("dbtable", name.upper()).mode("overwrite").save())
    return frames, conn


def test_publish_from_database_equals_publish_from_frames(spark):
    import tempfile

    from fundlens.plans.publish import publish_from_database, publish_returns
    from fundlens.sources.hashes import FolderHashStore
    from fundlens.sources.jdbc import read_fund_tables_jdbc
    from fundlens.tables import FUND_SOURCES

    frames, conn = _fund_database(spark)
    # Derby stores strings as CLOB, which it cannot compare in pushed-down filters.
    from_db = read_fund_tables_jdbc(spark, conn, num_partitions=3, push_down=False)
    for name in FUND_SOURCES:
        got = [(f.name, f.dataType.simpleString()) for f in getattr(from_db, name).schema]
        assert got == [(f.name, f.dataType.simpleString()) for f in getattr(frames, name).schema], name
    root = tempfile.mkdtemp(prefix="publish-")
    a, b = FolderHashStore(root + "/a"), FolderHashStore(root + "/b")
    publish_from_database(spark, "h", conn=conn, store=a, num_partitions=3, push_down=False)
    publish_returns(frames, b, "h")
    assert {tuple(r) for r in a.read(spark, "h").collect()} == {tuple(r) for r in b.read(spark, "h").collect()}
