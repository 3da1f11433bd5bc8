"""Reading the vendor database over JDBC.

* :func:`read_query` runs one SQL text; Spark reads it in one task.
* :func:`read_partitioned` runs one SQL template once per caller-defined
  partition, binding each partition's parameters as typed literals; each
  partition is its own task and the result is their bag union.
* :func:`read_split` reads a table, or the rows that match a condition, in
  non-overlapping parts of like row counts, one task per part.

Every reader takes a :class:`JdbcConnection`, whose settings fall back to the
Spark configuration keys ``spark.fundlens.jdbc.{url,database,user,password,driver}``.
The password is kept out of ``repr`` and is never logged or put in messages.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.sources.ranges import even_parts
from fundlens.tables import FUND_SOURCES, SOURCE_SCHEMAS, FundTables

CONF_PREFIX = "spark.fundlens.jdbc."
# MySQL's driver streams rows one at a time only with this fetch size.
MYSQL_STREAMING_FETCH_SIZE = -2147483648


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to connect; ``database`` is added to SQL Server URLs as ``databaseName``."""

    url: str
    database: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None

    @classmethod
    def from_conf(cls, spark: SparkSession, **explicit) -> "JdbcConnection":
        """Explicit options first, then ``spark.fundlens.jdbc.*`` configuration."""
        values = {}
        for name in ("url", "database", "user", "password", "driver"):
            value = explicit.get(name)
            if value is None:
                value = spark.conf.get(CONF_PREFIX + name, None)
            values[name] = value
        if not values["url"]:
            raise ValueError(f"no JDBC url: pass url= or set {CONF_PREFIX}url")
        return cls(**values)

    def options(self) -> dict[str, str]:
        url = self.url
        if self.database and url.startswith("jdbc:sqlserver:") and "databasename=" not in url.lower():
            url = f"{url};databaseName={self.database}"
        opts = {"url": url, "preferTimestampNTZ": "true"}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        return opts


def default_fetch_size(url: str, fetch_size: int | None = None) -> int | None:
    """The fetch size to use: the caller's, else row streaming for MySQL URLs, else the driver's."""
    if fetch_size is not None:
        return fetch_size
    if url.startswith("jdbc:mysql:"):
        return MYSQL_STREAMING_FETCH_SIZE
    return None


def _reader(spark: SparkSession, conn: JdbcConnection, schema: str | None, fetch_size: int | None,
            push_down: bool = True):
    reader = spark.read.format("jdbc").options(**conn.options())
    if not push_down:
        reader = reader.option("pushDownPredicate", "false")
    size = default_fetch_size(conn.url, fetch_size)
    if size is not None:
        reader = reader.option("fetchsize", str(size))
    if schema:
        reader = reader.option("customSchema", schema)
    return reader


def _lower_names(df: DataFrame, lowercase_names: bool) -> DataFrame:
    if not lowercase_names:
        return df
    return df.toDF(*[c.lower() for c in df.columns])


_WITH_TOKENS = re.compile(r"""'[^']*'|"[^"]*"|`[^`]*`|\[[^\]]*\]|--[^\n]*|/\*.*?\*/|[()]|\bselect\b""", re.I | re.S)


def split_with(sql: str) -> tuple[str, str]:
    """A query text opening with WITH as its common table expressions and the SELECT that follows; others whole.

    Spark wraps a query text in a subquery, where some databases accept no WITH; it has to stand before.
    """
    depth = 0
    if re.match(r"\s*with\b", sql, re.I):
        for token in _WITH_TOKENS.finditer(sql):
            depth += {"(": 1, ")": -1}.get(token[0], 0)
            if depth == 0 and token[0].lower() == "select":
                return sql[:token.start()], sql[token.start():]
    return "", sql


def read_query(spark: SparkSession, conn: JdbcConnection, sql: str, schema: str | None = None,
               fetch_size: int | None = None, lowercase_names: bool = False) -> DataFrame:
    """All rows of one SQL query, typed as the database types them (or by ``schema``).

    ``schema`` is a Spark DDL list of column types applied as ``customSchema``.
    Many databases report upper-case names; ``lowercase_names`` folds them. The
    text may be any query the database accepts, also one opening with WITH.
    """
    tables, query = split_with(sql)
    reader = _reader(spark, conn, schema, fetch_size).option("query", query)
    df = (reader.option("prepareQuery", tables) if tables else reader).load()
    return _lower_names(df, lowercase_names)


_PARAM = re.compile(r":([A-Za-z_][A-Za-z0-9_]*)")


def sql_literal(value, url: str = "") -> str:
    """A typed SQL literal for a bound parameter, escaped as the database of ``url`` reads it.

    Integers, finite floats, decimals, strings, dates and timestamps are
    accepted; dates and timestamps use the JDBC escape syntax every driver
    understands. Anything else (booleans, None, containers) is rejected.
    """
    if isinstance(value, bool) or value is None:
        raise TypeError(f"cannot bind a parameter of type {type(value).__name__}")
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if not math.isfinite(value):
            raise TypeError("cannot bind a non-finite float")
        return repr(value)
    if isinstance(value, decimal.Decimal):
        if not value.is_finite():
            raise TypeError("cannot bind a non-finite decimal")
        return format(value, "f")
    if isinstance(value, str):
        text = "'" + value.replace("'", "''") + "'"
        if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
            return text.replace("\\", "\\\\")  # a backslash escapes there
        return "N" + text if url.startswith("jdbc:sqlserver:") else text  # other literals lose characters outside its code page
    if isinstance(value, dt.datetime):
        return "{ts '" + value.strftime("%Y-%m-%d %H:%M:%S.%f") + "'}"
    if isinstance(value, dt.date):
        return "{d '" + value.isoformat() + "'}"
    raise TypeError(f"cannot bind a parameter of type {type(value).__name__}")


def render_template(template: str, params: dict, url: str = "") -> str:
    """Replace each ``:name`` of ``template`` by the literal of ``params[name]``."""
    def replace(match: re.Match) -> str:
        name = match.group(1)
        if name not in params:
            raise KeyError(f"no value for parameter {name!r}")
        return sql_literal(params[name], url)
    return _PARAM.sub(replace, template)


def read_partitioned(spark: SparkSession, conn: JdbcConnection, template: str, partitions: list[dict],
                     schema: str | None = None, fetch_size: int | None = None,
                     lowercase_names: bool = False) -> DataFrame:
    """Bag union of ``template`` run once per parameter set, one task per partition.

    Overlapping partitions repeat rows and uncovered values are missing: the
    partitions are the caller's to choose.
    """
    if not partitions:
        raise ValueError("at least one partition is required")
    parts = [read_query(spark, conn, render_template(template, p, conn.url), schema, fetch_size, lowercase_names)
             for p in partitions]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _counting(spark: SparkSession, conn: JdbcConnection):
    return lambda sql: [tuple(r) for r in read_query(spark, conn, sql).collect()]


def code_ranges(spark: SparkSession, conn: JdbcConnection, table: str, column: str, num_partitions: int) -> list[dict]:
    """At most ``num_partitions`` ranges ``lo, hi`` (excluded) that cover every value of an integer column exactly once.

    They hold like numbers of rows, as far as whole values can. Use them as the partitions of a template.
    """
    query = _counting(spark, conn)
    lo, hi = query(f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")[0]
    if lo is None:
        return [{"lo": 0, "hi": 0}]
    parts = even_parts(query, table, [column], num_partitions, lo=int(lo), hi=int(hi) + 1)
    return [{"lo": p[0].lo, "hi": p[-1].hi} for p in parts]


def read_split(spark: SparkSession, conn: JdbcConnection, table: str, columns: list[str], num_partitions: int,
               condition: str | None = None, schema: str | None = None, fetch_size: int | None = None,
               lowercase_names: bool = False, push_down: bool = True) -> DataFrame:
    """The rows of ``table`` matching ``condition``, read by at most ``num_partitions`` tasks with like numbers of rows.

    Parts are cut by the first of the integer ``columns``; a value that holds more than a task's share is cut by the
    next. They never overlap and leave no gap, NULLs included, so every row is read exactly once. ``push_down=False``
    keeps later filters in Spark, for databases that cannot compare some column types (Derby's CLOB strings, for one).
    """
    parts = even_parts(_counting(spark, conn), table, columns, num_partitions, f"({condition})" if condition else "")
    options = {k: v for k, v in conn.options().items() if k != "url"}
    size = default_fetch_size(conn.url, fetch_size)
    for name, value in (("fetchsize", size), ("customSchema", schema), ("pushDownPredicate", str(push_down).lower())):
        if value is not None:
            options[name] = str(value)
    predicates = [" OR ".join(f"({p.condition()})" for p in own) for own in parts]
    return _lower_names(spark.read.jdbc(conn.options()["url"], table, predicates=predicates, properties=options), lowercase_names)


def split_columns(table: str) -> list[str]:
    """The columns by which a source table is cut: its code, then the row id where it has one."""
    return ["inner_code", *(["id"] if SOURCE_SCHEMAS[table].startswith("id ") else [])]


def read_fund_tables_jdbc(spark: SparkSession, conn: JdbcConnection, num_partitions: int = 8,
                          name_case=str.upper, push_down: bool = True) -> FundTables:
    """The eight fund source tables read from the vendor database.

    Each table is read whole with its declared column types, by ``num_partitions``
    tasks with like numbers of rows; column names come back lower-case. ``name_case`` maps names to the database's identifier
    case. The result feeds the same jobs as the Parquet tables.
    """
    frames = {}
    for table in FUND_SOURCES:
        df = read_split(spark, conn, name_case(table), [name_case(c) for c in split_columns(table)], num_partitions,
                        schema=SOURCE_SCHEMAS[table], lowercase_names=True, push_down=push_down)
        frames[table] = df.select(*[c.split()[0] for c in SOURCE_SCHEMAS[table].split(", ")])
    return FundTables(**frames)


# The NAV scan with a calendar date and a double value: name, type and source column.
NAV_SHAPE = [("id", "bigint", "id"), ("inner_code", "bigint", "inner_code"), ("nav_date", "date", "end_date"),
             ("nav", "double", "unit_nv")]


def shape_rows(df: DataFrame, shape: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """The caller's columns, each a name, a type and the column it comes from; without a shape, ``df`` as it is."""
    return df if shape is None else df.select(*(F.col(source).cast(kind).alias(name) for name, kind, source in shape))
