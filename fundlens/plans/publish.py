"""Publishing results: hash fields, text lines and curated Parquet tables.

``fund_return_publish`` is the whole nightly job: source tables in, trailing
returns computed in one plan, one upsert per fund into a named hash. The
other jobs here publish NAV-derived tables with rerun-safe writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions import calendar_date, decimal_text, pair_line, plain_integer_text, truncate_time
from fundlens.plans.quality import dedup_exact
from fundlens.plans.returns import DEFAULT_RULES, ReturnRules, fund_trailing_return
from fundlens.session import checkpoint_root, new_run_folder
from fundlens.sources.files import overwrite_partitions, require_new_path, write_pairs_text, write_text_lines
from fundlens.sources.hashes import CONF_PREFIX, FolderHashStore, RedisHashStore, write_hash
from fundlens.sources.jdbc import JdbcConnection, read_fund_tables_jdbc
from fundlens.sources.landing import last_applied_mark, merge_batch
from fundlens.tables import FundTables, read_fund_tables, read_table

DEFAULT_HASH_NAME = "oneYearLJSYL"


def return_pairs(returns: DataFrame) -> DataFrame:
    """``field, value``: fund code as plain text; return as round-trip text, '' when NULL."""
    return returns.select(plain_integer_text("fund_code").alias("field"),
                          decimal_text("cumulative_return").alias("value"))


def publish_returns(t: FundTables, store, name: str = DEFAULT_HASH_NAME,
                    rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """Compute trailing returns and upsert one field per fund into hash ``name``.

    One plan computes the pairs. They stay in executor memory between the check
    that no field repeats and the write, and are computed again where an
    executor is lost. Returns this run's fields as the hash holds them.
    """
    return _write_and_read_back(return_pairs(fund_trailing_return(t, rules)), store, name)


def _write_and_read_back(pairs: DataFrame, store, name: str) -> DataFrame:
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.persist()
    try:
        write_hash(pairs, name, store)
        return store.read_fields(pairs, name).checkpoint(eager=True)
    finally:
        pairs.unpersist()


def publish_from_database(spark: SparkSession, name: str = DEFAULT_HASH_NAME, conn: JdbcConnection | None = None,
                          store=None, num_partitions: int = 8, push_down: bool = True) -> DataFrame:
    """The nightly job end to end: vendor database in, trailing returns out to the named hash.

    The connection and the hash store default to the Spark configuration
    (``spark.fundlens.jdbc.*`` and ``spark.fundlens.hash.*``); no setting or
    secret lives in code. Returns the published pairs.
    """
    conn = conn or JdbcConnection.from_conf(spark)
    store = store or hash_store_from_conf(spark, name)
    tables = read_fund_tables_jdbc(spark, conn, num_partitions=num_partitions, push_down=push_down)
    return publish_returns(tables, store, name)


def hash_store_from_conf(spark: SparkSession, name: str):
    """Redis when ``spark.fundlens.hash.host`` is set, else a folder store.

    The folder is ``spark.fundlens.hash.folder`` when set, otherwise one fixed
    folder per hash name below the shared checkpoint folder, so later runs find
    the fields of earlier ones.
    """
    if spark.conf.get(CONF_PREFIX + "host", None):
        return RedisHashStore.from_conf(spark)
    folder = spark.conf.get(CONF_PREFIX + "folder", None) or f"{checkpoint_root(spark)}/fundlens/hash-{name}"
    return FolderHashStore(folder)


def nav_row_count_pairs(net_value: DataFrame) -> DataFrame:
    """``field, value``: each NAV code and its number of rows, as text."""
    return (net_value.groupBy("inner_code").agg(F.count(F.lit(1)).alias("n"))
            .select(plain_integer_text("inner_code").alias("field"), F.col("n").cast("string").alias("value")))


def null_value_counts(net_value: DataFrame) -> DataFrame:
    """``inner_code, n_null``: rows with a NULL ``unit_nv`` per NAV code (0 included)."""
    return net_value.groupBy("inner_code").agg(
        F.count(F.when(F.col("unit_nv").isNull(), F.lit(1))).alias("n_null"))


def export_return_text(t: FundTables, path: str, rules: ReturnRules = DEFAULT_RULES) -> None:
    """Write trailing returns as ``(fund,return)`` lines into the new folder ``path``.

    An empty or existing path fails before anything is computed.
    """
    require_new_path(t.net_value.sparkSession, path)
    write_text_lines(return_pairs(fund_trailing_return(t, rules)), pair_line("field", "value"), path)


def export_nav_history(net_value: DataFrame, path: str) -> DataFrame:
    """Write de-duplicated dated NAV rows partitioned by valuation year and month.

    Only the partitions this run holds rows for are replaced. Returns the
    rows written, with their ``year`` and ``month``.
    """
    rows = (dedup_exact(net_value).where(F.col("end_date").isNotNull())
            .withColumn("year", F.year("end_date")).withColumn("month", F.month("end_date")))
    overwrite_partitions(rows, path, ["year", "month"])
    return rows


def merge_deliveries(spark: SparkSession, net_value: DataFrame, table_path: str, batch_unit: str = "year") -> None:
    """Apply NAV deliveries to a curated table keyed by (code, valuation time), batch by batch.

    Deliveries are valued, dated rows grouped into batches by ``insert_time``
    truncated to ``batch_unit`` and merged in order. The table records the
    greatest ``insert_time`` applied; a later run reads from there on, rows of
    that very moment included, since merging a row twice changes nothing. The latest version (greatest ``update_time``, then
    ``insert_time``, then ``id``) of each key wins.
    """
    deliveries = (net_value.where(F.col("end_date").isNotNull() & F.col("unit_nv").isNotNull())
                  .withColumn("_batch", truncate_time("insert_time", batch_unit))
                  .withColumn("nav_month", F.trunc(calendar_date("end_date"), "month")))
    done = last_applied_mark(spark, table_path)
    moment = lambda t: F.lit(t).cast("timestamp_ntz")
    pending = deliveries if done is None else deliveries.where(F.col("insert_time") >= moment(done))
    batches = (pending.groupBy("_batch").agg(F.min("insert_time").alias("first"), F.max("insert_time").alias("last"))
               .orderBy("_batch").collect())
    order = [F.col("update_time").desc(), F.col("insert_time").desc(), F.col("id").desc()]
    for b in batches:
        first, last = b["first"].isoformat(), b["last"].isoformat()
        batch = deliveries.where(F.col("insert_time").between(moment(first), moment(last))).drop("_batch")
        merge_batch(spark, batch, table_path, ["inner_code", "end_date"], order, "nav_month", last)


# --------------------------------------------------------------------------- jobs over a table folder

def fund_return_publish_job(spark, root, name: str = DEFAULT_HASH_NAME):
    checkpoint_root(spark)
    store = hash_store_from_conf(spark, name)
    return publish_returns(read_fund_tables(spark, root), store, name)


def hash_sink_job(spark, root, name: str = "navRowCounts"):
    checkpoint_root(spark)
    store = hash_store_from_conf(spark, name)
    return _write_and_read_back(nav_row_count_pairs(read_table(spark, root, "net_value")), store, name)


def text_sink_job(spark, root):
    out = new_run_folder(spark, "text-sink")
    counts = null_value_counts(read_table(spark, root, "net_value"))
    write_pairs_text(counts, "inner_code", "n_null", out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def fund_return_text_export_job(spark, root):
    checkpoint_root(spark)
    out = new_run_folder(spark, "return-text")
    export_return_text(read_fund_tables(spark, root), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def nav_history_export_job(spark, root):
    out = new_run_folder(spark, "nav-history")
    export_nav_history(read_table(spark, root, "net_value"), out)
    return (spark.read.parquet(out).groupBy(F.col("year").cast("int").alias("year"),
                                             F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def net_value_upsert_merge_job(spark, root):
    checkpoint_root(spark)
    out = new_run_folder(spark, "nav-curated")
    merge_deliveries(spark, read_table(spark, root, "net_value"), out)
    return spark.read.parquet(out).select("inner_code", "end_date", "id", "unit_nv", "accumulated_nv",
                                          "update_time")
