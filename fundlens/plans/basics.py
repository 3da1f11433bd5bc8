"""The fund job's building blocks, each run on its own over the source tables.

Every function takes DataFrames and returns the block's result, so each rule of
the trailing-return job (calendar arithmetic, guarded ratios, lookups with
defaults, marked left joins, as-of lookups) can be checked in isolation on
whole tables. The ``*_job`` functions read the tables from a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions import (add_days, calendar_date, clamp_date, compare_dates, decimal_text,
                                guarded_return, latest_of, months_before, plain_integer_text,
                                to_double, unpack_value)
from fundlens.operators.aggregates import global_mean, two_level_aggregate
from fundlens.operators.asof import argmax_by_key, asof_join, latest_per_key
from fundlens.operators.joins import left_join_marked
from fundlens.plans.returns import code_inception, par_values
from fundlens.session import checkpoint_root
from fundlens.tables import read_table


def nav_global_mean(net_value: DataFrame) -> DataFrame:
    """``total, n, mean`` of every non-NULL ``unit_nv``, repeats counted."""
    return global_mean(net_value, "unit_nv")


def nav_yearly_peak_sum(net_value: DataFrame, seed: int = 4) -> DataFrame:
    """Per code: sum over calendar years of ``greatest(seed, max unit_nv of the year)``."""
    rows = net_value.where(F.col("end_date").isNotNull() & F.col("unit_nv").isNotNull())
    out = two_level_aggregate(rows, ["inner_code"], F.year("end_date"), "unit_nv", seed)
    return out.select("inner_code", F.col("total").cast("decimal(38,4)").alias("total"))


def latest_nav_row(net_value: DataFrame) -> DataFrame:
    """Each code's newest row, all columns: newest ``end_date`` (NULL last), then ``update_time``, then ``id``."""
    return latest_per_key(net_value, ["inner_code"],
                          [F.col("end_date").desc_nulls_last(), F.col("update_time").desc_nulls_last(),
                           F.col("id").desc_nulls_last()])


def nav_dates_months_before(net_value: DataFrame, n: int = 1) -> DataFrame:
    """``d, back``: each distinct NAV calendar date and the date ``n`` months before."""
    d = net_value.where(F.col("end_date").isNotNull()).select(calendar_date("end_date").alias("d")).distinct()
    return d.select("d", months_before("d", n).alias("back"))


def ex_dates_add_days(adjusting_factor: DataFrame, n: int = 1) -> DataFrame:
    """``d, shifted``: each distinct ex-dividend calendar date and the date ``n`` days later."""
    d = (adjusting_factor.where(F.col("ex_divi_date").isNotNull())
         .select(calendar_date("ex_divi_date").alias("d")).distinct())
    return d.select("d", add_days("d", n).alias("shifted"))


def nav_date_vs_insert(net_value: DataFrame) -> DataFrame:
    """``id, nav_date, cmp``: valuation date compared with the arrival date of each dated row."""
    rows = net_value.where(F.col("end_date").isNotNull())
    return rows.select("id", calendar_date("end_date").alias("nav_date"),
                       compare_dates(calendar_date("end_date"), calendar_date("insert_time")).alias("cmp"))


def clamped_window_start(net_value: DataFrame, fund_archives: DataFrame, months: int = 1) -> DataFrame:
    """``inner_code, start, inception, clamped`` for each NAV code."""
    last = (net_value.groupBy("inner_code")
            .agg(F.max(calendar_date("end_date")).alias("_last")))
    inception = code_inception(fund_archives).withColumnRenamed("code", "inner_code")
    out = last.join(inception, "inner_code", "left").withColumn("start", months_before("_last", months))
    return out.select("inner_code", "start", "inception", clamp_date("start", "inception").alias("clamped"))


def par_as_double(issue_listing: DataFrame) -> DataFrame:
    """``inner_code, par``: each listing row's par value as the nearest double."""
    return issue_listing.select("inner_code", to_double("par_value").alias("par"))


def first_last_return(net_value: DataFrame) -> DataFrame:
    """``inner_code, first_nv, last_nv, ret``: value on the earliest and latest date, guarded ratio.

    Both ends are one hash aggregate: the latest is ``max`` of the packed
    (date, value) key; the earliest is ``min`` of the packed (date, -value) key,
    which also picks the greatest value of that date.
    """
    rows = net_value.where(F.col("end_date").isNotNull() & F.col("unit_nv").isNotNull())
    d = calendar_date("end_date")
    agg = rows.groupBy("inner_code").agg(
        F.min(latest_of(d, -F.col("unit_nv"))).alias("_first"),
        F.max(latest_of(d, F.col("unit_nv"))).alias("_last"))
    first = (-unpack_value(F.col("_first"))).cast("double")
    last = unpack_value(F.col("_last")).cast("double")
    return agg.select("inner_code", first.alias("first_nv"), last.alias("last_nv"),
                      guarded_return(last, first).alias("ret"))


def par_text_pairs(issue_listing: DataFrame) -> DataFrame:
    """``field, value``: code as plain text, par value with its four decimals or ''."""
    return issue_listing.select(plain_integer_text("inner_code").alias("field"),
                                decimal_text("par_value").alias("value"))


def archive_keyed(fund_archives: DataFrame) -> DataFrame:
    """``code, inception, fund_type``: archives re-keyed and projected, row for row."""
    return fund_archives.select(F.col("inner_code").alias("code"),
                                calendar_date("establishment_date").alias("inception"), "fund_type")


def dated_nav_rows(net_value: DataFrame) -> DataFrame:
    """NAV rows that carry a valuation date, all columns."""
    return net_value.where(F.col("end_date").isNotNull())


def attach_rows_except(fund_attach: DataFrame, excluded: str = "55") -> DataFrame:
    """Category rows whose code is non-NULL and differs exactly from ``excluded``."""
    return fund_attach.where(F.col("type_code").isNotNull() & (F.col("type_code") != excluded))


def par_or_default(fund_archives: DataFrame, issue_listing: DataFrame, default: float = 1.0) -> DataFrame:
    """``inner_code, par, has_par``: each archive code's par value, or ``default``."""
    codes = fund_archives.select("inner_code").distinct()
    par = par_values(issue_listing).where(F.col("par").isNotNull()).withColumnRenamed("code", "inner_code")
    out = codes.join(par, "inner_code", "left")
    return out.select("inner_code", F.coalesce(F.col("par"), F.lit(default)).alias("par"),
                      F.col("par").isNotNull().alias("has_par"))


def archive_listing_pairs(fund_archives: DataFrame, issue_listing: DataFrame) -> DataFrame:
    """``inner_code, fund_type, par_value`` for every archive-listing pair of one code."""
    return (fund_archives.select("inner_code", "fund_type")
            .join(issue_listing.select("inner_code", "par_value"), "inner_code"))


def listing_relationships(issue_listing: DataFrame, code_relationship: DataFrame) -> DataFrame:
    """``inner_code, par_value, related_inner_code, matched``: listing rows with their links."""
    out = left_join_marked(issue_listing.select("inner_code", "par_value"),
                           code_relationship.select("inner_code", "related_inner_code"), "inner_code")
    return out.select("inner_code", "par_value", "related_inner_code", "matched")


def nav_at_ex_dates(net_value: DataFrame, adjusting_factor: DataFrame) -> DataFrame:
    """``id, inner_code, ex_divi_date, nav_time, unit_nv``: NAV as of each factor row's timestamp."""
    probes = (adjusting_factor.where(F.col("ex_divi_date").isNotNull())
              .select("id", "inner_code", "ex_divi_date"))
    obs = net_value.select("inner_code", "end_date", "unit_nv")
    return asof_join(probes, obs, "inner_code", "ex_divi_date", "end_date", "unit_nv",
                     matched_time="nav_time", matched_value="unit_nv")


def nav_or_par_at(fund_archives: DataFrame, net_value: DataFrame, issue_listing: DataFrame,
                  as_of: str = "2020-06-30") -> DataFrame:
    """``inner_code, nav, from_par``: each listed archive code's NAV as of a date, else its par."""
    codes = fund_archives.select("inner_code").distinct().join(par_values(issue_listing).withColumnRenamed("code", "inner_code"), "inner_code")
    found = codes.join(nav_at_cutoff(net_value, as_of), "inner_code", "left")
    return found.select("inner_code", F.coalesce(F.col("unit_nv").cast("double"), F.col("par")).alias("nav"),
                        F.col("unit_nv").isNull().alias("from_par"))


def code_source_pairs(net_value: DataFrame) -> DataFrame:
    """Distinct ``inner_code, nv_source`` pairs; NULL is a value of its own."""
    return net_value.select("inner_code", "nv_source").distinct()


def nav_at_cutoff(net_value: DataFrame, cutoff: str = "2024-12-31") -> DataFrame:
    """``inner_code, nav_date, unit_nv``: each code's latest valued date not after ``cutoff``."""
    rows = net_value.select("inner_code", calendar_date("end_date").alias("nav_date"), "unit_nv")
    return argmax_by_key(rows, "inner_code", "nav_date", "unit_nv", cutoff)


def nav_row_counts_reused(net_value: DataFrame) -> DataFrame:
    """``inner_code, n_rows, last_date, n_valued``: two aggregates fed by one kept scan.

    The projected scan is persisted, both aggregates read it, and the joined
    result is checkpointed to the shared checkpoint folder before the kept
    copy is released, so the caller gets a result that no longer needs it.
    """
    kept = net_value.select("inner_code", "end_date", "unit_nv").persist()
    try:
        counts = kept.groupBy("inner_code").agg(F.count(F.lit(1)).alias("n_rows"),
                                                F.count("unit_nv").alias("n_valued"))
        last = kept.groupBy("inner_code").agg(F.max(calendar_date("end_date")).alias("last_date"))
        result = counts.join(last, "inner_code").select("inner_code", "n_rows", "last_date", "n_valued")
        return result.checkpoint(eager=True)
    finally:
        kept.unpersist()


# --------------------------------------------------------------------------- jobs over a table folder

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def global_mean_job(spark, root):
    return nav_global_mean(_t(spark, root, "net_value"))


def two_level_aggregate_job(spark, root):
    return nav_yearly_peak_sum(_t(spark, root, "net_value"))


def latest_per_key_job(spark, root):
    return latest_nav_row(_t(spark, root, "net_value"))


def months_before_job(spark, root):
    return nav_dates_months_before(_t(spark, root, "net_value"))


def add_days_job(spark, root):
    return ex_dates_add_days(_t(spark, root, "adjusting_factor"))


def date_convert_compare_job(spark, root):
    return nav_date_vs_insert(_t(spark, root, "net_value"))


def clamp_date_job(spark, root):
    return clamped_window_start(_t(spark, root, "net_value"), _t(spark, root, "fund_archives"))


def cast_to_double_job(spark, root):
    return par_as_double(_t(spark, root, "issue_listing"))


def guarded_return_job(spark, root):
    return first_last_return(_t(spark, root, "net_value"))


def format_pairs_job(spark, root):
    return par_text_pairs(_t(spark, root, "issue_listing"))


def project_keyed_job(spark, root):
    return archive_keyed(_t(spark, root, "fund_archives"))


def filter_not_null_job(spark, root):
    return dated_nav_rows(_t(spark, root, "net_value"))


def filter_exclude_codes_job(spark, root):
    return attach_rows_except(_t(spark, root, "fund_attach"))


def conditional_default_job(spark, root):
    return par_or_default(_t(spark, root, "fund_archives"), _t(spark, root, "issue_listing"))


def join_inner_job(spark, root):
    return archive_listing_pairs(_t(spark, root, "fund_archives"), _t(spark, root, "issue_listing"))


def join_left_job(spark, root):
    return listing_relationships(_t(spark, root, "issue_listing"), _t(spark, root, "code_relationship"))


def asof_join_job(spark, root):
    return nav_at_ex_dates(_t(spark, root, "net_value"), _t(spark, root, "adjusting_factor"))


def asof_join_fallback_job(spark, root):
    return nav_or_par_at(_t(spark, root, "fund_archives"), _t(spark, root, "net_value"),
                         _t(spark, root, "issue_listing"))


def distinct_pairs_job(spark, root):
    return code_source_pairs(_t(spark, root, "net_value"))


def argmax_by_key_job(spark, root):
    return nav_at_cutoff(_t(spark, root, "net_value"))


def cached_reuse_job(spark, root):
    checkpoint_root(spark)
    return nav_row_counts_reused(_t(spark, root, "net_value"))
