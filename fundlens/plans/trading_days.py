"""NAVs and indices on the business days of an exchange calendar.

A value holds from its date until the next one. These intervals are expanded to
calendar days and kept where the exchange is open, so no look-back is needed.
The calendar has one row a day and doesn't grow with the funds; it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import calendar_date
from fundlens.plans.returns import factor_observations, fund_universe
from fundlens.tables import FundTables, read_fund_tables, read_table


def open_days(trading_calendar: DataFrame) -> DataFrame:
    """``business_day``: the dates on which the exchange trades."""
    return trading_calendar.where("is_open").select(calendar_date("calendar_date").alias("business_day")).distinct()


def on_open_days(values: DataFrame, days: DataFrame, last: str) -> DataFrame:
    """``values`` (one row per ``inner_code`` and ``nav_date``) on each business day from their date up to the next one.

    The last value of a code holds up to and including the date in column ``last``.
    """
    following = F.lead("nav_date").over(Window.partitionBy("inner_code").orderBy("nav_date"))
    until = F.least(F.date_sub(following, 1), last)
    held = values.withColumn("_until", until).where(F.col("_until") >= F.col("nav_date"))
    spread = held.withColumn("business_day", F.explode(F.sequence("nav_date", "_until"))).drop("_until")
    return spread.join(F.broadcast(days), "business_day", "left_semi")


def nav_calendar_alignment(net_value: DataFrame, trading_calendar: DataFrame) -> DataFrame:
    """``inner_code, business_day, nav, nav_date``: each code's latest NAV on every business day, and its date.

    Rows run from a code's first NAV through the latest one of any code; a closed fund keeps its last NAV. Days on which
    the exchange is closed have no row, but a NAV dated on one carries to the next business day.
    """
    navs = (net_value.where(F.col("end_date").isNotNull() & F.col("unit_nv").isNotNull())
            .groupBy("inner_code", calendar_date("end_date").alias("nav_date")).agg(F.max("unit_nv").alias("nav")))
    latest = net_value.where("unit_nv IS NOT NULL").agg(F.max(calendar_date("end_date"))).scalar()
    return on_open_days(navs.withColumn("_latest", latest), open_days(trading_calendar), "_latest").select(
        "inner_code", "business_day", "nav", "nav_date")


def positive_values(net_value: DataFrame, adjusting_factor: DataFrame) -> DataFrame:
    """``inner_code, nav_date, value, last_nav, priced``: the dividend-adjusted value from each date on that changes it.

    ``value`` is the latest positive NAV times the latest positive factor (1 before any); ``last_nav`` is the date of the
    code's last positive NAV; ``priced`` tells whether the date itself has one.
    """
    navs = (net_value.where(F.col("end_date").isNotNull() & (F.col("unit_nv") > 0))
            .groupBy("inner_code", calendar_date("end_date").alias("nav_date")).agg(F.max("unit_nv").cast("double").alias("nav")))
    factors = factor_observations(adjusting_factor.where("growth_rate_factor > 0")).toDF("inner_code", "nav_date", "factor")
    both = (navs.withColumn("factor", F.lit(None).cast("double"))
            .unionByName(factors.withColumn("nav", F.lit(None).cast("double")))
            .groupBy("inner_code", "nav_date").agg(F.max("nav").alias("nav"), F.max("factor").alias("factor")))
    so_far = Window.partitionBy("inner_code").orderBy("nav_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.last("nav", ignorenulls=True).over(so_far) * F.coalesce(F.last("factor", ignorenulls=True).over(so_far), F.lit(1.0))
    last = F.max(F.when(F.col("nav").isNotNull(), F.col("nav_date"))).over(Window.partitionBy("inner_code"))
    return both.select("inner_code", "nav_date", value.alias("value"), last.alias("last_nav"),
                       F.col("nav").isNotNull().alias("priced")).where("value IS NOT NULL")


def fund_type_index(t: FundTables, trading_calendar: DataFrame, excluded_fund_type: str = "1109", start_level: float = 1000.0) -> DataFrame:
    """``fund_type, business_day, n_codes, level``: an index of each type's equal-weighted daily returns.

    A market code counts on a business day when it has a positive NAV dated up to the business day before and one dated
    on that day or later. Days without a counted code keep the level. The rows of a type run from its first through its
    last day with one.
    """
    types = (t.fund_archives.where(F.col("fund_type") != excluded_fund_type)
             .groupBy("inner_code").agg(F.min("fund_type").alias("fund_type")))
    members = fund_universe(t).select(F.col("market_code").alias("inner_code")).distinct().join(types, "inner_code")
    values = positive_values(t.net_value, t.adjusting_factor).join(members, "inner_code")
    days = open_days(trading_calendar)
    daily = on_open_days(values, days, "last_nav")
    # A code has a row on every business day of its span, so the row before is that of the business day before.
    before = F.lag("value").over(Window.partitionBy("inner_code").orderBy("business_day"))
    returns = daily.withColumn("ret", F.col("value") / before - 1).where("ret IS NOT NULL")
    means = returns.groupBy("fund_type", "business_day").agg(F.count("*").alias("n_codes"), F.avg("ret").alias("ret"))
    # At most one row per type and business day from here on.
    spans = means.groupBy("fund_type").agg(F.min("business_day").alias("first"), F.max("business_day").alias("last"))
    grid = (spans.select("fund_type", F.explode(F.sequence("first", "last")).alias("business_day"))
            .join(F.broadcast(days), "business_day", "left_semi"))
    growth = 1 + F.coalesce("ret", F.lit(0.0))
    so_far = Window.partitionBy("fund_type").orderBy("business_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(means, ["fund_type", "business_day"], "left").select(
        "fund_type", "business_day", F.coalesce("n_codes", F.lit(0)).alias("n_codes"),
        (start_level * F.product(growth).over(so_far)).alias("level"))


def nav_calendar_alignment_job(spark, root):
    return nav_calendar_alignment(read_table(spark, root, "net_value"), read_table(spark, root, "trading_calendar"))


def fund_type_index_job(spark, root):
    return fund_type_index(read_fund_tables(spark, root), read_table(spark, root, "trading_calendar"))
