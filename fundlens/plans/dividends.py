"""Checks of the vendor's figures against the dividends themselves: adjustment factors and accumulated NAVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import calendar_date
from fundlens.plans.returns import factor_observations
from fundlens.tables import read_table


def dividend_cash(fund_dividend: DataFrame) -> DataFrame:
    """``inner_code, ex_date, cash``: what each code paid per unit, in the latest version of the dividend."""
    return (fund_dividend.where(F.col("ex_date").isNotNull() & F.col("cash_per_unit").isNotNull())
            .groupBy("inner_code", calendar_date("ex_date").alias("ex_date"))
            .agg(F.max_by("cash_per_unit", F.struct("update_time", "id")).alias("cash")))


def factor_from_dividends(fund_dividend: DataFrame, net_value: DataFrame, adjusting_factor: DataFrame) -> DataFrame:
    """``inner_code, ex_date, cash, ratio, factor, vendor_factor, vendor_to_rebuilt`` per dividend or vendor's factor.

    ``ratio`` is what a dividend adds: 1 + cash / NAV without it. A NAV dated before the ex-date still holds the cash,
    which is taken off. ``factor`` is the product of the ratios so far. It never reads the vendor's factor; missing sides
    are NULL.
    """
    cash = dividend_cash(fund_dividend)
    vendor = factor_observations(adjusting_factor).toDF("inner_code", "ex_date", "vendor_factor")
    events = cash.join(vendor, ["inner_code", "ex_date"], "full")
    navs = (net_value.where(F.col("end_date").isNotNull() & (F.col("unit_nv") > 0))
            .groupBy("inner_code", calendar_date("end_date").alias("ex_date")).agg(F.max("unit_nv").alias("nav"))
            .join(events.select("inner_code").distinct(), "inner_code", "left_semi"))
    # One row per code and date with an event or a NAV, so a code's window is bounded by the days of its history.
    both = events.withColumn("event", F.lit(True)).join(navs, ["inner_code", "ex_date"], "full")
    so_far = Window.partitionBy("inner_code").orderBy("ex_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last("nav", ignorenulls=True).over(so_far)
    rows = both.withColumn("base", latest - F.when(F.col("nav").isNull(), F.col("cash")).otherwise(0)).where("event")
    ratio = F.when(F.col("base") > 0, 1 + F.col("cash").cast("double") / F.col("base").cast("double"))
    rows = rows.withColumn("ratio", ratio).withColumn("factor", F.coalesce(F.product("ratio").over(so_far), F.lit(1.0)))
    return rows.select("inner_code", "ex_date", "cash", "ratio", "factor", "vendor_factor",
                       F.try_divide("vendor_factor", "factor").alias("vendor_to_rebuilt"))


def accumulated_nav_breaks(net_value: DataFrame, fund_dividend: DataFrame) -> DataFrame:
    """``inner_code, from_date, to_date, n_dates, gap``: where the accumulated NAV isn't the unit NAV plus all cash paid.

    A break is a longest run of a code's valuations with the same ``gap``. A positive one points to a dividend that is
    missing, a negative one to cash that the accumulated NAV lacks. Each date counts in its latest complete version.
    """
    complete = F.expr("end_date IS NOT NULL AND unit_nv IS NOT NULL AND accumulated_nv IS NOT NULL")
    beyond = F.col("accumulated_nv") - F.col("unit_nv")
    navs = (net_value.where(complete).groupBy("inner_code", calendar_date("end_date").alias("day"))
            .agg(F.max_by(beyond, F.struct("update_time", "insert_time", "id")).alias("beyond")))
    # One row per code and date with a valuation or a dividend.
    both = navs.join(dividend_cash(fund_dividend).withColumnRenamed("ex_date", "day"), ["inner_code", "day"], "full")
    order = Window.partitionBy("inner_code").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = (F.col("beyond") - F.coalesce(F.sum("cash").over(so_far), F.lit(0))).cast("decimal(18,4)")
    gaps = both.select("inner_code", "day", gap.alias("gap")).where("gap IS NOT NULL")
    changed = F.coalesce(F.col("gap") != F.lag("gap").over(order), F.lit(True)).cast("int")
    runs = gaps.withColumn("changed", changed).withColumn("run", F.sum("changed").over(so_far)).where("gap != 0")
    return runs.groupBy("inner_code", "run").agg(
        F.min("day").alias("from_date"), F.max("day").alias("to_date"), F.count("*").alias("n_dates"), F.first("gap").alias("gap")).drop("run")


def factor_from_dividends_job(spark, root):
    return factor_from_dividends(*(read_table(spark, root, x) for x in ("fund_dividend", "net_value", "adjusting_factor")))


def accumulated_nav_breaks_job(spark, root):
    return accumulated_nav_breaks(read_table(spark, root, "net_value"), read_table(spark, root, "fund_dividend"))
