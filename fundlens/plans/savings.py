"""What regular payments into a fund would have become."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import months_before
from fundlens.plans.returns import DEFAULT_RULES, ReturnRules, fund_return_window
from fundlens.plans.trading_days import positive_values
from fundlens.tables import FundTables, read_fund_tables

NEWTON_STEPS = 60


def money_weighted_growth(days: Column, amount: Column) -> Column:
    """The yearly growth at which payments of 1, made ``days`` (an array) before the end, are worth ``amount`` then.

    Newton's method on the logarithm of the growth. The sum is convex in it, and the start, at which all money is
    invested for the average time, is never below the solution, so every step comes closer from above.
    """
    years = F.transform(days, lambda d: d / 365.0)
    total = lambda term: F.aggregate(years, F.lit(0.0), lambda sum_, y: sum_ + term(y))
    start = F.log(amount / F.size(days)) * F.size(days) / total(lambda y: y)
    step = lambda x, _: x - (total(lambda y: F.exp(x * y)) - amount) / total(lambda y: y * F.exp(x * y))
    return F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step))


def savings_plan_returns(t: FundTables, payments: int = 36, payment: float = 1000.0, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """``fund_code, end_date, n_payments, paid, end_amount, annual_growth`` of a monthly savings plan in each fund.

    Payments are made 1 to ``payments`` months before the fund's latest NAV date, at the dividend-adjusted value held on
    that day; before the first positive NAV none is made. ``annual_growth`` is money-weighted: 1.05 means 5% a year.
    Funds are those with a trailing return and at least one payment.
    """
    listed = t.issue_listing.select(F.col("inner_code").alias("resolved_code"))
    funds = fund_return_window(t, rules).join(listed, "resolved_code", "left_semi").select(
        "fund_code", F.col("resolved_code").alias("inner_code"), "end_date")
    codes = funds.select("inner_code", "end_date").distinct()
    dates = codes.select("inner_code", "end_date", F.explode(F.sequence(F.lit(0), F.lit(payments))).alias("months"))
    dates = dates.withColumn("nav_date", months_before("end_date", F.col("months")))
    # Payment dates and changes of value of a code in one order; a change on the day itself comes first.
    changes = positive_values(t.net_value, t.adjusting_factor).join(codes.select("inner_code"), "inner_code", "left_semi")
    both = changes.select("inner_code", "nav_date", "value").unionByName(dates, allowMissingColumns=True)
    order = Window.partitionBy("inner_code").orderBy("nav_date", F.col("months").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = both.withColumn("value", F.last("value", ignorenulls=True).over(order)).where("months IS NOT NULL AND value IS NOT NULL")
    paid = F.col("months") > 0
    plans = held.groupBy("inner_code").agg(
        F.count(F.when(paid, 1)).cast("int").alias("n_payments"), F.max(F.when(~paid, F.col("value"))).alias("end_value"),
        F.sum(F.when(paid, 1 / F.col("value"))).alias("units"),
        F.collect_list(F.when(paid, F.datediff("end_date", "nav_date"))).alias("days")).where("n_payments > 0")
    growth = money_weighted_growth(F.col("days"), F.col("units") * F.col("end_value"))
    return funds.join(plans, "inner_code").select(
        "fund_code", "end_date", "n_payments", (payment * F.col("n_payments")).alias("paid"),
        (payment * F.col("units") * F.col("end_value")).alias("end_amount"), growth.alias("annual_growth"))


def savings_plan_returns_job(spark, root):
    return savings_plan_returns(read_fund_tables(spark, root))
