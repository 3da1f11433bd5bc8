"""What holding funds would have brought: every past holding of some length, and buying past winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.plans.returns import fund_universe
from fundlens.plans.trading_days import positive_values
from fundlens.tables import FundTables, read_fund_tables, read_table


def holding_period_outcomes(net_value: DataFrame, adjusting_factor: DataFrame, periods: tuple[int, ...] = (12, 36, 60)) -> DataFrame:
    """``inner_code, months, n_holdings, loss_share, worst, middle, best`` over all past holdings of each length.

    A holding starts on each date with a positive NAV and ends ``months`` later, at the value held on that day. It
    counts if the code still had a NAV then or later.
    """
    values = positive_values(net_value, adjusting_factor)
    ends = (values.where("priced").select("inner_code", "last_nav", F.col("value").alias("bought"), F.col("nav_date").alias("start"),
                                          F.explode(F.array(*map(F.lit, periods))).alias("months"))
            .withColumn("nav_date", F.add_months("start", F.col("months"))).where(F.col("nav_date") <= F.col("last_nav")))
    # Changes of value and ends of holdings of a code in one order; a change on the day itself comes first.
    both = values.select("inner_code", "nav_date", "value").unionByName(ends.drop("last_nav", "start"), allowMissingColumns=True)
    order = Window.partitionBy("inner_code").orderBy("nav_date", F.col("months").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = both.withColumn("value", F.last("value", ignorenulls=True).over(order)).where("months IS NOT NULL")
    growth = F.col("value") / F.col("bought") - 1
    return held.groupBy("inner_code", "months").agg(
        F.count("*").alias("n_holdings"), F.avg((F.col("value") < F.col("bought")).cast("int")).alias("loss_share"),
        F.min(growth).alias("worst"), F.median(growth).alias("middle"), F.max(growth).alias("best"))


def month_end_values(values: DataFrame) -> DataFrame:
    """``inner_code, month, value, priced``: the value held at the end of each month, and whether the month has a NAV.

    ``values`` are those of ``positive_values``. Rows run without a gap from a code's first month through the one after
    its last NAV.
    """
    month = F.trunc("nav_date", "month")
    changed = values.groupBy("inner_code", month.alias("month")).agg(
        F.max_by("value", "nav_date").alias("value"), F.bool_or("priced").alias("priced"), F.max("last_nav").alias("last_nav"))
    following = F.lead("month").over(Window.partitionBy("inner_code").orderBy("month"))
    until = F.least(F.add_months(following, -1), F.add_months(F.trunc("last_nav", "month"), 1))
    held = changed.withColumn("until", until).where(F.col("until") >= F.col("month"))
    return held.withColumn("at", F.explode(F.expr("sequence(month, until, INTERVAL 1 MONTH)"))).select(
        "inner_code", F.col("at").alias("month"), "value", (F.col("priced") & (F.col("at") == F.col("month"))).alias("priced"))


def past_winner_backtest(t: FundTables, first_month: str = "2012-01-01", last_month: str = "2026-06-01", winners: int = 5,
                         start_level: float = 1000.0) -> DataFrame:
    """Each month's return of the funds with the best year before it, against that of all funds.

    Returns ``month, n_candidates, n_winners, n_new, winner_return, all_return, winner_level, all_level``. Funds are
    bought at the end of the month before, if they had a NAV in it and one a year earlier; one in ``winners`` of them wins.
    """
    codes = fund_universe(t).select(F.col("market_code").alias("inner_code")).distinct()
    values = positive_values(t.net_value, t.adjusting_factor).join(codes, "inner_code", "left_semi")
    code = Window.partitionBy("inner_code").orderBy("month")
    months = month_end_values(values).select(
        "inner_code", "month", "value", F.lag("value", 1).over(code).alias("bought"), F.lag("value", 13).over(code).alias("year_before"),
        F.lag("priced", 1).over(code).alias("priced"))
    held = (months.where(F.col("priced") & F.col("year_before").isNotNull() & F.col("month").between(first_month, last_month))
            .select("inner_code", "month", (F.col("value") / F.col("bought") - 1).alias("ret"), (F.col("bought") / F.col("year_before")).alias("past")))
    # One row per code in each month's windows.
    month = Window.partitionBy("month")
    ranked = held.withColumn("place", F.row_number().over(month.orderBy(F.desc("past"), "inner_code")))
    ranked = ranked.withColumn("won", F.col("place") <= F.ceil(F.count("*").over(month) / winners))
    won = F.when(F.col("won"), F.col("month"))
    ranked = ranked.withColumn("won_before", F.max(won).over(code.rowsBetween(Window.unboundedPreceding, -1)))
    # A winner is new unless it won in the row before, which is the month before unless that had no candidate.
    by_last_win = ranked.groupBy("month", "won_before").agg(
        F.count("*").alias("n"), F.count_if("won").alias("n_won"), F.sum(F.when(F.col("won"), F.col("ret"))).alias("won_ret"), F.sum("ret").alias("ret"))
    rows = by_last_win.groupBy("month").agg(
        F.sum("n").alias("n_candidates"), F.sum("n_won").alias("n_winners"), F.map_from_entries(F.collect_list(F.struct(
            F.coalesce("won_before", F.lit("0001-01-01").cast("date")), "n_won"))).alias("by_last_win"),
        F.sum("won_ret").alias("won_ret"), F.sum("ret").alias("ret"))
    order = Window.orderBy("month")  # one row a month from here on
    before = F.coalesce(F.lag("month").over(order), F.lit("9999-12-31").cast("date"))
    stayed = F.coalesce(F.try_element_at("by_last_win", "before"), F.lit(0))
    rows = rows.withColumn("before", before).select(
        "month", "n_candidates", "n_winners", (F.col("n_winners") - stayed).alias("n_new"),
        (F.col("won_ret") / F.col("n_winners")).alias("winner_return"), (F.col("ret") / F.col("n_candidates")).alias("all_return"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = lambda ret: start_level * F.product(1 + F.col(ret)).over(so_far)
    return rows.withColumn("winner_level", level("winner_return")).withColumn("all_level", level("all_return"))


def holding_period_outcomes_job(spark, root):
    return holding_period_outcomes(read_table(spark, root, "net_value"), read_table(spark, root, "adjusting_factor"))


def past_winner_backtest_job(spark, root):
    return past_winner_backtest(read_fund_tables(spark, root))
