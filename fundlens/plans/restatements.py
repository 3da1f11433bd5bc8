"""Returns as first known against returns as known now.

A return at a month end depends on the latest NAV and factor at both ends of its
window, among the rows known by then. Both times only move forward from one
month end to the next, so a row counts from some first month end on and never
stops counting. That month end is worked out for each row. What is left is one
aggregate per code and month, with partial sums before the shuffle, and a running
maximum over the months, however many rows a code has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import calendar_date, guarded_return, latest_of, months_before, unpack_value
from fundlens.plans.returns import DEFAULT_RULES, ReturnRules, code_inception, dated_nav, par_values, resolve_codes
from fundlens.session import materialize
from fundlens.tables import FundTables, read_fund_tables

SIDES = ("end", "start")


def _first_month_end(day: Column) -> Column:
    """The first month end on or after a date."""
    return F.last_day(day)


def _first_start_after(day: Column, inception: Column, rules: ReturnRules) -> Column:
    """The first month end whose window starts on or after a date; any, if the code's inception does."""
    wanted = F.date_sub(day, rules.offset_days)
    near = F.last_day(F.add_months(F.trunc(wanted, "month"), rules.months))
    later = F.last_day(F.add_months(F.trunc(near, "month"), 1))  # the day may be missing from the shorter month
    return F.when(inception >= day, F.lit("0001-01-31").cast("date")).when(months_before(near, rules.months) >= wanted, near).otherwise(later)


def _counting_from(rows: DataFrame, since: dict[str, Column], known: Column, value: Column, first: str, last: str) -> DataFrame:
    """``code, as_of`` and, for each side, the greatest ``value`` that counts from that month end on, as first and as finally known."""
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    cases = [F.struct(F.lit(f"{view}_{side}").alias("case"), F.greatest(lo, month, *([known] if view == "first" else [])).alias("as_of"))
             for side, month in since.items() for view in ("first", "final")]
    spread = rows.select("code", value.alias("value"), F.explode(F.array(*cases)).alias("x")).where(F.col("x.as_of") <= hi)
    return spread.groupBy("code", F.col("x.as_of").alias("as_of")).agg(
        *(F.max(F.when(F.col("x.case") == case, F.col("value"))).alias(case) for case in (f"{v}_{s}" for s in since for v in ("first", "final"))),
        *(F.max(F.col("x.case") == f"{view}_end").alias(f"{view}_row") for view in ("first", "final")))


def return_restatements(t: FundTables, days: int = 7, first_month_end: str = "2012-01-31", last_month_end: str = "2026-06-30",
                        tolerance: float = 1e-6, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """``fund_code, as_of, first_return, final_return``: month-end returns that later deliveries changed.

    ``first_return`` uses the NAV rows inserted, and the factors updated, up to ``days`` days after the month end;
    ``final_return`` uses all. Rows are those where the two differ by more than ``tolerance`` or only one is NULL. Funds
    without a NAV row at publication are left out.
    """
    resolved = materialize(resolve_codes(t, rules))
    codes = (resolved.select(F.col("resolved_code").alias("code")).distinct().join(par_values(t.issue_listing), "code")
             .join(code_inception(t.fund_archives), "code", "left"))
    day, inception = F.col("nav_date"), F.col("inception")
    navs = (dated_nav(t.net_value.withColumn("unit_nv", F.struct("unit_nv", calendar_date("insert_time").alias("known"))))
            .select("code", "nav_date", "unit_nv.*").join(codes, "code"))
    # A NAV after the month end never counts, even where a window starts later than it ends.
    since = {"end": _first_month_end(day), "start": F.greatest(_first_month_end(day), _first_start_after(day, inception, rules))}
    published = lambda known: _first_month_end(F.date_sub(known, days))
    nav_months = _counting_from(navs, since, published(F.col("known")), latest_of(day, F.col("unit_nv")), first_month_end, last_month_end)

    factors = (t.adjusting_factor.where(F.col("ex_divi_date").isNotNull() & F.col("growth_rate_factor").isNotNull())
               .select(F.col("inner_code").alias("code"), calendar_date("ex_divi_date").alias("nav_date"),
                       F.col("growth_rate_factor").alias("factor"), calendar_date("update_time").alias("known")).join(codes, "code"))
    since = {"end": _first_month_end(day), "start": _first_start_after(day, inception, rules)}
    factor_months = _counting_from(factors, since, published(F.col("known")), F.struct("nav_date", "factor"), first_month_end, last_month_end)

    months = F.sequence(F.trunc(F.lit(first_month_end).cast("date"), "month"), F.lit(last_month_end).cast("date"), F.expr("interval 1 month"))
    cases = [f"{view}_{side}" for side in SIDES for view in ("first", "final")]
    grid = (codes.select("code", "par", F.explode(months).alias("as_of")).withColumn("as_of", F.last_day("as_of"))
            .join(nav_months, ["code", "as_of"], "left")
            .join(factor_months.select("code", "as_of", *(F.col(c).alias(f"factor_{c}") for c in cases)), ["code", "as_of"], "left"))
    so_far = Window.partitionBy("code").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = grid.select("code", "as_of", "par", *(F.max(c).over(so_far).alias(c) for c in grid.columns[3:]))
    value = lambda c: F.coalesce(unpack_value(F.col(c)).cast("double"), "par") * F.coalesce(F.col(f"factor_{c}.factor"), F.lit(1.0))
    returns = held.where("first_row").select("code", "as_of", *(
        guarded_return(value(f"{view}_end"), value(f"{view}_start")).alias(f"{view}_return") for view in ("first", "final")))
    differ = (F.col("first_return").isNull() != F.col("final_return").isNull()) | (F.abs(F.col("first_return") - F.col("final_return")) > tolerance)
    return (resolved.join(returns.where(differ).withColumnRenamed("code", "resolved_code"), "resolved_code")
            .select("fund_code", "as_of", "first_return", "final_return"))


def return_restatement_report_job(spark, root):
    return return_restatements(read_fund_tables(spark, root))
