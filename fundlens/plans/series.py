"""Per-code NAV time series: adjusted values, returns, risk and period returns.

All series jobs start from one observation per code and calendar date (the
greatest valued NAV of the date), which a hash aggregate with map-side partial
aggregation builds; intraday values of the exchange-traded fund collapse into
one row per day before the shuffle. Window functions then run per code over at
most one row per calendar day (about 260 a year), so a key's partition is
bounded by the length of its history, never by its raw row count.

Adjustment factors are joined by carrying the last factor forward in the same
per-code window: a factor applies from its ex-dividend date on, and it is the
cumulative factor in force, never a running product.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import calendar_date, guarded_return, latest_of, months_before, unpack_value
from fundlens.plans.returns import (DEFAULT_RULES, ReturnRules, code_inception, dated_nav, factor_observations,
                                    par_values, resolve_codes)
from fundlens.session import materialize
from fundlens.tables import read_fund_tables, read_table

_ALL_BEFORE = Window.unboundedPreceding


def daily_nav(net_value: DataFrame) -> DataFrame:
    """``inner_code, nav_date, unit_nv, nav``: greatest valued NAV per code and date."""
    return (net_value.where(F.col("end_date").isNotNull() & F.col("unit_nv").isNotNull())
            .groupBy("inner_code", calendar_date("end_date").alias("nav_date"))
            .agg(F.max("unit_nv").alias("unit_nv"))
            .withColumn("nav", F.col("unit_nv").cast("double")))


def adjusted_nav_series(net_value: DataFrame, adjusting_factor: DataFrame) -> DataFrame:
    """``inner_code, nav_date, nav, factor, adj_nav``: each valuation times the factor in force."""
    obs = daily_nav(net_value).select("inner_code", "nav_date", "nav", F.lit(None).cast("double").alias("_f"),
                                      F.lit(1).alias("_side"))
    events = (factor_observations(adjusting_factor)
              .select(F.col("code").alias("inner_code"), F.col("ex_date").alias("nav_date"),
                      F.lit(None).cast("double").alias("nav"), F.col("factor").alias("_f"), F.lit(0).alias("_side")))
    w = Window.partitionBy("inner_code").orderBy("nav_date", "_side").rowsBetween(_ALL_BEFORE, Window.currentRow)
    both = obs.unionByName(events).withColumn("_in_force", F.last("_f", ignorenulls=True).over(w))
    out = both.where(F.col("_side") == 1).withColumn("factor", F.coalesce(F.col("_in_force"), F.lit(1.0)))
    return out.select("inner_code", "nav_date", "nav", "factor", (F.col("nav") * F.col("factor")).alias("adj_nav"))


def daily_returns(net_value: DataFrame, adjusting_factor: DataFrame) -> DataFrame:
    """``inner_code, nav_date, prev_date, ret``: return between consecutive valuations."""
    s = adjusted_nav_series(net_value, adjusting_factor)
    w = Window.partitionBy("inner_code").orderBy("nav_date")
    s = s.select("inner_code", "nav_date", F.lag("nav_date").over(w).alias("prev_date"),
                 F.lag("adj_nav").over(w).alias("_prev"), "adj_nav")
    return s.where(F.col("prev_date").isNotNull()).select(
        "inner_code", "nav_date", "prev_date", guarded_return("adj_nav", "_prev").alias("ret"))


def rolling_volatility(net_value: DataFrame, adjusting_factor: DataFrame, window: int = 20,
                       periods_per_year: int = 250) -> DataFrame:
    """``inner_code, nav_date, vol``: annualised sample volatility of the last ``window`` returns."""
    r = daily_returns(net_value, adjusting_factor)
    order = Window.partitionBy("inner_code").orderBy("nav_date")
    frame = order.rowsBetween(-(window - 1), Window.currentRow)
    r = r.select("inner_code", "nav_date", F.row_number().over(order).alias("_n"),
                 F.count("ret").over(frame).alias("_k"), F.stddev_samp("ret").over(frame).alias("_sd"))
    vol = F.when(F.col("_k") == window, F.col("_sd") * F.lit(math.sqrt(periods_per_year)))
    return r.where(F.col("_n") >= window).select("inner_code", "nav_date", vol.alias("vol"))


def _drawdown_rows(net_value: DataFrame, adjusting_factor: DataFrame) -> DataFrame:
    """Adjusted series with running peak, drawdown, and each code's trough and its peak value.

    One per-code window pass: running peak and drawdown in date order, then
    whole-partition aggregates locate the trough (earliest date of the largest
    drawdown) and the peak value it fell from.
    """
    s = adjusted_nav_series(net_value, adjusting_factor).where(F.col("adj_nav") > 0)
    run = Window.partitionBy("inner_code").orderBy("nav_date").rowsBetween(_ALL_BEFORE, Window.currentRow)
    whole = Window.partitionBy("inner_code")
    s = s.withColumn("_peak", F.max("adj_nav").over(run))
    s = s.withColumn("_dd", F.lit(1.0) - F.col("adj_nav") / F.col("_peak"))
    s = s.withColumn("_max_dd", F.max("_dd").over(whole))
    at_trough = (F.col("_dd") == F.col("_max_dd")) & (F.col("_max_dd") > 0)
    s = s.withColumn("trough_date", F.min(F.when(at_trough, F.col("nav_date"))).over(whole))
    return s.withColumn("_peak_value", F.min_by("_peak", F.when(at_trough, F.col("nav_date"))).over(whole))


def _peak_date() -> Column:
    peak_hit = (F.col("adj_nav") == F.col("_peak_value")) & (F.col("nav_date") <= F.col("trough_date"))
    return F.min(F.when(peak_hit, F.col("nav_date")))


def max_drawdown(net_value: DataFrame, adjusting_factor: DataFrame) -> DataFrame:
    """``inner_code, max_drawdown, peak_date, trough_date`` over each code's whole history.

    The series is computed once; both dates are NULL when the series never falls.
    """
    s = _drawdown_rows(net_value, adjusting_factor)
    return s.groupBy("inner_code").agg(
        F.max("_max_dd").alias("max_drawdown"), _peak_date().alias("peak_date"),
        F.max("trough_date").alias("trough_date"))


def drawdown_recovery(net_value: DataFrame, adjusting_factor: DataFrame) -> DataFrame:
    """``inner_code, peak_date, trough_date, recovery_date, days_to_recover`` of each code's largest fall.

    ``recovery_date`` is the first date after the trough whose adjusted NAV is
    back at or above the peak it fell from; it and ``days_to_recover`` are NULL
    while the fund has not recovered. Codes that never fell are absent.
    """
    s = _drawdown_rows(net_value, adjusting_factor).where(F.col("trough_date").isNotNull())
    back = (F.col("nav_date") > F.col("trough_date")) & (F.col("adj_nav") >= F.col("_peak_value"))
    out = s.groupBy("inner_code").agg(
        _peak_date().alias("peak_date"), F.max("trough_date").alias("trough_date"),
        F.min(F.when(back, F.col("nav_date"))).alias("recovery_date"))
    return out.withColumn("days_to_recover", F.datediff("recovery_date", "trough_date"))


def period_end_returns(net_value: DataFrame, adjusting_factor: DataFrame, unit: str = "month") -> DataFrame:
    """``inner_code, period, ret``: returns between consecutive period ends (``month`` or ``year``).

    ``value(t)`` is the as-of NAV times the as-of factor. Periods run from the one
    after the code's first observation through the one holding its last.
    Each code contributes one row per period, built by a ``sequence`` over its
    own span; the carry-forward is a per-code window over those rows. The
    per-period summaries are materialised because the span and the grid both
    read them.
    """
    nav = daily_nav(net_value)
    period = F.trunc(F.col("nav_date"), unit)
    last_obs = materialize(nav.groupBy("inner_code", period.alias("period")).agg(
        F.max(latest_of(F.col("nav_date"), F.col("unit_nv"))).alias("_obs")))
    factors = factor_observations(adjusting_factor).select(F.col("code").alias("inner_code"),
                                                           F.col("ex_date").alias("nav_date"), "factor")
    last_factor = materialize(factors.groupBy("inner_code", period.alias("period")).agg(
        F.max_by("factor", "nav_date").alias("_factor")))
    span = last_obs.groupBy("inner_code").agg(F.min("period").alias("_first"), F.max("period").alias("_last"))
    f_first = last_factor.groupBy("inner_code").agg(F.min("period").alias("_f_first"))
    step = 1 if unit == "month" else 12
    grid = span.join(f_first, "inner_code", "left").withColumn("_start", F.least("_first", "_f_first"))
    count = (F.months_between("_last", "_start") / step).cast("int")
    grid = grid.select("inner_code", "_first", "_last", "_start",
                       F.explode(F.sequence(F.lit(0), count)).alias("_i"))
    grid = grid.select("inner_code", "_first", "_last",
                       F.add_months("_start", F.col("_i") * step).alias("period"))
    g = grid.join(last_obs, ["inner_code", "period"], "left").join(last_factor, ["inner_code", "period"], "left")
    run = Window.partitionBy("inner_code").orderBy("period").rowsBetween(_ALL_BEFORE, Window.currentRow)
    g = g.withColumn("_nav", F.last("_obs", ignorenulls=True).over(run)) \
         .withColumn("_fac", F.coalesce(F.last("_factor", ignorenulls=True).over(run), F.lit(1.0)))
    g = g.withColumn("_value", unpack_value(F.col("_nav")).cast("double") * F.col("_fac"))
    g = g.withColumn("_prev", F.lag("_value").over(Window.partitionBy("inner_code").orderBy("period")))
    out = g.where(F.col("period") > F.col("_first"))
    return out.select("inner_code", "period", guarded_return("_value", "_prev").alias("ret"))


def monthly_returns(net_value: DataFrame, adjusting_factor: DataFrame) -> DataFrame:
    """``inner_code, month, ret``: month-end to month-end adjusted returns."""
    return period_end_returns(net_value, adjusting_factor, "month").withColumnRenamed("period", "month")


def calendar_year_returns(net_value: DataFrame, adjusting_factor: DataFrame) -> DataFrame:
    """``inner_code, year, ret``: year-end to year-end adjusted returns."""
    out = period_end_returns(net_value, adjusting_factor, "year")
    return out.select("inner_code", F.year("period").alias("year"), "ret")


def ex_dividend_events(net_value: DataFrame, adjusting_factor: DataFrame) -> DataFrame:
    """``inner_code, ex_date, factor, prev_factor, ratio, nav_before, nav_on`` per dividend event.

    Events and daily observations share one per-code window ordered by day
    number: a range frame ending one day back gives the NAV strictly before
    the ex-date, one ending on the day gives the NAV on or before it.
    """
    nav = daily_nav(net_value)
    events = factor_observations(adjusting_factor).select(F.col("code").alias("inner_code"), "ex_date", "factor")
    both = (events.select("inner_code", F.col("ex_date").alias("_d"), "factor", F.lit(None).cast("double").alias("nav"))
            .unionByName(nav.select("inner_code", F.col("nav_date").alias("_d"),
                                    F.lit(None).cast("double").alias("factor"), "nav")))
    both = both.withColumn("_day", F.datediff("_d", F.lit("1970-01-01").cast("date")))
    by_day = Window.partitionBy("inner_code").orderBy("_day")
    both = (both.withColumn("nav_before", F.last("nav", ignorenulls=True).over(by_day.rangeBetween(_ALL_BEFORE, -1)))
            .withColumn("nav_on", F.last("nav", ignorenulls=True).over(by_day.rangeBetween(_ALL_BEFORE, 0))))
    ev = both.where(F.col("factor").isNotNull()).select("inner_code", F.col("_d").alias("ex_date"), "factor",
                                                        "nav_before", "nav_on")
    prev = F.coalesce(F.lag("factor").over(Window.partitionBy("inner_code").orderBy("ex_date")), F.lit(1.0))
    ev = ev.withColumn("prev_factor", prev)
    return ev.select("inner_code", "ex_date", "factor", "prev_factor",
                     F.try_divide(F.col("factor"), F.col("prev_factor")).alias("ratio"), "nav_before", "nav_on")


def nav_jump_outliers(net_value: DataFrame, threshold: float = 0.2) -> DataFrame:
    """``inner_code, nav_date, prev_date, prev_nv, nv, change`` for day-to-day moves beyond ``threshold``."""
    obs = (net_value.where(F.col("end_date").isNotNull() & (F.col("unit_nv") > 0))
           .groupBy("inner_code", calendar_date("end_date").alias("nav_date"))
           .agg(F.max("unit_nv").cast("double").alias("nv")))
    w = Window.partitionBy("inner_code").orderBy("nav_date")
    obs = obs.select("inner_code", "nav_date", F.lag("nav_date").over(w).alias("prev_date"),
                     F.lag("nv").over(w).alias("prev_nv"), "nv")
    obs = obs.where(F.col("prev_date").isNotNull()).withColumn("change", F.col("nv") / F.col("prev_nv") - 1)
    return obs.where(F.abs("change") > threshold)


def nav_gap_detection(net_value: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """``inner_code, gap_start, gap_end, gap_days``: consecutive NAV dates further apart than allowed."""
    dates = (net_value.where(F.col("end_date").isNotNull())
             .select("inner_code", calendar_date("end_date").alias("gap_end")).distinct())
    w = Window.partitionBy("inner_code").orderBy("gap_end")
    dates = dates.withColumn("gap_start", F.lag("gap_end").over(w))
    dates = dates.withColumn("gap_days", F.datediff("gap_end", "gap_start"))
    return dates.where(F.col("gap_days") > max_gap_days).select("inner_code", "gap_start", "gap_end", "gap_days")


def beta_to_benchmark(net_value: DataFrame, adjusting_factor: DataFrame, benchmark_code: int = 1001,
                      min_pairs: int = 60) -> DataFrame:
    """``inner_code, n, beta, alpha``: least-squares fit of each code's daily returns on the benchmark's.

    The benchmark's return series has at most one row per calendar day, a
    bound fixed by the calendar, so it is broadcast to every task.
    """
    r = daily_returns(net_value, adjusting_factor).where(F.col("ret").isNotNull())
    bench = r.where(F.col("inner_code") == benchmark_code).select("nav_date", F.col("ret").alias("x"))
    pairs = (r.where(F.col("inner_code") != benchmark_code).select("inner_code", "nav_date", F.col("ret").alias("y"))
             .join(F.broadcast(bench), "nav_date"))
    fit = pairs.groupBy("inner_code").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("_cov"), F.var_pop("x").alias("_var"),
        F.avg("x").alias("_mx"), F.avg("y").alias("_my"))
    beta = F.try_divide(F.col("_cov"), F.when(F.col("_var") != 0, F.col("_var")))
    fit = fit.where(F.col("n") >= min_pairs).withColumn("beta", beta)
    return fit.select("inner_code", "n", "beta", (F.col("_my") - F.col("beta") * F.col("_mx")).alias("alpha"))


def rolling_month_end_returns(t, first_month_end: str = "2012-01-31", last_month_end: str = "2026-06-30",
                              rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """``fund_code, as_of, start_date, cumulative_return``: the as-of trailing return at every month end.

    For each resolved code the month ends from its first dated NAV row on are
    generated with ``sequence``; each month end ``D`` probes the NAV and factor
    in force at ``D`` and at ``max(D - months, inception)``. The probes are
    merged into the code's daily series and answered by one carry-forward
    window per code, bounded by the code's number of days and month ends.
    """
    resolved = materialize(resolve_codes(t, rules))
    codes = resolved.select(F.col("resolved_code").alias("inner_code")).distinct()
    dated = dated_nav(t.net_value).withColumnRenamed("code", "inner_code").join(codes, "inner_code", "left_semi")
    first = dated.groupBy("inner_code").agg(F.min("nav_date").alias("_first"))
    par = par_values(t.issue_listing).withColumnRenamed("code", "inner_code")
    inception = code_inception(t.fund_archives).withColumnRenamed("code", "inner_code")
    lo, hi = F.lit(first_month_end).cast("date"), F.last_day(F.lit(last_month_end).cast("date"))
    first_month = F.trunc(F.greatest(F.last_day("_first"), lo), "month")
    months = F.transform(F.sequence(F.lit(0), F.months_between(F.trunc(hi, "month"), first_month).cast("int")),
                         lambda i: F.add_months(first_month, i))
    probes = (first.join(par, "inner_code").join(inception, "inner_code", "left")
              .where(F.last_day("_first") <= hi)
              .select("inner_code", "par", "inception", F.explode(months).alias("_m"))
              .select("inner_code", "par", F.last_day("_m").alias("as_of"), "inception"))
    probes = materialize(probes.withColumn("start_date", F.greatest(
        F.date_add(months_before("as_of", rules.months), rules.offset_days), F.col("inception"))))
    points = (probes.select("inner_code", F.col("as_of").alias("_d"))
              .unionByName(probes.select("inner_code", F.col("start_date").alias("_d"))).distinct())
    nav = daily_nav(t.net_value).join(codes, "inner_code", "left_semi")
    factors = (factor_observations(t.adjusting_factor).withColumnRenamed("code", "inner_code")
               .join(codes, "inner_code", "left_semi"))
    u = (nav.select("inner_code", F.col("nav_date").alias("_d"), "nav", F.lit(None).cast("double").alias("_f"),
                    F.lit(0).alias("_side"))
         .unionByName(factors.select("inner_code", F.col("ex_date").alias("_d"),
                                     F.lit(None).cast("double").alias("nav"), F.col("factor").alias("_f"),
                                     F.lit(0).alias("_side")))
         .unionByName(points.select("inner_code", "_d", F.lit(None).cast("double").alias("nav"),
                                    F.lit(None).cast("double").alias("_f"), F.lit(1).alias("_side"))))
    w = Window.partitionBy("inner_code").orderBy("_d", "_side").rowsBetween(_ALL_BEFORE, Window.currentRow)
    u = materialize(u.withColumn("_nav", F.last("nav", ignorenulls=True).over(w))
                    .withColumn("_fac", F.coalesce(F.last("_f", ignorenulls=True).over(w), F.lit(1.0)))
                    .where(F.col("_side") == 1).select("inner_code", "_d", "_nav", "_fac"))
    at_end = u.select("inner_code", F.col("_d").alias("as_of"), F.col("_nav").alias("_nav_e"),
                      F.col("_fac").alias("_fac_e"))
    at_start = u.select("inner_code", F.col("_d").alias("start_date"), F.col("_nav").alias("_nav_s"),
                        F.col("_fac").alias("_fac_s"))
    v = probes.join(at_end, ["inner_code", "as_of"]).join(at_start, ["inner_code", "start_date"])
    v = v.select("inner_code", "as_of", "start_date",
                 # A fund that starts after the month end is valued without the NAVs in between.
                 (F.coalesce(F.when(F.col("start_date") > F.col("as_of"), F.col("_nav_e")).otherwise(F.col("_nav_s")), "par")
                  * F.col("_fac_s")).alias("_sv"),
                 ((F.coalesce("_nav_e", "par")) * F.col("_fac_e")).alias("_ev"))
    return (resolved.join(v.withColumnRenamed("inner_code", "resolved_code"), "resolved_code")
            .select("fund_code", "as_of", "start_date", guarded_return("_ev", "_sv").alias("cumulative_return")))


# --------------------------------------------------------------------------- jobs over a table folder

def _nf(spark, root):
    return read_table(spark, root, "net_value"), read_table(spark, root, "adjusting_factor")


def adjusted_nav_series_job(spark, root):
    return adjusted_nav_series(*_nf(spark, root))


def daily_returns_job(spark, root):
    return daily_returns(*_nf(spark, root))


def rolling_volatility_job(spark, root):
    return rolling_volatility(*_nf(spark, root))


def max_drawdown_job(spark, root):
    return max_drawdown(*_nf(spark, root))


def drawdown_recovery_job(spark, root):
    return drawdown_recovery(*_nf(spark, root))


def monthly_returns_job(spark, root):
    return monthly_returns(*_nf(spark, root))


def calendar_year_returns_job(spark, root):
    return calendar_year_returns(*_nf(spark, root))


def ex_dividend_events_job(spark, root):
    return ex_dividend_events(*_nf(spark, root))


def nav_jump_outliers_job(spark, root):
    return nav_jump_outliers(read_table(spark, root, "net_value"))


def nav_gap_detection_job(spark, root):
    return nav_gap_detection(read_table(spark, root, "net_value"))


def fund_beta_to_hot_etf_job(spark, root):
    return beta_to_benchmark(*_nf(spark, root))


def rolling_month_end_returns_job(spark, root):
    return rolling_month_end_returns(read_fund_tables(spark, root))
