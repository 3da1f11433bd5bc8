"""Dividend-adjusted trailing returns of eligible funds.

The job follows one rule set (:class:`ReturnRules`):

1. *Eligible*: a published fund code ``f`` (in ``fund_basic``) whose code map row
   names a market code ``m``; ``m`` has an archive row of an allowed fund type and
   an attach row of an allowed category.
2. *Resolve*: when ``m``'s archive rows carry no inception date, the history sits
   under a related code: the smallest non-NULL ``related_inner_code`` of ``m``.
   Every later lookup uses the resolved code ``r``.
3. *Window*: ``end`` is ``r``'s latest NAV date; ``start`` is ``end`` minus
   ``months`` calendar months plus ``offset_days``, never before ``r``'s inception.
4. *Value*: ``value(t)`` is the latest NAV dated ``<= t`` (else ``r``'s par value)
   times the latest adjustment factor dated ``<= t`` (else 1.0).
5. *Return*: ``value(end) / value(start) - 1``; NULL on a zero or NULL start value.

Scale notes. ``net_value`` is by far the largest input. It is read in two
column-pruned passes, each a hash aggregate per code with map-side partial
aggregation: the first gives each code's last date and last valued observation,
the second the latest observation at or before each probe date. The probes are
one row per resolved code, so joining them to the NAV rows multiplies nothing;
Spark broadcasts them while they are small and shuffles otherwise. No step
groups NAV rows by (code, date), so the hot exchange-traded fund with its
intraday values costs no more than its row count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import calendar_date, guarded_return, latest_of, months_before, unpack_value
from fundlens.session import materialize
from fundlens.tables import FundTables, read_fund_tables


@dataclass(frozen=True)
class ReturnRules:
    """Parameters of the trailing-return job.

    ``excluded_fund_type`` '1109' is the money-market type whose unit NAV is fixed
    at 1; ``excluded_attach_type`` '55' is the category tag the job leaves out.
    """

    months: int = 1
    offset_days: int = 0
    excluded_fund_type: str = "1109"
    excluded_attach_type: str = "55"


DEFAULT_RULES = ReturnRules()


# --------------------------------------------------------------------------- lookups

def code_inception(fund_archives: DataFrame) -> DataFrame:
    """``code, inception``: one row per code with archive rows.

    ``inception`` is the latest non-NULL establishment date as a calendar date;
    NULL when every archive row of the code lacks one.
    """
    return (fund_archives.groupBy(F.col("inner_code").alias("code"))
            .agg(F.max(calendar_date("establishment_date")).alias("inception")))


def relationship_targets(code_relationship: DataFrame) -> DataFrame:
    """``code, related_min``: one row per code with relationship rows.

    ``related_min`` is the smallest non-NULL related code, NULL when all are NULL.
    """
    return (code_relationship.groupBy(F.col("inner_code").alias("code"))
            .agg(F.min("related_inner_code").alias("related_min")))


def par_values(issue_listing: DataFrame) -> DataFrame:
    """``code, par``: greatest non-NULL par value per listed code, as double."""
    return (issue_listing.groupBy(F.col("inner_code").alias("code"))
            .agg(F.max("par_value").cast("double").alias("par")))


def dated_nav(net_value: DataFrame) -> DataFrame:
    """``code, nav_date, unit_nv``: NAV rows with a date; ``unit_nv`` may be NULL."""
    return (net_value.where(F.col("end_date").isNotNull())
            .select(F.col("inner_code").alias("code"), calendar_date("end_date").alias("nav_date"),
                    "unit_nv"))


def factor_observations(adjusting_factor: DataFrame) -> DataFrame:
    """``code, ex_date, factor``: the greatest factor per code and ex-dividend date.

    The factor table is small next to the NAV table (a few events per fund and
    year), so reducing it per date first costs one modest shuffle and makes
    every later ``max_by`` deterministic.
    """
    return (adjusting_factor
            .where(F.col("ex_divi_date").isNotNull() & F.col("growth_rate_factor").isNotNull())
            .groupBy(F.col("inner_code").alias("code"), calendar_date("ex_divi_date").alias("ex_date"))
            .agg(F.max("growth_rate_factor").alias("factor")))


def nav_as_of(dated: DataFrame, probes: DataFrame, probe_cols: list[str]) -> DataFrame:
    """NAV of each code as of each probe date column, one probe row per code.

    Returns ``probes`` plus, for each probe column ``p``: ``nav_<p>`` (the
    greatest ``unit_nv`` on the latest valued date ``<= p``, as double, NULL when
    there is none) and ``dated_<p>`` (the latest NAV date ``<= p`` counting rows
    with a NULL value). No look-back limit. Codes without rows in ``dated`` are
    left out.
    """
    aggs = []
    for p in probe_cols:
        in_range = F.col("nav_date") <= F.col(p)
        aggs.append(F.max(F.when(in_range, latest_of(F.col("nav_date"), F.col("unit_nv")))).alias(f"_k_{p}"))
        aggs.append(F.max(F.when(in_range, F.col("nav_date"))).alias(f"dated_{p}"))
    # All columns of the probe are grouped by, so its own plan runs once.
    found = dated.join(probes, "code").groupBy(*probes.columns).agg(*aggs)
    return found.select("*", *(unpack_value(F.col(f"_k_{p}")).cast("double").alias(f"nav_{p}") for p in probe_cols)).drop(
        *(f"_k_{p}" for p in probe_cols))


def factor_as_of(factors: DataFrame, probes: DataFrame, probe_cols: list[str]) -> DataFrame:
    """Adjustment factor in force at each probe date: ``factor_<p>``, else 1.0.

    It is the single factor of the latest ex-date ``<= p``, not a product.
    """
    # A code has few factors, so the probe's columns ride along here too.
    found = probes.join(factors, "code", "left").groupBy(*probes.columns).agg(*[
        F.max_by("factor", F.when(F.col("ex_date") <= F.col(p), F.col("ex_date"))).alias(f"_f_{p}")
        for p in probe_cols])
    return found.select("*", *(F.coalesce(F.col(f"_f_{p}"), F.lit(1.0)).alias(f"factor_{p}") for p in probe_cols)).drop(
        *(f"_f_{p}" for p in probe_cols))


# --------------------------------------------------------------------------- eligibility

def fund_universe(t: FundTables, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """``market_code, fund_code``: distinct eligible pairs the return job may publish.

    Codes compare as exact strings and NULLs never match; a fund tagged with the
    excluded category and another one stays.
    """
    published = t.fund_basic.select(F.col("inner_code").alias("fund_code"))
    allowed_type = (t.fund_archives
                    .where(F.col("fund_type").isNotNull() & (F.col("fund_type") != rules.excluded_fund_type))
                    .select(F.col("inner_code").alias("market_code")))
    allowed_tag = (t.fund_attach
                   .where(F.col("type_code").isNotNull() & (F.col("type_code") != rules.excluded_attach_type))
                   .select(F.col("inner_code").alias("market_code")))
    pairs = (t.security_main.where(F.col("related_code").isNotNull())
             .select(F.col("related_code").alias("market_code"), F.col("inner_code").alias("fund_code"))
             .join(published, "fund_code", "left_semi")
             .join(allowed_type, "market_code", "left_semi")
             .join(allowed_tag, "market_code", "left_semi"))
    return pairs.distinct()


def resolve_codes(t: FundTables, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """``market_code, fund_code, resolved_code, swapped`` for each eligible pair.

    A market code whose archive rows all lack an inception date is swapped, one
    hop only, for its smallest non-NULL related code; it keeps its own code when
    it has no relationship row, and the pair is dropped when its relationship
    rows are all NULL.
    """
    inception = code_inception(t.fund_archives).withColumn("_archived", F.lit(True))
    related = relationship_targets(t.code_relationship).withColumn("_linked", F.lit(True))
    u = (fund_universe(t, rules)
         .join(inception.withColumnRenamed("code", "market_code"), "market_code", "left")
         .join(related.withColumnRenamed("code", "market_code"), "market_code", "left"))
    swap = F.col("_archived") & F.col("inception").isNull() & F.col("_linked").isNotNull()
    return u.where(~(swap & F.col("related_min").isNull()) | swap.isNull()).select(
        "market_code", "fund_code",
        F.when(swap, F.col("related_min")).otherwise(F.col("market_code")).alias("resolved_code"),
        F.coalesce(swap, F.lit(False)).alias("swapped"))


def _resolved_code_set(resolved: DataFrame) -> DataFrame:
    return resolved.select(F.col("resolved_code").alias("code")).distinct()


# --------------------------------------------------------------------------- window and values

def _code_windows(t: FundTables, codes: DataFrame, rules: ReturnRules) -> DataFrame:
    """Per resolved code: ``code, end_date, start_date, inception, last_key`` (first NAV pass)."""
    dated = dated_nav(t.net_value).join(codes, "code", "left_semi")
    summary = dated.groupBy("code").agg(
        F.max("nav_date").alias("end_date"),
        F.max(latest_of(F.col("nav_date"), F.col("unit_nv"))).alias("last_key"))
    inception = code_inception(t.fund_archives)
    base = F.date_add(months_before(F.col("end_date"), rules.months), rules.offset_days)
    return summary.join(inception, "code", "left").select(
        "code", "end_date", F.greatest(base, F.col("inception")).alias("start_date"), "inception", "last_key")


def fund_return_window(t: FundTables, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """``fund_code, resolved_code, start_date, end_date`` of each fund with NAV history."""
    resolved = resolve_codes(t, rules)
    windows = _code_windows(t, _resolved_code_set(resolved), rules).drop("inception", "last_key")
    return (resolved.join(windows.withColumnRenamed("code", "resolved_code"), "resolved_code")
            .select("fund_code", "resolved_code", "start_date", "end_date"))


def _code_values(t: FundTables, codes: DataFrame, rules: ReturnRules) -> DataFrame:
    """Per resolved code with a window and a listing row: both ends' values and sources."""
    windows = materialize(_code_windows(t, codes, rules).join(par_values(t.issue_listing), "code"))
    # A code with a window has dated rows, so none is lost here.
    probed = nav_as_of(dated_nav(t.net_value), windows, ["start_date"])
    probed = factor_as_of(factor_observations(t.adjusting_factor), probed, ["start_date", "end_date"])
    nav_end = unpack_value(F.col("last_key")).cast("double")
    probed = probed.select(
        "code", "start_date", "end_date", "par",
        F.col("nav_start_date").isNull().alias("start_from_par"),
        F.col("last_key").isNull().alias("end_from_par"),
        F.coalesce(F.col("nav_start_date"), F.col("par")).alias("start_nav"),
        F.coalesce(nav_end, F.col("par")).alias("end_nav"),
        F.col("factor_start_date").alias("start_factor"), F.col("factor_end_date").alias("end_factor"))
    return (probed.withColumn("start_value", F.col("start_nav") * F.col("start_factor"))
            .withColumn("end_value", F.col("end_nav") * F.col("end_factor")))


def _fund_values(t: FundTables, rules: ReturnRules) -> DataFrame:
    resolved = resolve_codes(t, rules)
    values = _code_values(t, _resolved_code_set(resolved), rules)
    return resolved.join(values.withColumnRenamed("code", "resolved_code"), "resolved_code")


def fund_adjusted_nav(t: FundTables, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """Dividend-adjusted value of each eligible fund at both ends of its window.

    ``fund_code, resolved_code, start_date, end_date, start_value, end_value``;
    funds whose resolved code has no listing row are absent.
    """
    return _fund_values(t, rules).select("fund_code", "resolved_code", "start_date", "end_date",
                                         "start_value", "end_value")


def fund_trailing_return(t: FundTables, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """Cumulative dividend-adjusted return of each eligible fund over its window.

    One row per fund; several funds on one code each get their own row.
    """
    return fund_adjusted_nav(t, rules).withColumn(
        "cumulative_return", guarded_return("end_value", "start_value"))


def fund_return_attribution(t: FundTables, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """``fund_code, nav_return, dividend_return, cumulative_return``: where each fund's return came from.

    ``nav_return`` is the change of the unit NAV (or par) over the window;
    ``dividend_return`` the change of the adjustment factor, i.e. what
    distributions added. ``(1 + nav_return) * (1 + dividend_return) - 1`` is the
    cumulative return up to rounding.
    """
    v = _fund_values(t, rules)
    return v.select("fund_code", guarded_return("end_nav", "start_nav").alias("nav_return"),
                    guarded_return("end_factor", "start_factor").alias("dividend_return"),
                    guarded_return("end_value", "start_value").alias("cumulative_return"))


def par_fallback_audit(t: FundTables, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """``fund_code, side, par``: window ends whose NAV came from the par value."""
    v = _fund_values(t, rules)
    start = v.where("start_from_par").select("fund_code", F.lit("start").alias("side"), "par")
    end = v.where("end_from_par").select("fund_code", F.lit("end").alias("side"), "par")
    return start.unionByName(end)


def dropped_fund_report(t: FundTables, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """``fund_code, reason``: published funds without a return row and the first rule that removed them.

    Reasons in order: no_security, no_archive, excluded_type, no_attach,
    unresolved, no_nav, no_par.
    """
    funds = t.fund_basic.select(F.col("inner_code").alias("fund_code")).distinct()
    sec = (t.security_main.select(F.col("inner_code").alias("fund_code"),
                                  F.col("related_code").alias("market_code"))
           .groupBy("fund_code").agg(F.min("market_code").alias("market_code")))
    archive = (t.fund_archives.groupBy(F.col("inner_code").alias("market_code")).agg(
        F.max(F.col("fund_type").isNotNull() & (F.col("fund_type") != rules.excluded_fund_type))
        .alias("type_ok"),
        F.max(calendar_date("establishment_date")).alias("inception")))
    tags = (t.fund_attach
            .where(F.col("type_code").isNotNull() & (F.col("type_code") != rules.excluded_attach_type))
            .select(F.col("inner_code").alias("market_code")).distinct()
            .withColumn("tag_ok", F.lit(True)))
    related = relationship_targets(t.code_relationship).withColumnRenamed("code", "market_code") \
        .withColumn("_linked", F.lit(True))
    nav_codes = (dated_nav(t.net_value).select(F.col("code").alias("resolved_code")).distinct()
                 .withColumn("has_nav", F.lit(True)))
    par_codes = (t.issue_listing.select(F.col("inner_code").alias("resolved_code")).distinct()
                 .withColumn("has_par", F.lit(True)))
    f = (funds.join(sec, "fund_code", "left").join(archive, "market_code", "left")
         .join(tags, "market_code", "left").join(related, "market_code", "left"))
    swap = F.col("inception").isNull() & F.col("_linked").isNotNull()
    f = f.withColumn("resolved_code", F.when(swap, F.col("related_min")).otherwise(F.col("market_code")))
    f = f.join(nav_codes, "resolved_code", "left").join(par_codes, "resolved_code", "left")
    reason = (F.when(F.col("market_code").isNull(), "no_security")
              .when(F.col("type_ok").isNull(), "no_archive")
              .when(~F.col("type_ok"), "excluded_type")
              .when(F.col("tag_ok").isNull(), "no_attach")
              .when(swap & F.col("related_min").isNull(), "unresolved")
              .when(F.col("has_nav").isNull(), "no_nav")
              .when(F.col("has_par").isNull(), "no_par"))
    return f.select("fund_code", reason.alias("reason")).where(F.col("reason").isNotNull())


# --------------------------------------------------------------------------- variants

def multi_horizon_returns(t: FundTables, horizons: tuple[int, ...] = (1, 3, 6, 12, 36),
                          rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """``fund_code, months, start_date, end_date, cumulative_return`` for several horizons.

    All horizons share the two NAV passes: each is one more probe column.
    """
    resolved = resolve_codes(t, rules)
    codes = _resolved_code_set(resolved)
    base = _code_windows(t, codes, rules).drop("start_date").join(par_values(t.issue_listing), "code")
    starts = [f"start_{h}" for h in horizons]
    for h, s in zip(horizons, starts):
        base = base.withColumn(s, F.greatest(F.date_add(months_before(F.col("end_date"), h), rules.offset_days),
                                             F.col("inception")))
    probed = nav_as_of(dated_nav(t.net_value), base, starts)
    probed = factor_as_of(factor_observations(t.adjusting_factor), probed, [*starts, "end_date"])
    end_value = F.coalesce(unpack_value(F.col("last_key")).cast("double"), F.col("par")) * F.col("factor_end_date")
    rows = F.array(*[
        F.struct(F.lit(h).alias("months"), F.col(s).alias("start_date"),
                 (F.coalesce(F.col(f"nav_{s}"), F.col("par")) * F.col(f"factor_{s}")).alias("start_value"))
        for h, s in zip(horizons, starts)])
    long = probed.select("code", "end_date", end_value.alias("end_value"), F.explode(rows).alias("h"))
    long = long.select("code", "end_date", "end_value", "h.*")
    return (resolved.join(long.withColumnRenamed("code", "resolved_code"), "resolved_code")
            .select("fund_code", "months", "start_date", "end_date",
                    guarded_return("end_value", "start_value").alias("cumulative_return")))


def fund_return_as_of(t: FundTables, as_of: str, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """Trailing return of every eligible fund over a common window ending at ``as_of``.

    ``fund_code, start_date, end_date, start_value, end_value, cumulative_return``.
    NAV rows after ``as_of`` are ignored; a fund needs a dated NAV row on or
    before it and a listing row.
    """
    resolved = materialize(resolve_codes(t, rules))
    end = F.lit(as_of).cast("date")
    probes = (_resolved_code_set(resolved).join(par_values(t.issue_listing), "code")
              .join(code_inception(t.fund_archives), "code", "left")
              .select("code", "par", end.alias("end_date"),
                      F.greatest(F.date_add(months_before(end, rules.months), rules.offset_days),
                                 F.col("inception")).alias("start_date")))
    # A fund may start after ``as_of``; its start value too must not see later NAVs.
    known = dated_nav(t.net_value).where(F.col("nav_date") <= end)
    probed = nav_as_of(known, probes, ["start_date", "end_date"])
    probed = factor_as_of(factor_observations(t.adjusting_factor), probed, ["start_date", "end_date"])
    values = probed.where(F.col("dated_end_date").isNotNull()).select(
        "code", "start_date", "end_date",
        (F.coalesce(F.col("nav_start_date"), F.col("par")) * F.col("factor_start_date")).alias("start_value"),
        (F.coalesce(F.col("nav_end_date"), F.col("par")) * F.col("factor_end_date")).alias("end_value"))
    return (resolved.join(values.withColumnRenamed("code", "resolved_code"), "resolved_code")
            .select("fund_code", "start_date", "end_date", "start_value", "end_value",
                    guarded_return("end_value", "start_value").alias("cumulative_return")))


# --------------------------------------------------------------------------- jobs over a table folder

def fund_universe_job(spark, root: str) -> DataFrame:
    return fund_universe(read_fund_tables(spark, root))


def resolve_code_job(spark, root: str) -> DataFrame:
    return resolve_codes(read_fund_tables(spark, root))


def fund_return_window_job(spark, root: str) -> DataFrame:
    return fund_return_window(read_fund_tables(spark, root))


def fund_adjusted_nav_job(spark, root: str) -> DataFrame:
    return fund_adjusted_nav(read_fund_tables(spark, root))


def fund_trailing_return_job(spark, root: str) -> DataFrame:
    return fund_trailing_return(read_fund_tables(spark, root))


def fund_return_attribution_job(spark, root: str) -> DataFrame:
    return fund_return_attribution(read_fund_tables(spark, root))


def par_fallback_audit_job(spark, root: str) -> DataFrame:
    return par_fallback_audit(read_fund_tables(spark, root))


def dropped_fund_report_job(spark, root: str) -> DataFrame:
    return dropped_fund_report(read_fund_tables(spark, root))


def multi_horizon_returns_job(spark, root: str) -> DataFrame:
    return multi_horizon_returns(read_fund_tables(spark, root))


def fund_return_as_of_job(spark, root: str, as_of: str = "2025-12-31") -> DataFrame:
    return fund_return_as_of(read_fund_tables(spark, root), as_of)
