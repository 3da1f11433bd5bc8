"""NAV feed quality: validation, de-duplication, corrections, lateness and coverage.

The vendor re-delivers rows (same ``id``, identical content), re-issues
corrected values under new ids, delivers late, and moves some dates onto
weekends. These jobs measure and clean that before the return jobs run.

Where a job needs only the few affected rows (late rows, corrected keys), it
finds them with a narrow aggregate first and works on that subset, so the full
NAV table is shuffled at most once and only in its narrow projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import calendar_date, normalize_text
from fundlens.sources.files import write_table
from fundlens.session import materialize, new_run_folder
from fundlens.tables import SOURCE_SCHEMAS, read_table

NAV_COLUMNS = [c.split()[0] for c in SOURCE_SCHEMAS["net_value"].split(", ")]

# Validation reasons in the order they are tested.
QUARANTINE_REASONS = ("null_date", "null_value", "non_positive", "weekend", "unknown_code", "repeat")


def validate_nav(net_value: DataFrame, fund_archives: DataFrame, code_relationship: DataFrame) -> DataFrame:
    """Every NAV row with ``reason``: the first rule it breaks, NULL when clean.

    Of ``k`` identical rows one is judged by the content rules and the other
    ``k - 1`` get 'repeat'. A code is known when it is an archive code or the
    target of a relationship. Output: the NAV columns plus ``reason``.
    """
    known = (fund_archives.select(F.col("inner_code").alias("_code"))
             .unionByName(code_relationship.select(F.col("related_inner_code").alias("_code")))
             .where(F.col("_code").isNotNull()).distinct().withColumn("_known", F.lit(True)))
    copies = Window.partitionBy(*NAV_COLUMNS).orderBy(F.lit(1))
    rows = net_value.withColumn("_copy", F.row_number().over(copies))
    rows = rows.join(known, rows["inner_code"] == known["_code"], "left")
    day = F.dayofweek(calendar_date("end_date"))
    reason = (F.when(F.col("_copy") > 1, "repeat")
              .when(F.col("end_date").isNull(), "null_date")
              .when(F.col("unit_nv").isNull(), "null_value")
              .when(F.col("unit_nv") <= 0, "non_positive")
              .when(day.isin(1, 7), "weekend")
              .when(F.col("_known").isNull(), "unknown_code"))
    return rows.select(*NAV_COLUMNS, reason.alias("reason"))


def quarantine_nav(judged: DataFrame, curated_path: str, quarantine_path: str) -> DataFrame:
    """Write clean rows to ``curated_path`` and failing rows to ``quarantine_path``.

    The judged rows are checkpointed first so both writes see one evaluation.
    Returns ``reason, n_rows`` per reason found (NULL for clean rows).
    """
    judged = judged.checkpoint(eager=True)
    write_table(judged.where(F.col("reason").isNull()).drop("reason"), curated_path)
    write_table(judged.where(F.col("reason").isNotNull()), quarantine_path)
    return judged.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def dedup_exact(net_value: DataFrame) -> DataFrame:
    """Each distinct NAV row once; NULLs compare equal; corrections (new ids) stay."""
    return net_value.distinct()


def correction_history(net_value: DataFrame) -> DataFrame:
    """``inner_code, end_date, n_versions, first_nv, last_nv`` per multi-version valuation.

    A narrow hash aggregate over (code, timestamp, id) finds the keys carried
    by two or more ids; only those keys' rows are ranked.
    """
    dated = net_value.where(F.col("end_date").isNotNull())
    keys = (dated.groupBy("inner_code", "end_date")
            .agg(F.min("id").alias("_lo"), F.max("id").alias("_hi"))
            .where(F.col("_lo") != F.col("_hi")).select("inner_code", "end_date"))
    versions = (dated.join(keys, ["inner_code", "end_date"], "left_semi")
                .select("inner_code", "end_date", "id", "unit_nv", "insert_time", "update_time")
                .dropDuplicates(["id"]))
    return versions.groupBy("inner_code", "end_date").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct("insert_time", "id", "unit_nv"))["unit_nv"].alias("first_nv"),
        F.max(F.struct("update_time", "id", "unit_nv"))["unit_nv"].alias("last_nv"))


def late_arrival_report(net_value: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """``inner_code, month, n_late, max_delay_days``: late NAV rows per code and month.

    Late rows are filtered before de-duplication, so only they are shuffled.
    """
    delay = F.datediff(calendar_date("insert_time"), calendar_date("end_date"))
    late = (net_value.where(F.col("end_date").isNotNull() & (delay > max_delay_days))
            .select("id", "inner_code", F.trunc(calendar_date("end_date"), "month").alias("month"),
                    delay.alias("_delay"))
            .dropDuplicates(["id"]))
    return late.groupBy("inner_code", "month").agg(F.count(F.lit(1)).alias("n_late"),
                                                   F.max("_delay").alias("max_delay_days"))


def stale_nav_funds(fund_archives: DataFrame, net_value: DataFrame, max_age_days: int = 10) -> DataFrame:
    """``inner_code, last_date, days_stale`` for archive codes whose NAV is older than allowed.

    One NAV pass gives each code's latest dated and latest valued date; that
    per-code table is small and materialised, and ``as_of`` (the newest NAV date
    of the table) is a scalar subquery over it.
    """
    per_code = materialize(
        net_value.where(F.col("end_date").isNotNull()).groupBy("inner_code").agg(
            F.max(calendar_date("end_date")).alias("_dated"),
            F.max(F.when(F.col("unit_nv").isNotNull(), calendar_date("end_date"))).alias("last_date")))
    as_of = per_code.select(F.max("_dated")).scalar()
    codes = (fund_archives.select("inner_code").distinct()
             .join(per_code.select("inner_code", "last_date"), "inner_code", "left")
             .withColumn("_as_of", as_of))
    stale = F.col("last_date").isNull() | (F.datediff("_as_of", "last_date") > max_age_days)
    return codes.where(stale).select("inner_code", "last_date",
                                     F.datediff("_as_of", "last_date").alias("days_stale"))


def factor_consistency_check(adjusting_factor: DataFrame) -> DataFrame:
    """``inner_code, ex_date, factor, reason``: conflicting, sub-unit or decreasing factors."""
    per_date = (adjusting_factor
                .where(F.col("ex_divi_date").isNotNull() & F.col("growth_rate_factor").isNotNull())
                .groupBy("inner_code", calendar_date("ex_divi_date").alias("ex_date"))
                .agg(F.countDistinct("growth_rate_factor").alias("_n"), F.max("growth_rate_factor").alias("factor")))
    prev = F.lag("factor").over(Window.partitionBy("inner_code").orderBy("ex_date"))
    per_date = per_date.withColumn("_prev", prev)
    reason = (F.when(F.col("_n") > 1, "conflict").when(F.col("factor") < 1, "below_one")
              .when(F.col("factor") < F.col("_prev"), "decrease"))
    return per_date.select("inner_code", "ex_date", "factor", reason.alias("reason")).where(F.col("reason").isNotNull())


def nav_coverage(net_value: DataFrame) -> DataFrame:
    """``inner_code, first_date, last_date, n_dates, n_ids, n_null_value`` per code.

    Repeated deliveries of an ``id`` are identical, so rows shrink to one per id, then to one per date, then to one per
    code; no distinct count multiplies them.
    """
    ids = net_value.groupBy("inner_code", "id").agg(
        F.min(calendar_date("end_date")).alias("day"), F.bool_or(F.col("unit_nv").isNull()).alias("no_value"))
    days = ids.groupBy("inner_code", "day").agg(F.count("*").alias("n_ids"), F.count_if("no_value").alias("n_null"))
    return days.groupBy("inner_code").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count("day").alias("n_dates"),
        F.sum("n_ids").alias("n_ids"), F.sum("n_null").alias("n_null_value"))


def iopv_rows(net_value: DataFrame) -> DataFrame:
    """Intraday indicative values: source exactly 'iopv', dated and valued."""
    return net_value.where((F.col("nv_source") == "iopv") & F.col("end_date").isNotNull()
                           & F.col("unit_nv").isNotNull())


def iopv_daily_close(net_value: DataFrame) -> DataFrame:
    """``inner_code, nav_date, close, high, low, n``: daily bar of intraday indicative values.

    Grouping by (code, date) spreads the hot exchange-traded fund over its days.
    """
    rows = iopv_rows(net_value)
    return rows.groupBy("inner_code", calendar_date("end_date").alias("nav_date")).agg(
        F.max(F.struct("end_date", "update_time", "id", "unit_nv"))["unit_nv"].alias("close"),
        F.max("unit_nv").alias("high"), F.min("unit_nv").alias("low"), F.countDistinct("id").alias("n"))


def fund_master_clean(fund_basic: DataFrame, security_main: DataFrame) -> DataFrame:
    """``inner_code, market_code, fund_code, fund_name, company, name_length``: one clean row per fund."""
    funds = fund_basic.dropDuplicates(["inner_code"])
    sec = security_main.select("inner_code", F.col("related_code").alias("market_code"))
    out = funds.join(sec, "inner_code", "left").select(
        "inner_code", "market_code", normalize_text("fund_code").alias("fund_code"),
        normalize_text("fund_name").alias("fund_name"), normalize_text("company_name", lower=True).alias("company"))
    return out.withColumn("name_length", F.length("fund_name"))


# --------------------------------------------------------------------------- jobs over a table folder

def net_value_validate_quarantine_job(spark, root):
    """Judge every NAV row, write the curated and quarantine tables and the row count per reason, return the judged rows."""
    judged = validate_nav(read_table(spark, root, "net_value"), read_table(spark, root, "fund_archives"),
                          read_table(spark, root, "code_relationship"))
    out = new_run_folder(spark, "nav-quarantine")
    write_table(quarantine_nav(judged, f"{out}/curated", f"{out}/quarantine"), f"{out}/row_counts")
    curated = spark.read.parquet(f"{out}/curated").select("id", "inner_code", F.lit(None).cast("string").alias("reason"))
    held = spark.read.parquet(f"{out}/quarantine").select("id", "inner_code", "reason")
    return curated.unionByName(held)


def net_value_dedup_exact_job(spark, root):
    return dedup_exact(read_table(spark, root, "net_value"))


def correction_history_job(spark, root):
    return correction_history(read_table(spark, root, "net_value"))


def late_arrival_report_job(spark, root):
    return late_arrival_report(read_table(spark, root, "net_value"))


def stale_nav_funds_job(spark, root):
    return stale_nav_funds(read_table(spark, root, "fund_archives"), read_table(spark, root, "net_value"))


def factor_consistency_check_job(spark, root):
    return factor_consistency_check(read_table(spark, root, "adjusting_factor"))


def nav_coverage_job(spark, root):
    return nav_coverage(read_table(spark, root, "net_value"))


def iopv_daily_close_job(spark, root):
    return iopv_daily_close(read_table(spark, root, "net_value"))


def fund_master_clean_job(spark, root):
    return fund_master_clean(read_table(spark, root, "fund_basic"), read_table(spark, root, "security_main"))
