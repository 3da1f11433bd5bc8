"""One-year growth charts of funds against the index of their type, one document a fund."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import months_before, plain_integer_text
from fundlens.plans.publish import hash_store_from_conf
from fundlens.plans.reports import fund_types
from fundlens.plans.returns import DEFAULT_RULES, ReturnRules, fund_return_window
from fundlens.plans.trading_days import fund_type_index, on_open_days, open_days, positive_values
from fundlens.session import checkpoint_root, materialize
from fundlens.sources.hashes import write_hash
from fundlens.tables import FundTables, read_fund_tables, read_table

START_LEVEL = 1000.0


def _daily_levels(index: DataFrame, last: DataFrame) -> DataFrame:
    """``fund_type, day, level``: the index level in force on every calendar day up to the date in ``last``.

    At most one row per type and day, however many funds there are.
    """
    following = F.lead("business_day").over(Window.partitionBy("fund_type").orderBy("business_day"))
    spans = index.withColumn("following", following).withColumn("last", last.scalar())
    until = F.coalesce(F.date_sub("following", 1), F.greatest("business_day", "last"))
    return spans.withColumn("until", until).select("fund_type", "level", F.explode(F.sequence("business_day", "until")).alias("day"))


def fund_charts(t: FundTables, trading_calendar: DataFrame, months: int = 12, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """``fund_code, business_day, fund_growth, index_growth`` over the ``months`` up to each fund's latest NAV date.

    Both count from the window's start, or from the fund's first positive NAV if that is later. ``index_growth`` is NULL
    for a type without an index.
    """
    listed = t.issue_listing.select(F.col("inner_code").alias("resolved_code"))
    funds = materialize(fund_return_window(t, rules).join(listed, "resolved_code", "left_semi").join(fund_types(t, rules), "fund_code", "left")
                        .select("fund_code", F.col("resolved_code").alias("inner_code"), "end_date", "fund_type"))
    values = positive_values(t.net_value, t.adjusting_factor).join(funds.select("inner_code", "end_date").distinct(), "inner_code")
    code = Window.partitionBy("inner_code")
    started = values.where("nav_date <= end_date").withColumn("start", F.greatest(months_before("end_date", months), F.min("nav_date").over(code)))
    # What was held at the start counts from there on.
    held = (started.groupBy("inner_code", "end_date", "start", F.greatest("nav_date", "start").alias("from"))
            .agg(F.max_by("value", "nav_date").alias("value")).withColumnRenamed("from", "nav_date")
            .withColumn("growth", F.col("value") / F.first("value").over(code.orderBy("nav_date")) - 1))
    daily = on_open_days(held, open_days(trading_calendar), "end_date").select("inner_code", "business_day", "start", "growth")

    levels = materialize(_daily_levels(fund_type_index(t, trading_calendar, start_level=START_LEVEL), funds.select(F.max("end_date"))))
    at = lambda day, name: F.broadcast(levels.select("fund_type", F.col("day").alias(day), F.col("level").alias(name)))
    indexed = F.broadcast(levels.select("fund_type", F.lit(START_LEVEL).alias("first")).distinct())
    rows = (daily.join(funds.select("fund_code", "inner_code", "fund_type"), "inner_code").join(indexed, "fund_type", "left")
            .join(at("business_day", "level"), ["fund_type", "business_day"], "left").join(at("start", "base"), ["fund_type", "start"], "left"))
    return rows.select("fund_code", "business_day", F.col("growth").alias("fund_growth"),
                       (F.coalesce("level", "first") / F.coalesce("base", "first") - 1).alias("index_growth"))


def publish_charts(charts: DataFrame, store, name: str) -> None:
    """Write each fund's chart, days ascending, as one JSON document to its field of the hash ``name``; others stay."""
    points = F.sort_array(F.collect_list(F.struct("business_day", "fund_growth", "index_growth")))
    write_hash(charts.groupBy("fund_code").agg(F.to_json(points).alias("value"))
               .select(plain_integer_text("fund_code").alias("field"), "value"), name, store)


def fund_chart_publish_job(spark, root, name: str = "fundCharts"):
    checkpoint_root(spark)
    charts = materialize(fund_charts(read_fund_tables(spark, root), read_table(spark, root, "trading_calendar")))
    publish_charts(charts, hash_store_from_conf(spark, name), name)
    return charts
