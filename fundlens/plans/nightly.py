"""The nightly job on deliveries as they come: validate, keep final versions, compute returns, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.asof import latest_per_key
from fundlens.plans.publish import hash_store_from_conf, return_pairs
from fundlens.plans.quality import validate_nav
from fundlens.plans.returns import DEFAULT_RULES, ReturnRules, fund_trailing_return
from fundlens.session import checkpoint_root, materialize, new_run_folder
from fundlens.sources.files import read_current, replace_table
from fundlens.sources.hashes import write_hash
from fundlens.tables import FundTables, read_fund_tables


def curate_nav(t: FundTables, folder: str) -> DataFrame:
    """Sort the NAV deliveries into tables below ``folder`` and return the curated one.

    ``nav`` holds the latest clean version of each code's valuation, ``quarantine`` every failing row with its reason,
    ``row_counts`` the rows per reason (NULL for clean ones). Each table is replaced as a whole once its new version is
    written, so a run that stopped is simply repeated.
    """
    spark = t.net_value.sparkSession
    replace_table(validate_nav(t.net_value, t.fund_archives, t.code_relationship), f"{folder}/judged")
    judged = read_current(spark, f"{folder}/judged")
    replace_table(judged.where("reason IS NOT NULL"), f"{folder}/quarantine")
    replace_table(judged.groupBy("reason").agg(F.count("*").alias("n_rows")), f"{folder}/row_counts")
    clean = judged.where("reason IS NULL").drop("reason")
    newest = [F.desc(c) for c in ("update_time", "insert_time", "id")]
    replace_table(latest_per_key(clean, ["inner_code", "end_date"], newest), f"{folder}/nav")
    return read_current(spark, f"{folder}/nav")


def nightly_clean_returns(t: FundTables, folder: str, store, name: str, rules: ReturnRules = DEFAULT_RULES) -> DataFrame:
    """Trailing returns on the curated NAVs, as ``fund_trailing_return`` gives them, published to the hash ``name``.

    A quarantined row moves neither a fund's window nor its values, and a correction replaces what it corrects.
    """
    returns = materialize(fund_trailing_return(t.replace(net_value=curate_nav(t, folder)), rules))
    write_hash(return_pairs(returns), name, store)
    return returns


def nightly_clean_returns_job(spark, root, name: str = "cleanReturns"):
    checkpoint_root(spark)
    return nightly_clean_returns(read_fund_tables(spark, root), new_run_folder(spark, "nightly"), hash_store_from_conf(spark, name), name)
