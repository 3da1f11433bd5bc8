"""Physical plans: pruned and filtered scans, no Python in hot paths, no cartesian products."""

from __future__ import annotations

import re

import pytest

from fundlens.plans import basics, quality, returns, series
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [returns.fund_trailing_return_job, returns.multi_horizon_returns_job,
                                 returns.fund_return_as_of_job, series.daily_returns_job, series.max_drawdown_job,
                                 series.rolling_month_end_returns_job, basics.asof_join_job,
                                 quality.correction_history_job, quality.late_arrival_report_job,
                                 quality.stale_nav_funds_job],
                         ids=lambda f: f.__name__)
def test_no_python_or_cartesian_operators(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_flagship_scans_are_pruned_and_filtered(spark):
    plan = _plan(returns.fund_trailing_return_job(spark, data_dir("sf0.01")))
    nav_scans = [line for line in plan.splitlines() if "net_value.parquet" in line]
    assert nav_scans
    for scan in nav_scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        assert set(re.findall(r"(\w+):", schema)) <= {"inner_code", "end_date", "unit_nv"}
        assert "IsNotNull(end_date)" in scan


def test_flagship_reads_nav_once_per_pass_with_hash_aggregates(spark):
    """The small per-code tables are materialised, so the final plan holds only the second NAV pass."""
    plan = _plan(returns.fund_trailing_return_job(spark, data_dir("sf0.01")))
    assert "SortAggregate" not in plan
    assert plan.count("net_value.parquet") == 1
    assert "HashAggregate" in plan


def test_windows_are_partitioned(spark):
    for job in (series.adjusted_nav_series_job, series.rolling_volatility_job, basics.latest_per_key_job):
        plan = _plan(job(spark, data_dir("sf0.01")))
        for line in plan.splitlines():
            if re.search(r"\bWindow\b", line) and "WindowGroupLimit" not in line:
                assert "[inner_code" in line or "[_key" in line, line
