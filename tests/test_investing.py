"""Savings plans, peers and companies against hand-computed cases and direct computation."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from fundlens.plans.returns import fund_trailing_return
from fundlens.plans.savings import savings_plan_returns, savings_plan_returns_job
from fundlens.tables import read_fund_tables
from tests.conftest import data_dir
from tests.frames import d, tables


def test_three_payments_into_one_fund(spark):
    nav = [("01-31", 0), ("02-10", 2), ("03-10", 1), ("04-30", -1), ("05-10", 4)]
    rows = {"fund_basic": [{"inner_code": 1}], "security_main": [{"inner_code": 1, "related_code": 9}],
            "fund_archives": [{"inner_code": 9, "fund_type": "1101", "establishment_date": d("01-01")}],
            "fund_attach": [{"inner_code": 9, "type_code": "10"}], "issue_listing": [{"inner_code": 9, "par_value": 1}],
            "net_value": [{"inner_code": 9, "end_date": d(day), "unit_nv": v} for day, v in nav],
            "adjusting_factor": [{"inner_code": 9, "ex_divi_date": d("04-01"), "growth_rate_factor": 1.5}]}
    row, = savings_plan_returns(tables(spark, **rows), payments=6, payment=100.0).collect()
    # Payments on 10 February, March and April at values 2, 1 and 1 * 1.5; before that there is no positive NAV.
    amount = 100 * (1 / 2 + 1 + 1 / 1.5) * 4 * 1.5
    assert row[:4] == (1, dt.date(2016, 5, 10), 3, 300.0) and math.isclose(row.end_amount, amount)
    worth = sum(100 * row.annual_growth ** (days / 365) for days in (30, 61, 90))
    assert math.isclose(worth, amount, rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_savings_plans_equal_direct_computation(spark, folder):
    t = read_fund_tables(spark, data_dir(folder))
    navs, factors = defaultdict(dict), defaultdict(dict)
    for r in t.net_value.where("unit_nv > 0 AND end_date IS NOT NULL").collect():
        navs[r.inner_code][r.end_date.date()] = max(float(r.unit_nv), navs[r.inner_code].get(r.end_date.date(), 0))
    for r in t.adjusting_factor.where("growth_rate_factor > 0 AND ex_divi_date IS NOT NULL").collect():
        factors[r.inner_code][r.ex_divi_date.date()] = max(r.growth_rate_factor, factors[r.inner_code].get(r.ex_divi_date.date(), 0))
    series = {kind: {c: sorted(x.items()) for c, x in found.items()} for kind, found in (("nav", navs), ("factor", factors))}

    def held(kind, code, day):
        found = series[kind].get(code, [])
        at = bisect_right(found, (day, math.inf))
        return found[at - 1][1] if at else None

    expected = {}
    for r in fund_trailing_return(t).collect():
        value = lambda day: held("nav", r.resolved_code, day) and held("nav", r.resolved_code, day) * (held("factor", r.resolved_code, day) or 1)
        dates = [(pd.Timestamp(r.end_date) - pd.DateOffset(months=k)).date() for k in range(1, 37)]
        dates = [x for x in dates if value(x)]
        if dates:
            expected[r.fund_code] = (r.end_date, len(dates), sum(1000 / value(x) for x in dates) * value(r.end_date), dates)
    got = {r.fund_code: r for r in savings_plan_returns_job(spark, data_dir(folder)).collect()}
    assert got.keys() == expected.keys() and got
    for code, (end, n, amount, dates) in expected.items():
        r = got[code]
        assert (r.end_date, r.n_payments, r.paid) == (end, n, 1000.0 * n) and math.isclose(r.end_amount, amount, rel_tol=1e-9)
        assert math.isclose(sum(1000 * r.annual_growth ** ((end - x).days / 365) for x in dates), amount, rel_tol=1e-9)
