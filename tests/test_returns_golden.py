"""Hand-computed trailing-return cases, each isolating one rule of the job.

Case ``n`` has market code ``n`` and fund code ``9000 + n``; unless stated it has
fund type '1101', inception 2010-01-01, one attach row '10', par 1, no factor
and no relationship. Code 80 is not a fund: it only holds history that
swapped codes use. Dates are in 2016.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fundlens.plans.returns import (dropped_fund_report, fund_adjusted_nav, fund_return_window,
                                    fund_trailing_return, multi_horizon_returns, resolve_codes)
from tests.frames import d, tables

DEFAULT = dict(fund_type="1101", inception=dt.datetime(2010, 1, 1), attach=["10"], par=1, factors={},
               related=None, navs={})

CASES = {
    1: dict(navs={"07-18": 1, "07-19": 9, "08-18": 1.25}, expected=0.25),
    2: dict(navs={"07-14": 9, "07-15": 2, "07-19": 9, "08-18": 1.5}, expected=-0.25),
    3: dict(navs={"07-18": 2, "08-18": 1}, factors={"01-04": 1.25, "08-01": 3.125}, expected=0.25),
    4: dict(navs={"07-18": 1, "08-18": 1}, factors={"08-01": 1.5}, expected=0.5),
    5: dict(inception=d("08-01"), navs={"08-01": 2, "08-18": 3}, expected=0.5),
    6: dict(inception=d("08-01"), par=2, navs={"08-05": 1.25, "08-18": 3}, expected=0.5),
    7: dict(inception=d("08-01"), par=0, navs={"08-05": 1.25, "08-18": 3}, expected=None),
    8: dict(inception=None, related=80, navs={"07-18": 9, "08-18": 9}, expected=1.0),
    9: dict(related=80, navs={"07-18": 1, "08-18": 1.125}, expected=0.125),
    10: dict(inception=None, navs={"07-18": 1, "08-18": 1.25}, expected=0.25),
    11: dict(navs={"08-18": 1.25}, expected=0.25),
    12: dict(navs={"02-29": 1, "03-01": 9, "03-31": 1.5}, expected=0.5),
    13: dict(fund_type="1109", navs={"07-18": 1, "08-18": 1.25}, expected="absent"),
    14: dict(attach=["55"], navs={"07-18": 1, "08-18": 1.25}, expected="absent"),
    15: dict(attach=["55", "10"], navs={"07-18": 1, "08-18": 1.25}, expected=0.25),
    16: dict(attach=[], navs={"07-18": 1, "08-18": 1.25}, expected="absent"),
    17: dict(par=None, navs={"07-18": 1, "08-18": 1.25}, expected="absent"),
    18: dict(navs={}, expected="absent"),
    19: dict(navs={"07-18": 1, "08-18": 1.25}, expected=0.25),
}


def _rows():
    rows = {k: [] for k in ("fund_basic", "security_main", "fund_archives", "fund_attach", "net_value",
                            "adjusting_factor", "code_relationship", "issue_listing")}
    rows["fund_archives"].append(dict(inner_code=80, fund_type="1101", establishment_date=dt.datetime(2010, 1, 1)))
    rows["issue_listing"].append(dict(inner_code=80, par_value=1))
    rows["net_value"] += [dict(inner_code=80, end_date=d("07-18"), unit_nv=1),
                          dict(inner_code=80, end_date=d("08-18"), unit_nv=2)]
    for n, spec in CASES.items():
        c = {**DEFAULT, **spec}
        funds = [9000 + n] + ([9119] if n == 19 else [])
        for f in funds:
            rows["fund_basic"].append(dict(inner_code=f))
            rows["security_main"].append(dict(inner_code=f, related_code=n))
        rows["fund_archives"].append(dict(inner_code=n, fund_type=c["fund_type"], establishment_date=c["inception"]))
        rows["fund_attach"] += [dict(inner_code=n, type_code=t) for t in c["attach"]]
        if c["par"] is not None:
            rows["issue_listing"].append(dict(inner_code=n, par_value=c["par"]))
        if c["related"] is not None:
            rows["code_relationship"].append(dict(inner_code=n, related_inner_code=c["related"]))
        rows["net_value"] += [dict(inner_code=n, end_date=d(k), unit_nv=v) for k, v in c["navs"].items()]
        rows["adjusting_factor"] += [dict(inner_code=n, ex_divi_date=d(k), growth_rate_factor=v)
                                     for k, v in c["factors"].items()]
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    return tables(spark, **_rows())


@pytest.fixture(scope="module")
def result(golden):
    return {r["fund_code"]: r for r in fund_trailing_return(golden).collect()}


@pytest.mark.parametrize("n", sorted(CASES))
def test_case(result, n):
    expected = CASES[n]["expected"]
    fund = 9000 + n
    if expected == "absent":
        assert fund not in result
        return
    got = result[fund]["cumulative_return"]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-15)


def test_second_fund_on_shared_code_gets_its_own_row(result):
    assert result[9119]["cumulative_return"] == pytest.approx(0.25)
    assert result[9119]["resolved_code"] == result[9019]["resolved_code"] == 19


def test_swapped_code_uses_related_history(golden):
    rows = {r["fund_code"]: r for r in resolve_codes(golden).collect()}
    assert rows[9008]["resolved_code"] == 80 and rows[9008]["swapped"]
    assert rows[9009]["resolved_code"] == 9 and not rows[9009]["swapped"]
    assert rows[9010]["resolved_code"] == 10 and not rows[9010]["swapped"]


def test_window_is_per_fund_and_clamped(golden):
    w = {r["fund_code"]: r for r in fund_return_window(golden).collect()}
    assert w[9012]["start_date"] == dt.date(2016, 2, 29) and w[9012]["end_date"] == dt.date(2016, 3, 31)
    assert w[9005]["start_date"] == dt.date(2016, 8, 1)
    assert w[9001]["start_date"] == dt.date(2016, 7, 18)


def test_adjusted_values(golden):
    v = {r["fund_code"]: r for r in fund_adjusted_nav(golden).collect()}
    assert v[9003]["start_value"] == pytest.approx(2 * 1.25) and v[9003]["end_value"] == pytest.approx(3.125)
    assert v[9006]["start_value"] == pytest.approx(2.0)
    assert 9017 not in v


def test_dropped_reasons(golden):
    got = {r["fund_code"]: r["reason"] for r in dropped_fund_report(golden).collect()}
    assert got == {9013: "excluded_type", 9014: "no_attach", 9016: "no_attach", 9017: "no_par", 9018: "no_nav"}


def test_one_month_horizon_equals_trailing_return(golden, result):
    rows = [r for r in multi_horizon_returns(golden).collect() if r["months"] == 1]
    assert {r["fund_code"] for r in rows} == set(result)
    for r in rows:
        expected = result[r["fund_code"]]["cumulative_return"]
        assert (r["cumulative_return"] is None and expected is None) or r["cumulative_return"] == pytest.approx(expected)


def test_odd_rows(spark):
    """Repeated dates, NULL values, NULL keys, times of day and pre-1970 history."""
    rows = dict(
        fund_basic=[dict(inner_code=9001), dict(inner_code=9001), dict(inner_code=9002), dict(inner_code=None)],
        security_main=[dict(inner_code=9001, related_code=1), dict(inner_code=9002, related_code=2)],
        fund_archives=[dict(inner_code=1, fund_type="1101", establishment_date=dt.datetime(1960, 1, 1)),
                       dict(inner_code=2, fund_type="1101", establishment_date=None),
                       dict(inner_code=2, fund_type=None, establishment_date=None)],
        fund_attach=[dict(inner_code=1, type_code="10"), dict(inner_code=1, type_code="10"),
                     dict(inner_code=2, type_code="20")],
        code_relationship=[dict(inner_code=2, related_inner_code=None), dict(inner_code=2, related_inner_code=7),
                           dict(inner_code=2, related_inner_code=5)],
        issue_listing=[dict(inner_code=1, par_value=1), dict(inner_code=1, par_value=None),
                       dict(inner_code=5, par_value=1)],
        net_value=[dict(inner_code=1, end_date=dt.datetime(1969, 12, 1), unit_nv=4),
                   dict(inner_code=1, end_date=dt.datetime(1970, 1, 5, 10, 30), unit_nv=3),
                   dict(inner_code=1, end_date=dt.datetime(1970, 1, 5, 15, 0), unit_nv=5),
                   dict(inner_code=1, end_date=dt.datetime(1970, 1, 5), unit_nv=None),
                   dict(inner_code=1, end_date=None, unit_nv=100),
                   dict(inner_code=5, end_date=d("03-31"), unit_nv=2),
                   dict(inner_code=5, end_date=d("02-28"), unit_nv=1),
                   dict(inner_code=5, end_date=d("02-28"), unit_nv=1)],
    )
    out = {r["fund_code"]: r for r in fund_trailing_return(tables(spark, **rows)).collect()}
    # Code 1: end 1970-01-05 (greatest of the day's values, 5); start 1969-12-05 -> the 1969-12-01 row (4).
    assert out[9001]["cumulative_return"] == pytest.approx(5 / 4 - 1)
    assert out[9001]["start_date"] == dt.date(1969, 12, 5)
    # Code 2 has no inception: swapped to the smallest non-NULL related code, 5.
    assert out[9002]["resolved_code"] == 5
    assert out[9002]["cumulative_return"] == pytest.approx(1.0)
    assert len(out) == 2


def test_partitioning_and_row_order_never_change_the_result(spark, golden, result):
    from pyspark.sql import functions as F

    from fundlens.tables import FUND_SOURCES

    shuffled = golden.replace(**{name: getattr(golden, name).orderBy(F.rand(seed=11)).repartition(5)
                                 for name in FUND_SOURCES})
    doubled = golden.replace(net_value=golden.net_value.unionByName(golden.net_value),
                             adjusting_factor=golden.adjusting_factor.unionByName(golden.adjusting_factor))
    for variant in (shuffled, doubled):
        got = {r["fund_code"]: r["cumulative_return"] for r in fund_trailing_return(variant).collect()}
        assert got == {k: v["cumulative_return"] for k, v in result.items()}


def test_fund_that_starts_after_the_date_sees_no_later_navs(spark):
    from fundlens.plans.returns import fund_return_as_of
    from fundlens.plans.series import rolling_month_end_returns

    # Inception on 10 August; the last NAV known on 31 July is 2, a later one before inception is 4.
    t = tables(spark, fund_basic=[dict(inner_code=9)], security_main=[dict(inner_code=9, related_code=1)],
               fund_archives=[dict(inner_code=1, fund_type="1101", establishment_date=d("08-10"))],
               fund_attach=[dict(inner_code=1, type_code="10")], issue_listing=[dict(inner_code=1, par_value=1)],
               net_value=[dict(inner_code=1, end_date=d(day), unit_nv=v) for day, v in (("07-20", 2), ("08-05", 4), ("08-31", 6))])
    row = fund_return_as_of(t, "2016-07-31").first()
    assert (row["start_value"], row["end_value"], row["cumulative_return"]) == (2.0, 2.0, 0.0)
    by_month = {str(r["as_of"]): r["cumulative_return"] for r in rolling_month_end_returns(t, last_month_end="2016-08-31").collect()}
    assert by_month == {"2016-07-31": 0.0, "2016-08-31": 0.5}
