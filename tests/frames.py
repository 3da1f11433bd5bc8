"""Build small source tables in tests from dicts, with the full declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fundlens.tables import FUND_SOURCES, SOURCE_SCHEMAS, FundTables

_EPOCH = dt.datetime(2000, 1, 1)


def columns(table: str) -> list[str]:
    return [c.split()[0] for c in SOURCE_SCHEMAS[table].split(", ")]


def frame(spark, table: str, rows: list[dict]):
    cols = columns(table)
    filled = []
    for i, r in enumerate(rows):
        row = {c: None for c in cols}
        if "update_time" in row:
            row["update_time"] = _EPOCH
        if table in ("net_value", "adjusting_factor"):
            row["id"] = i + 1
        if table == "net_value":
            row["insert_time"] = _EPOCH
        if table == "fund_attach":
            row["start_date"] = _EPOCH
        if table == "issue_listing":
            row["issue_start_date"] = _EPOCH
        if table == "code_relationship":
            row["code_define"] = 1
        if table == "security_main":
            row.update(secu_code="000000", secu_market=1, secu_category=8, listed_state=1)
        row.update(r)
        for c in ("unit_nv", "accumulated_nv", "par_value", "issue_price"):
            if isinstance(row.get(c), (int, float)) and not isinstance(row.get(c), bool):
                row[c] = Decimal(str(row[c]))
        filled.append(tuple(row[c] for c in cols))
    return spark.createDataFrame(filled, SOURCE_SCHEMAS[table])


def tables(spark, **rows: list[dict]) -> FundTables:
    return FundTables(**{name: frame(spark, name, rows.get(name, [])) for name in FUND_SOURCES})


def d(month_day: str, year: int = 2016) -> dt.datetime:
    m, day = month_day.split("-")
    return dt.datetime(year, int(m), int(day))
