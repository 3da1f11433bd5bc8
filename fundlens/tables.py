"""The fund vendor's source tables and how to load them.

Every job takes its inputs as DataFrames, so the same code runs on Parquet
extracts, on JDBC scans or on small frames built in tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Column lists and types of the eight source tables the fund jobs read, plus
# dividends, the exchange calendar and the code dictionary. Dates are timestamps without time zone; NAVs are exact decimals.
SOURCE_SCHEMAS: dict[str, str] = {
    "fund_basic": "inner_code bigint, fund_code string, fund_abbr string, fund_name string, "
                  "company_name string, update_time timestamp_ntz",
    "security_main": "inner_code bigint, related_code bigint, secu_code string, secu_abbr string, "
                     "secu_market int, secu_category int, listed_state int, update_time timestamp_ntz",
    "fund_archives": "inner_code bigint, fund_type string, establishment_date timestamp_ntz, "
                     "expire_date timestamp_ntz, establishment_shares double, invest_style string, "
                     "update_time timestamp_ntz",
    "fund_attach": "inner_code bigint, type_code string, type_name string, start_date timestamp_ntz, "
                   "update_time timestamp_ntz",
    "net_value": "id bigint, inner_code bigint, end_date timestamp_ntz, unit_nv decimal(18,4), "
                 "accumulated_nv decimal(18,4), nv_source string, remark string, "
                 "insert_time timestamp_ntz, update_time timestamp_ntz",
    "adjusting_factor": "id bigint, inner_code bigint, ex_divi_date timestamp_ntz, "
                        "growth_rate_factor double, update_time timestamp_ntz",
    "code_relationship": "inner_code bigint, related_inner_code bigint, code_define int, "
                         "update_time timestamp_ntz",
    "issue_listing": "inner_code bigint, par_value decimal(18,4), issue_price decimal(18,4), "
                     "issue_start_date timestamp_ntz, listed_date timestamp_ntz",
    "fund_dividend": "id bigint, inner_code bigint, ex_date timestamp_ntz, cash_per_unit decimal(18,4), "
                     "update_time timestamp_ntz",
    "trading_calendar": "calendar_date timestamp_ntz, is_open boolean",
    "type_codes": "type_code string, code_kind string, type_name string",
}

FUND_SOURCES = ("fund_basic", "security_main", "fund_archives", "fund_attach", "net_value",
                "adjusting_factor", "code_relationship", "issue_listing")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table ``{root}/{name}.parquet`` (a file or a folder of files).

    Known source tables are read with their declared column types, which skips
    Parquet schema inference (a Spark job per table) and fails loudly if a
    delivery changes a type.
    """
    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FundTables:
    """The eight fund source tables as DataFrames."""

    fund_basic: DataFrame
    security_main: DataFrame
    fund_archives: DataFrame
    fund_attach: DataFrame
    net_value: DataFrame
    adjusting_factor: DataFrame
    code_relationship: DataFrame
    issue_listing: DataFrame

    def replace(self, **frames: DataFrame) -> "FundTables":
        values = {name: getattr(self, name) for name in FUND_SOURCES}
        values.update(frames)
        return FundTables(**values)


def read_fund_tables(spark: SparkSession, root: str) -> FundTables:
    """Load the eight source tables from Parquet files below ``root``."""
    return FundTables(**{name: read_table(spark, root, name) for name in FUND_SOURCES})
