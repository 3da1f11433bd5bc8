"""Reference SQL (DuckDB dialect) for the return reports of :mod:`fundlens.plans.reports`."""

from fundlens.plans.returns_sql import _CHAIN

_TYPED = _CHAIN + """,
types AS (SELECT inner_code AS market_code, min(fund_type) AS fund_type FROM fund_archives
          WHERE fund_type IS NOT NULL AND fund_type <> '1109' GROUP BY 1),
typed AS (SELECT r.fund_code, t.fund_type, r.cumulative_return FROM returns r
          JOIN universe u ON u.fund_code = r.fund_code JOIN types t ON t.market_code = u.market_code)
"""

FUND_TYPE_RETURN_RANKING_SQL = "WITH " + _TYPED + """
SELECT fund_code, fund_type, cumulative_return, CAST(rk AS INTEGER) AS rank,
       CASE WHEN n > 1 THEN CAST(rk - 1 AS DOUBLE) / (n - 1) ELSE 0.0 END AS pct
FROM (SELECT *, rank() OVER (PARTITION BY fund_type ORDER BY cumulative_return DESC) AS rk,
             count(*) OVER (PARTITION BY fund_type) AS n FROM typed WHERE cumulative_return IS NOT NULL)
"""

TOP_FUNDS_PER_TYPE_SQL = "WITH " + _TYPED + """
SELECT fund_type, CAST(pos AS INTEGER) AS position, fund_code, cumulative_return
FROM (SELECT *, row_number() OVER (PARTITION BY fund_type ORDER BY cumulative_return DESC, fund_code) AS pos
      FROM typed WHERE cumulative_return IS NOT NULL)
WHERE pos <= 10
"""

FUND_TYPE_RETURN_SUMMARY_SQL = "WITH " + _TYPED + """
SELECT fund_type, count(*) AS n_funds, count(*) - count(cumulative_return) AS n_null,
       avg(cumulative_return) AS mean_return, min(cumulative_return) AS min_return,
       max(cumulative_return) AS max_return
FROM typed GROUP BY 1
"""

APPROX_TOP_CODES_SQL = """
SELECT inner_code, count(*) AS est_rows FROM net_value GROUP BY 1
HAVING count(*) > 0.01 * (SELECT count(*) FROM net_value)
"""

DISTINCT_CODES_PER_DAY_SQL = """
SELECT CAST(end_date AS DATE) AS nav_date, count(DISTINCT inner_code) AS n_codes
FROM net_value WHERE end_date IS NOT NULL GROUP BY 1
"""
