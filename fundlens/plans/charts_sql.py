"""Reference SQL (DuckDB dialect) stating what the fund charts show."""

from fundlens.plans.holdings_sql import VALUES
from fundlens.plans.returns_sql import FUND_TRAILING_RETURN_SQL
from fundlens.plans.trading_days_sql import FUND_TYPE_INDEX_SQL

FUND_CHARTS_SQL = f"""
WITH idx AS ({FUND_TYPE_INDEX_SQL}), ret AS ({FUND_TRAILING_RETURN_SQL}), {VALUES},
types AS (
  SELECT s.inner_code AS fund_code, min(fund_type) AS fund_type FROM security_main s
  JOIN fund_archives a ON a.inner_code = s.related_code AND fund_type <> '1109' GROUP BY 1),
funds AS (
  SELECT fund_code, fund_type, resolved_code AS code, end_date AS e,
         greatest(CAST(end_date - INTERVAL 12 MONTH AS DATE), (SELECT min(d) FROM navs WHERE inner_code = resolved_code)) AS s
  FROM ret LEFT JOIN types USING (fund_code)),
grid AS (
  SELECT * FROM funds JOIN (SELECT CAST(calendar_date AS DATE) AS t FROM trading_calendar WHERE is_open) ON t BETWEEN s AND e),
a AS (SELECT g.*, v AS v_t FROM grid g ASOF JOIN vals v ON v.inner_code = g.code AND g.t >= v.d),
b AS (SELECT g.*, v AS v_s FROM a g ASOF JOIN vals v ON v.inner_code = g.code AND g.s >= v.d),
c AS (SELECT g.*, i.level AS l_t FROM b g ASOF LEFT JOIN idx i ON i.fund_type = g.fund_type AND g.t >= i.business_day),
l AS (SELECT g.*, i.level AS l_s FROM c g ASOF LEFT JOIN idx i ON i.fund_type = g.fund_type AND g.s >= i.business_day)
SELECT fund_code, t AS business_day, v_t / v_s - 1 AS fund_growth,
       CASE WHEN fund_type IN (SELECT fund_type FROM idx) THEN coalesce(l_t, 1000) / coalesce(l_s, 1000) - 1 END AS index_growth
FROM l
"""
