"""Reference SQL (DuckDB dialect) stating what the trading-day jobs compute."""

NAV_ON_BUSINESS_DAYS_SQL = """
WITH obs AS (
  SELECT inner_code, CAST(end_date AS DATE) AS d, max(unit_nv) AS nav FROM net_value
  WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL GROUP BY 1, 2),
codes AS (SELECT inner_code, min(d) AS first_day FROM obs GROUP BY 1),
days AS (SELECT CAST(calendar_date AS DATE) AS business_day FROM trading_calendar WHERE is_open),
grid AS (SELECT * FROM codes JOIN days ON business_day >= first_day AND business_day <= (SELECT max(d) FROM obs))
SELECT g.inner_code, g.business_day, o.nav, o.d AS nav_date
FROM grid g ASOF JOIN obs o ON o.inner_code = g.inner_code AND g.business_day >= o.d
"""

FUND_TYPE_INDEX_SQL = """
WITH days AS (
  SELECT business_day AS t, lag(business_day) OVER (ORDER BY business_day) AS p
  FROM (SELECT CAST(calendar_date AS DATE) AS business_day FROM trading_calendar WHERE is_open)),
members AS (
  SELECT inner_code, min(fund_type) AS fund_type FROM fund_archives WHERE fund_type <> '1109'
    AND inner_code IN (SELECT related_code FROM security_main WHERE inner_code IN (SELECT inner_code FROM fund_basic))
    AND inner_code IN (SELECT inner_code FROM fund_attach WHERE type_code <> '55') GROUP BY 1),
obs AS (
  SELECT inner_code, CAST(end_date AS DATE) AS d, CAST(max(unit_nv) AS DOUBLE) AS nav FROM net_value
  WHERE end_date IS NOT NULL AND unit_nv > 0 GROUP BY 1, 2),
fac AS (
  SELECT inner_code, CAST(ex_divi_date AS DATE) AS d, max(growth_rate_factor) AS f FROM adjusting_factor
  WHERE ex_divi_date IS NOT NULL AND growth_rate_factor > 0 GROUP BY 1, 2),
spans AS (SELECT inner_code, fund_type, min(d) AS first_nav, max(d) AS last_nav FROM obs JOIN members USING (inner_code) GROUP BY 1, 2),
counted AS (SELECT inner_code, fund_type, t, p FROM spans JOIN days ON p >= first_nav AND t <= last_nav),
a AS (SELECT c.*, o.nav AS nav_t FROM counted c ASOF JOIN obs o ON o.inner_code = c.inner_code AND c.t >= o.d),
b AS (SELECT a.*, o.nav AS nav_p FROM a ASOF JOIN obs o ON o.inner_code = a.inner_code AND a.p >= o.d),
c AS (SELECT b.*, coalesce(f.f, 1) AS f_t FROM b ASOF LEFT JOIN fac f ON f.inner_code = b.inner_code AND b.t >= f.d),
e AS (SELECT c.*, coalesce(f.f, 1) AS f_p FROM c ASOF LEFT JOIN fac f ON f.inner_code = c.inner_code AND c.p >= f.d),
means AS (SELECT fund_type, t, count(*) AS n_codes, avg(nav_t * f_t / (nav_p * f_p) - 1) AS ret FROM e GROUP BY 1, 2),
grid AS (SELECT fund_type, days.t FROM (SELECT fund_type, min(t) AS a, max(t) AS b FROM means GROUP BY 1) JOIN days ON t BETWEEN a AND b)
SELECT fund_type, t AS business_day, coalesce(n_codes, 0) AS n_codes,
       1000 * product(1 + coalesce(ret, 0)) OVER (PARTITION BY fund_type ORDER BY t) AS level
FROM grid LEFT JOIN means USING (fund_type, t)
"""
