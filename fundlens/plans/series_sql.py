"""Reference SQL (DuckDB dialect) for the per-code series jobs of :mod:`fundlens.plans.series`."""

from fundlens.plans.returns_sql import _CHAIN

_SERIES = """
obs AS (
  SELECT inner_code, CAST(end_date AS DATE) AS nav_date, CAST(MAX(unit_nv) AS DOUBLE) AS nav
  FROM net_value WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL GROUP BY 1, 2
),
fac AS (
  SELECT inner_code, CAST(ex_divi_date AS DATE) AS d, MAX(growth_rate_factor) AS f
  FROM adjusting_factor WHERE ex_divi_date IS NOT NULL AND growth_rate_factor IS NOT NULL GROUP BY 1, 2
),
series AS (
  SELECT o.inner_code, o.nav_date, o.nav, COALESCE(f.f, 1.0) AS factor, o.nav * COALESCE(f.f, 1.0) AS adj_nav
  FROM obs o ASOF LEFT JOIN fac f ON f.inner_code = o.inner_code AND o.nav_date >= f.d
),
rets AS (
  SELECT inner_code, nav_date, prev_date, CASE WHEN prev = 0 THEN NULL ELSE adj_nav / prev - 1 END AS ret
  FROM (SELECT inner_code, nav_date, adj_nav,
               lag(nav_date) OVER (PARTITION BY inner_code ORDER BY nav_date) AS prev_date,
               lag(adj_nav) OVER (PARTITION BY inner_code ORDER BY nav_date) AS prev FROM series)
  WHERE prev_date IS NOT NULL
)
"""

ADJUSTED_NAV_SERIES_SQL = "WITH " + _SERIES + "SELECT inner_code, nav_date, nav, factor, adj_nav FROM series"

DAILY_RETURNS_SQL = "WITH " + _SERIES + "SELECT inner_code, nav_date, prev_date, ret FROM rets"

ROLLING_VOLATILITY_SQL = "WITH " + _SERIES + """
SELECT inner_code, nav_date, vol FROM (
  SELECT inner_code, nav_date,
         row_number() OVER (PARTITION BY inner_code ORDER BY nav_date) AS n,
         CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w * sqrt(250) END AS vol
  FROM rets
  WINDOW w AS (PARTITION BY inner_code ORDER BY nav_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
WHERE n >= 20
"""

MAX_DRAWDOWN_SQL = "WITH " + _SERIES + """,
d AS (
  SELECT inner_code, nav_date, adj_nav, peak, 1 - adj_nav / peak AS dd FROM (
    SELECT inner_code, nav_date, adj_nav,
           max(adj_nav) OVER (PARTITION BY inner_code ORDER BY nav_date ROWS UNBOUNDED PRECEDING) AS peak
    FROM series WHERE adj_nav > 0)
),
m AS (SELECT inner_code, max(dd) AS mdd FROM d GROUP BY 1),
t AS (SELECT d.inner_code, min(d.nav_date) AS trough FROM d JOIN m USING (inner_code)
      WHERE d.dd = m.mdd AND m.mdd > 0 GROUP BY 1),
tp AS (SELECT t.inner_code, t.trough, d.peak FROM t JOIN d ON d.inner_code = t.inner_code AND d.nav_date = t.trough),
p AS (SELECT tp.inner_code, min(d.nav_date) AS peak_date FROM tp JOIN d
      ON d.inner_code = tp.inner_code AND d.nav_date <= tp.trough AND d.adj_nav = tp.peak GROUP BY 1)
SELECT m.inner_code, m.mdd AS max_drawdown, p.peak_date, t.trough AS trough_date
FROM m LEFT JOIN t USING (inner_code) LEFT JOIN p USING (inner_code)
"""


def _period_sql(unit: str, out_col: str, out_expr: str) -> str:
    return "WITH " + _SERIES + f""",
span AS (SELECT inner_code, CAST(date_trunc('{unit}', min(nav_date)) AS DATE) AS f,
                CAST(date_trunc('{unit}', max(nav_date)) AS DATE) AS l FROM obs GROUP BY 1),
grid AS (SELECT inner_code, f, CAST(unnest(generate_series(f, l, INTERVAL 1 {unit.upper()})) AS DATE) AS p FROM span),
ends AS (SELECT inner_code, f, p,
                CAST(p + INTERVAL 1 {unit.upper()} - INTERVAL 1 DAY AS DATE) AS pe FROM grid),
v1 AS (SELECT e.*, o.nav FROM ends e ASOF LEFT JOIN obs o ON o.inner_code = e.inner_code AND e.pe >= o.nav_date),
v2 AS (SELECT v1.*, COALESCE(fa.f, 1.0) AS fac FROM v1 ASOF LEFT JOIN fac fa
       ON fa.inner_code = v1.inner_code AND v1.pe >= fa.d),
v3 AS (SELECT inner_code, f, p, nav * fac AS v,
              lag(nav * fac) OVER (PARTITION BY inner_code ORDER BY p) AS pv FROM v2)
SELECT inner_code, {out_expr} AS {out_col}, CASE WHEN pv = 0 THEN NULL ELSE v / pv - 1 END AS ret
FROM v3 WHERE p > f
"""


MONTHLY_RETURNS_SQL = _period_sql("month", "month", "p")

CALENDAR_YEAR_RETURNS_SQL = _period_sql("year", "year", "CAST(year(p) AS INTEGER)")

EX_DIVIDEND_EVENTS_SQL = "WITH " + _SERIES + """,
x AS (SELECT inner_code, d AS ex_date, f AS factor,
             COALESCE(lag(f) OVER (PARTITION BY inner_code ORDER BY d), 1.0) AS prev_factor FROM fac),
b AS (SELECT x.*, o.nav AS nav_before FROM x ASOF LEFT JOIN obs o
      ON o.inner_code = x.inner_code AND x.ex_date > o.nav_date),
c AS (SELECT b.*, o.nav AS nav_on FROM b ASOF LEFT JOIN obs o
      ON o.inner_code = b.inner_code AND b.ex_date >= o.nav_date)
SELECT inner_code, ex_date, factor, prev_factor,
       CASE WHEN prev_factor = 0 THEN NULL ELSE factor / prev_factor END AS ratio, nav_before, nav_on FROM c
"""

NAV_JUMP_OUTLIERS_SQL = """
WITH o AS (SELECT inner_code, CAST(end_date AS DATE) AS nav_date, CAST(MAX(unit_nv) AS DOUBLE) AS nv
           FROM net_value WHERE end_date IS NOT NULL AND unit_nv > 0 GROUP BY 1, 2),
l AS (SELECT inner_code, nav_date, lag(nav_date) OVER w AS prev_date, lag(nv) OVER w AS prev_nv, nv
      FROM o WINDOW w AS (PARTITION BY inner_code ORDER BY nav_date))
SELECT inner_code, nav_date, prev_date, prev_nv, nv, nv / prev_nv - 1 AS change
FROM l WHERE prev_date IS NOT NULL AND abs(nv / prev_nv - 1) > 0.2
"""

NAV_GAP_DETECTION_SQL = """
WITH d AS (SELECT DISTINCT inner_code, CAST(end_date AS DATE) AS gap_end FROM net_value WHERE end_date IS NOT NULL),
l AS (SELECT inner_code, lag(gap_end) OVER (PARTITION BY inner_code ORDER BY gap_end) AS gap_start, gap_end FROM d)
SELECT inner_code, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM l WHERE gap_start IS NOT NULL AND gap_end - gap_start > 7
"""

BETA_TO_BENCHMARK_SQL = "WITH " + _SERIES + """,
r AS (SELECT * FROM rets WHERE ret IS NOT NULL),
b AS (SELECT nav_date, ret AS x FROM r WHERE inner_code = 1001),
p AS (SELECT r.inner_code, r.ret AS y, b.x FROM r JOIN b USING (nav_date) WHERE r.inner_code <> 1001),
g AS (SELECT inner_code, count(*) AS n, covar_pop(x, y) AS c, var_pop(x) AS vx, avg(x) AS mx, avg(y) AS my
      FROM p GROUP BY 1 HAVING count(*) >= 60)
SELECT inner_code, n, CASE WHEN vx = 0 THEN NULL ELSE c / vx END AS beta,
       my - (CASE WHEN vx = 0 THEN NULL ELSE c / vx END) * mx AS alpha FROM g
"""

ROLLING_MONTH_END_RETURNS_SQL = "WITH " + _CHAIN + """,
first_dated AS (SELECT inner_code AS code, min(CAST(end_date AS DATE)) AS f FROM net_value
                WHERE end_date IS NOT NULL GROUP BY 1),
codes AS (SELECT DISTINCT resolved_code AS code FROM resolved),
pm AS (SELECT c.code, p.par, i.inception,
              CAST(unnest(generate_series(CAST(date_trunc('month', greatest(last_day(fd.f), DATE '2012-01-31')) AS DATE),
                                          DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS m
       FROM codes c JOIN first_dated fd ON fd.code = c.code JOIN par p ON p.code = c.code
       LEFT JOIN inception i ON i.code = c.code
       WHERE last_day(fd.f) <= DATE '2026-06-30'),
pr AS (SELECT code, par, last_day(m) AS as_of,
              CASE WHEN inception IS NOT NULL AND inception > CAST(last_day(m) - INTERVAL 1 MONTH AS DATE)
                   THEN inception ELSE CAST(last_day(m) - INTERVAL 1 MONTH AS DATE) END AS start_date FROM pm),
a1 AS (SELECT pr.*, o.nv AS nav_s FROM pr ASOF LEFT JOIN nav_obs o ON o.code = pr.code
       AND least(pr.start_date, pr.as_of) >= o.d),
a2 AS (SELECT a1.*, o.nv AS nav_e FROM a1 ASOF LEFT JOIN nav_obs o ON o.code = a1.code AND a1.as_of >= o.d),
a3 AS (SELECT a2.*, f.f AS fac_s FROM a2 ASOF LEFT JOIN fac_obs f ON f.code = a2.code AND a2.start_date >= f.d),
a4 AS (SELECT a3.*, f.f AS fac_e FROM a3 ASOF LEFT JOIN fac_obs f ON f.code = a3.code AND a3.as_of >= f.d),
vals AS (SELECT code, as_of, start_date, COALESCE(nav_s, par) * COALESCE(fac_s, 1.0) AS sv,
                COALESCE(nav_e, par) * COALESCE(fac_e, 1.0) AS ev FROM a4)
SELECT rs.fund_code, v.as_of, v.start_date, CASE WHEN v.sv = 0 THEN NULL ELSE v.ev / v.sv - 1 END AS cumulative_return
FROM resolved rs JOIN vals v ON v.code = rs.resolved_code
"""

DRAWDOWN_RECOVERY_SQL = "WITH " + _SERIES + """,
d AS (
  SELECT inner_code, nav_date, adj_nav, peak, 1 - adj_nav / peak AS dd FROM (
    SELECT inner_code, nav_date, adj_nav,
           max(adj_nav) OVER (PARTITION BY inner_code ORDER BY nav_date ROWS UNBOUNDED PRECEDING) AS peak
    FROM series WHERE adj_nav > 0)
),
m AS (SELECT inner_code, max(dd) AS mdd FROM d GROUP BY 1),
t AS (SELECT d.inner_code, min(d.nav_date) AS trough FROM d JOIN m USING (inner_code)
      WHERE d.dd = m.mdd AND m.mdd > 0 GROUP BY 1),
tp AS (SELECT t.inner_code, t.trough, d.peak FROM t JOIN d ON d.inner_code = t.inner_code AND d.nav_date = t.trough),
p AS (SELECT tp.inner_code, min(d.nav_date) AS peak_date FROM tp JOIN d
      ON d.inner_code = tp.inner_code AND d.nav_date <= tp.trough AND d.adj_nav = tp.peak GROUP BY 1),
r AS (SELECT tp.inner_code, min(d.nav_date) AS recovery_date FROM tp LEFT JOIN d
      ON d.inner_code = tp.inner_code AND d.nav_date > tp.trough AND d.adj_nav >= tp.peak GROUP BY 1)
SELECT t.inner_code, p.peak_date, t.trough AS trough_date, r.recovery_date,
       CAST(r.recovery_date - t.trough AS INTEGER) AS days_to_recover
FROM t JOIN p USING (inner_code) JOIN r USING (inner_code)
"""
