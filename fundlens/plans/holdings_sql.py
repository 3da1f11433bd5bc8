"""Reference SQL (DuckDB dialect) stating what past holdings would have brought."""

# Positive NAVs and factors by date, and each code's value from every date with one.
VALUES = """
navs AS (
  SELECT inner_code, CAST(end_date AS DATE) AS d, CAST(max(unit_nv) AS DOUBLE) AS nav FROM net_value
  WHERE end_date IS NOT NULL AND unit_nv > 0 GROUP BY 1, 2),
factors AS (
  SELECT inner_code, CAST(ex_divi_date AS DATE) AS d, max(growth_rate_factor) AS f FROM adjusting_factor
  WHERE ex_divi_date IS NOT NULL AND growth_rate_factor > 0 GROUP BY 1, 2),
days AS (SELECT inner_code, d FROM navs UNION SELECT inner_code, d FROM factors),
priced AS (SELECT days.*, nav FROM days ASOF JOIN navs n ON n.inner_code = days.inner_code AND days.d >= n.d),
vals AS (SELECT p.inner_code, p.d, nav * coalesce(f, 1) AS v FROM priced p ASOF LEFT JOIN factors f ON f.inner_code = p.inner_code AND p.d >= f.d)
"""

HOLDING_PERIOD_OUTCOMES_SQL = f"""
WITH {VALUES},
last_navs AS (SELECT inner_code, max(d) AS last_nav FROM navs GROUP BY 1),
holdings AS (
  SELECT n.inner_code, m.months, v.v AS bought, CAST(n.d + to_months(m.months) AS DATE) AS e
  FROM navs n JOIN vals v USING (inner_code, d) CROSS JOIN (VALUES (12), (36), (60)) m(months)),
ended AS (
  SELECT h.inner_code, h.months, h.bought, v.v AS sold
  FROM (SELECT * FROM holdings JOIN last_navs USING (inner_code) WHERE e <= last_nav) h
  ASOF JOIN vals v ON v.inner_code = h.inner_code AND h.e >= v.d)
SELECT inner_code, months, count(*) AS n_holdings, avg(CAST(sold < bought AS INTEGER)) AS loss_share,
       min(sold / bought - 1) AS worst, median(sold / bought - 1) AS middle, max(sold / bought - 1) AS best
FROM ended GROUP BY 1, 2
"""

PAST_WINNER_BACKTEST_SQL = f"""
WITH {VALUES},
codes AS (
  SELECT DISTINCT related_code AS inner_code FROM security_main WHERE inner_code IN (SELECT inner_code FROM fund_basic)
    AND related_code IN (SELECT inner_code FROM fund_archives WHERE fund_type <> '1109')
    AND related_code IN (SELECT inner_code FROM fund_attach WHERE type_code <> '55')),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2012-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) r(m)),
grid AS (
  SELECT inner_code, month, last_day(month) AS a, CAST(month - INTERVAL 1 DAY AS DATE) AS b,
         CAST(month - INTERVAL 12 MONTH - INTERVAL 1 DAY AS DATE) AS c
  FROM codes CROSS JOIN months
  WHERE EXISTS (SELECT 1 FROM navs n WHERE n.inner_code = codes.inner_code AND n.d < month AND n.d >= month - INTERVAL 1 MONTH)),
va AS (SELECT g.*, v AS va FROM grid g ASOF JOIN vals v ON v.inner_code = g.inner_code AND g.a >= v.d),
vb AS (SELECT g.*, v AS vb FROM va g ASOF JOIN vals v ON v.inner_code = g.inner_code AND g.b >= v.d),
vc AS (SELECT g.*, v AS vc FROM vb g ASOF JOIN vals v ON v.inner_code = g.inner_code AND g.c >= v.d),
ranked AS (
  SELECT *, va / vb - 1 AS ret, row_number() OVER (PARTITION BY month ORDER BY vb / vc DESC, inner_code)
            <= ceil(count(*) OVER (PARTITION BY month) / 5) AS won FROM vc),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY month) AS k FROM ranked),
rows AS (
  SELECT month, count(*) AS n_candidates, count(*) FILTER (won) AS n_winners,
         count(*) FILTER (won AND NOT EXISTS (SELECT 1 FROM numbered p WHERE p.won AND p.inner_code = n.inner_code AND p.k = n.k - 1)) AS n_new,
         avg(ret) FILTER (won) AS winner_return, avg(ret) AS all_return
  FROM numbered n GROUP BY 1)
SELECT *, 1000 * product(1 + winner_return) OVER (ORDER BY month) AS winner_level,
       1000 * product(1 + all_return) OVER (ORDER BY month) AS all_level
FROM rows
"""
