"""Reference SQL (DuckDB dialect): every month end's return from the rows known then and from all rows."""

from fundlens.plans.returns_sql import RESOLVED_CODES


def _values(view: str, known: str) -> str:
    """Both window ends' NAV and factor per code and month end, from the rows for which ``known`` holds."""
    return f"""
{view}_nav AS (
  SELECT p.code, p.as_of, arg_max(n.nv, {{'d': n.d, 'v': n.nv}}) FILTER (n.nv IS NOT NULL) AS e,
         arg_max(n.nv, {{'d': n.d, 'v': n.nv}}) FILTER (n.nv IS NOT NULL AND n.d <= p.start_date) AS s
  FROM probes p JOIN navs n ON n.code = p.code AND n.d <= p.as_of {known} GROUP BY 1, 2),
{view}_fac AS (
  SELECT p.code, p.as_of, arg_max(n.f, {{'d': n.d, 'v': n.f}}) FILTER (n.d <= p.as_of) AS e,
         arg_max(n.f, {{'d': n.d, 'v': n.f}}) FILTER (n.d <= p.start_date) AS s
  FROM probes p JOIN facs n ON n.code = p.code {known} GROUP BY 1, 2),
{view}_values AS (
  SELECT p.code, p.as_of, coalesce(n.e, par) * coalesce(f.e, 1) AS ev, coalesce(n.s, par) * coalesce(f.s, 1) AS sv
  FROM probes p JOIN {view}_nav n USING (code, as_of) LEFT JOIN {view}_fac f USING (code, as_of)),
{view}_ret AS (SELECT code, as_of, CASE WHEN sv <> 0 THEN ev / sv - 1 END AS ret FROM {view}_values)"""


RETURN_RESTATEMENTS_SQL = f"""
WITH {RESOLVED_CODES},
month_ends AS (SELECT last_day(CAST(m AS DATE)) AS as_of FROM range(DATE '2012-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) r(m)),
par AS (SELECT inner_code AS code, CAST(max(par_value) AS DOUBLE) AS par FROM issue_listing GROUP BY 1),
probes AS (
  SELECT c.code, as_of, par, greatest(CAST(as_of - INTERVAL 1 MONTH AS DATE), inception) AS start_date
  FROM (SELECT DISTINCT resolved_code AS code FROM resolved) c JOIN par USING (code) LEFT JOIN inception USING (code), month_ends),
navs AS (
  SELECT inner_code AS code, CAST(end_date AS DATE) AS d, CAST(unit_nv AS DOUBLE) AS nv, CAST(insert_time AS DATE) AS known
  FROM net_value WHERE end_date IS NOT NULL),
facs AS (
  SELECT inner_code AS code, CAST(ex_divi_date AS DATE) AS d, growth_rate_factor AS f, CAST(update_time AS DATE) AS known
  FROM adjusting_factor WHERE ex_divi_date IS NOT NULL AND growth_rate_factor IS NOT NULL),
{_values("first", "AND n.known <= p.as_of + 7")},
{_values("final", "")}
SELECT fund_code, as_of, a.ret AS first_return, b.ret AS final_return
FROM first_ret a JOIN final_ret b USING (code, as_of) JOIN resolved ON resolved_code = code
WHERE (a.ret IS NULL) <> (b.ret IS NULL) OR abs(a.ret - b.ret) > 0.000001
"""
