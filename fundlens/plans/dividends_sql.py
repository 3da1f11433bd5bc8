"""Reference SQL (DuckDB dialect) stating how adjustment factors and accumulated NAVs follow from dividends."""

FACTOR_FROM_DIVIDENDS_SQL = """
WITH cash AS (
  SELECT inner_code, CAST(ex_date AS DATE) AS d, arg_max(cash_per_unit, {'u': update_time, 'i': id}) AS cash
  FROM fund_dividend WHERE ex_date IS NOT NULL AND cash_per_unit IS NOT NULL GROUP BY 1, 2),
vendor AS (
  SELECT inner_code, CAST(ex_divi_date AS DATE) AS d, max(growth_rate_factor) AS vendor_factor
  FROM adjusting_factor WHERE ex_divi_date IS NOT NULL AND growth_rate_factor IS NOT NULL GROUP BY 1, 2),
events AS (SELECT * FROM cash FULL JOIN vendor USING (inner_code, d)),
obs AS (
  SELECT inner_code AS code, CAST(end_date AS DATE) AS nav_date, max(unit_nv) AS nav FROM net_value
  WHERE end_date IS NOT NULL AND unit_nv > 0 GROUP BY 1, 2),
based AS (
  SELECT e.*, CASE WHEN nav_date < d THEN nav - cash ELSE nav END AS base
  FROM events e ASOF LEFT JOIN obs ON code = e.inner_code AND e.d >= nav_date),
ratios AS (SELECT *, CASE WHEN base > 0 THEN 1 + CAST(cash AS DOUBLE) / CAST(base AS DOUBLE) END AS ratio FROM based),
factors AS (SELECT *, coalesce(product(ratio) OVER (PARTITION BY inner_code ORDER BY d), 1.0) AS factor FROM ratios)
SELECT inner_code, d AS ex_date, cash, ratio, factor, vendor_factor,
       CASE WHEN factor <> 0 THEN vendor_factor / factor END AS vendor_to_rebuilt
FROM factors
"""

ACCUMULATED_NAV_BREAKS_SQL = """
WITH cash AS (
  SELECT inner_code, CAST(ex_date AS DATE) AS d, arg_max(cash_per_unit, {'u': update_time, 'i': id}) AS cash
  FROM fund_dividend WHERE ex_date IS NOT NULL AND cash_per_unit IS NOT NULL GROUP BY 1, 2),
obs AS (
  SELECT inner_code, CAST(end_date AS DATE) AS d,
         arg_max(accumulated_nv - unit_nv, {'u': update_time, 't': insert_time, 'i': id}) AS beyond
  FROM net_value WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL AND accumulated_nv IS NOT NULL GROUP BY 1, 2),
gaps AS (
  SELECT o.inner_code, o.d, o.beyond - coalesce(
           (SELECT sum(cash) FROM cash c WHERE c.inner_code = o.inner_code AND c.d <= o.d), 0) AS gap FROM obs o),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY inner_code ORDER BY d)
            - row_number() OVER (PARTITION BY inner_code, gap ORDER BY d) AS run FROM gaps)
SELECT inner_code, min(d) AS from_date, max(d) AS to_date, count(*) AS n_dates, CAST(gap AS DECIMAL(18, 4)) AS gap
FROM runs WHERE gap <> 0 GROUP BY inner_code, gap, run
"""
