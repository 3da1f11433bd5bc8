"""Reference SQL (DuckDB dialect) for the NAV quality jobs of :mod:`fundlens.plans.quality`."""

VALIDATE_NAV_SQL = """
WITH known AS (SELECT inner_code AS c FROM fund_archives
               UNION SELECT related_inner_code FROM code_relationship WHERE related_inner_code IS NOT NULL),
r AS (SELECT n.*, row_number() OVER (PARTITION BY id, inner_code, end_date, unit_nv, accumulated_nv, nv_source,
                                                   remark, insert_time, update_time) AS cp FROM net_value n)
SELECT id, inner_code,
  CASE WHEN cp > 1 THEN 'repeat'
       WHEN end_date IS NULL THEN 'null_date'
       WHEN unit_nv IS NULL THEN 'null_value'
       WHEN unit_nv <= 0 THEN 'non_positive'
       WHEN dayofweek(CAST(end_date AS DATE)) IN (0, 6) THEN 'weekend'
       WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.c = r.inner_code) THEN 'unknown_code'
  END AS reason
FROM r
"""

DEDUP_EXACT_SQL = "SELECT DISTINCT * FROM net_value"

CORRECTION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT id, inner_code, end_date, unit_nv, insert_time, update_time
           FROM net_value WHERE end_date IS NOT NULL),
f AS (SELECT inner_code, end_date, unit_nv,
             row_number() OVER (PARTITION BY inner_code, end_date ORDER BY insert_time, id) AS rf,
             row_number() OVER (PARTITION BY inner_code, end_date ORDER BY update_time DESC, id DESC) AS rl,
             count(*) OVER (PARTITION BY inner_code, end_date) AS n FROM d)
SELECT inner_code, end_date, max(n) AS n_versions, max(CASE WHEN rf = 1 THEN unit_nv END) AS first_nv,
       max(CASE WHEN rl = 1 THEN unit_nv END) AS last_nv
FROM f WHERE n >= 2 GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT id, inner_code, end_date, insert_time FROM net_value WHERE end_date IS NOT NULL),
l AS (SELECT inner_code, CAST(date_trunc('month', CAST(end_date AS DATE)) AS DATE) AS month,
             CAST(insert_time AS DATE) - CAST(end_date AS DATE) AS delay FROM d)
SELECT inner_code, month, count(*) AS n_late, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM l WHERE delay > 7 GROUP BY 1, 2
"""

STALE_NAV_FUNDS_SQL = """
WITH a AS (SELECT max(CAST(end_date AS DATE)) AS as_of FROM net_value WHERE end_date IS NOT NULL),
l AS (SELECT inner_code, max(CAST(end_date AS DATE)) AS last_date FROM net_value
      WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT inner_code FROM fund_archives)
SELECT c.inner_code, l.last_date, CAST(a.as_of - l.last_date AS INTEGER) AS days_stale
FROM c LEFT JOIN l USING (inner_code) CROSS JOIN a
WHERE l.last_date IS NULL OR a.as_of - l.last_date > 10
"""

FACTOR_CONSISTENCY_SQL = """
WITH p AS (SELECT inner_code, CAST(ex_divi_date AS DATE) AS ex_date, count(DISTINCT growth_rate_factor) AS n,
                  max(growth_rate_factor) AS factor
           FROM adjusting_factor WHERE ex_divi_date IS NOT NULL AND growth_rate_factor IS NOT NULL GROUP BY 1, 2),
q AS (SELECT *, lag(factor) OVER (PARTITION BY inner_code ORDER BY ex_date) AS prev FROM p)
SELECT inner_code, ex_date, factor,
       CASE WHEN n > 1 THEN 'conflict' WHEN factor < 1 THEN 'below_one' WHEN factor < prev THEN 'decrease' END AS reason
FROM q WHERE n > 1 OR factor < 1 OR factor < prev
"""

NAV_COVERAGE_SQL = """
SELECT inner_code, min(CAST(end_date AS DATE)) AS first_date, max(CAST(end_date AS DATE)) AS last_date,
       count(DISTINCT CAST(end_date AS DATE)) AS n_dates, count(DISTINCT id) AS n_ids,
       count(DISTINCT CASE WHEN unit_nv IS NULL THEN id END) AS n_null_value
FROM net_value GROUP BY 1
"""

IOPV_DAILY_CLOSE_SQL = """
WITH r AS (SELECT DISTINCT * FROM net_value WHERE nv_source = 'iopv' AND end_date IS NOT NULL AND unit_nv IS NOT NULL),
x AS (SELECT *, row_number() OVER (PARTITION BY inner_code, CAST(end_date AS DATE)
                                   ORDER BY end_date DESC, update_time DESC, id DESC) AS rn FROM r)
SELECT inner_code, CAST(end_date AS DATE) AS nav_date, max(CASE WHEN rn = 1 THEN unit_nv END) AS close,
       max(unit_nv) AS high, min(unit_nv) AS low, count(DISTINCT id) AS n
FROM x GROUP BY 1, 2
"""
