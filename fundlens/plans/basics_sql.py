"""Reference SQL (DuckDB dialect) for the building-block queries of :mod:`fundlens.plans.basics`."""

NAV_GLOBAL_MEAN_SQL = """
SELECT CAST(SUM(CAST(unit_nv AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS total, COUNT(unit_nv) AS n,
       CAST(SUM(CAST(unit_nv AS DECIMAL(38,4))) AS DOUBLE) / NULLIF(COUNT(unit_nv), 0) AS mean
FROM net_value
"""

NAV_YEARLY_PEAK_SUM_SQL = """
SELECT inner_code, CAST(SUM(peak) AS DECIMAL(38,4)) AS total FROM (
  SELECT inner_code, year(end_date) AS y, GREATEST(CAST(4 AS DECIMAL(18,4)), MAX(unit_nv)) AS peak
  FROM net_value WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL GROUP BY 1, 2)
GROUP BY inner_code
"""

LATEST_NAV_ROW_SQL = """
SELECT id, inner_code, end_date, unit_nv, accumulated_nv, nv_source, remark, insert_time, update_time
FROM (SELECT *, row_number() OVER (PARTITION BY inner_code
                                   ORDER BY end_date DESC NULLS LAST, update_time DESC NULLS LAST,
                                            id DESC NULLS LAST) AS rn FROM net_value)
WHERE rn = 1
"""

NAV_DATES_MONTHS_BEFORE_SQL = """
SELECT d, CAST(d - INTERVAL 1 MONTH AS DATE) AS back
FROM (SELECT DISTINCT CAST(end_date AS DATE) AS d FROM net_value WHERE end_date IS NOT NULL)
"""

EX_DATES_ADD_DAYS_SQL = """
SELECT d, CAST(d + INTERVAL 1 DAY AS DATE) AS shifted
FROM (SELECT DISTINCT CAST(ex_divi_date AS DATE) AS d FROM adjusting_factor WHERE ex_divi_date IS NOT NULL)
"""

NAV_DATE_VS_INSERT_SQL = """
SELECT id, CAST(end_date AS DATE) AS nav_date,
       CAST(sign(CAST(end_date AS DATE) - CAST(insert_time AS DATE)) AS INTEGER) AS cmp
FROM net_value WHERE end_date IS NOT NULL
"""

CLAMPED_WINDOW_START_SQL = """
WITH last AS (SELECT inner_code, MAX(CAST(end_date AS DATE)) AS l FROM net_value GROUP BY inner_code),
inc AS (SELECT inner_code, MAX(CAST(establishment_date AS DATE)) AS inception FROM fund_archives GROUP BY 1)
SELECT l.inner_code, CAST(l.l - INTERVAL 1 MONTH AS DATE) AS start, i.inception,
       CASE WHEN l.l IS NULL THEN NULL
            WHEN i.inception IS NULL THEN CAST(l.l - INTERVAL 1 MONTH AS DATE)
            ELSE GREATEST(CAST(l.l - INTERVAL 1 MONTH AS DATE), i.inception) END AS clamped
FROM last l LEFT JOIN inc i ON i.inner_code = l.inner_code
"""

PAR_AS_DOUBLE_SQL = "SELECT inner_code, CAST(par_value AS DOUBLE) AS par FROM issue_listing"

FIRST_LAST_RETURN_SQL = """
WITH obs AS (SELECT inner_code, CAST(end_date AS DATE) AS d, MAX(unit_nv) AS nv FROM net_value
             WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL GROUP BY 1, 2),
ends AS (SELECT inner_code, CAST(arg_min(nv, d) AS DOUBLE) AS first_nv, CAST(arg_max(nv, d) AS DOUBLE) AS last_nv
         FROM obs GROUP BY inner_code)
SELECT inner_code, first_nv, last_nv,
       CASE WHEN first_nv = 0 THEN NULL ELSE last_nv / first_nv - 1 END AS ret FROM ends
"""

PAR_TEXT_PAIRS_SQL = """
SELECT CAST(inner_code AS VARCHAR) AS field, COALESCE(CAST(par_value AS VARCHAR), '') AS value FROM issue_listing
"""

ARCHIVE_KEYED_SQL = """
SELECT inner_code AS code, CAST(establishment_date AS DATE) AS inception, fund_type FROM fund_archives
"""

DATED_NAV_ROWS_SQL = "SELECT * FROM net_value WHERE end_date IS NOT NULL"

ATTACH_ROWS_EXCEPT_SQL = "SELECT * FROM fund_attach WHERE type_code IS NOT NULL AND type_code <> '55'"

PAR_OR_DEFAULT_SQL = """
WITH p AS (SELECT inner_code, CAST(MAX(par_value) AS DOUBLE) AS par FROM issue_listing GROUP BY 1)
SELECT c.inner_code, COALESCE(p.par, 1.0) AS par, p.par IS NOT NULL AS has_par
FROM (SELECT DISTINCT inner_code FROM fund_archives) c LEFT JOIN p ON p.inner_code = c.inner_code
"""

ARCHIVE_LISTING_PAIRS_SQL = """
SELECT a.inner_code, a.fund_type, l.par_value FROM fund_archives a JOIN issue_listing l ON l.inner_code = a.inner_code
"""

LISTING_RELATIONSHIPS_SQL = """
SELECT l.inner_code, l.par_value, r.related_inner_code, r.inner_code IS NOT NULL AS matched
FROM issue_listing l LEFT JOIN code_relationship r ON r.inner_code = l.inner_code
"""

NAV_AT_EX_DATES_SQL = """
WITH obs AS (SELECT inner_code, end_date, MAX(unit_nv) AS unit_nv FROM net_value
             WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL GROUP BY 1, 2),
probes AS (SELECT id, inner_code, ex_divi_date FROM adjusting_factor WHERE ex_divi_date IS NOT NULL)
SELECT p.id, p.inner_code, p.ex_divi_date, o.end_date AS nav_time, o.unit_nv
FROM probes p ASOF LEFT JOIN obs o ON o.inner_code = p.inner_code AND p.ex_divi_date >= o.end_date
"""

NAV_OR_PAR_AT_SQL = """
WITH obs AS (SELECT inner_code, CAST(end_date AS DATE) AS d, CAST(MAX(unit_nv) AS DOUBLE) AS nv FROM net_value
             WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL GROUP BY 1, 2),
p AS (SELECT inner_code, CAST(MAX(par_value) AS DOUBLE) AS par FROM issue_listing GROUP BY 1),
codes AS (SELECT c.inner_code, p.par, DATE '2020-06-30' AS at
          FROM (SELECT DISTINCT inner_code FROM fund_archives) c JOIN p ON p.inner_code = c.inner_code)
SELECT c.inner_code, COALESCE(o.nv, c.par) AS nav, o.nv IS NULL AS from_par
FROM codes c ASOF LEFT JOIN obs o ON o.inner_code = c.inner_code AND c.at >= o.d
"""

CODE_SOURCE_PAIRS_SQL = "SELECT DISTINCT inner_code, nv_source FROM net_value"

NAV_AT_CUTOFF_SQL = """
WITH obs AS (SELECT inner_code, CAST(end_date AS DATE) AS d, MAX(unit_nv) AS nv FROM net_value
             WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL AND CAST(end_date AS DATE) <= DATE '2024-12-31'
             GROUP BY 1, 2)
SELECT inner_code, MAX(d) AS nav_date, arg_max(nv, d) AS unit_nv FROM obs GROUP BY inner_code
"""

NAV_ROW_COUNTS_SQL = """
SELECT inner_code, COUNT(*) AS n_rows, MAX(CAST(end_date AS DATE)) AS last_date, COUNT(unit_nv) AS n_valued
FROM net_value GROUP BY inner_code
"""
