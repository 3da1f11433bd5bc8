"""Reference SQL (DuckDB dialect) stating what the trailing-return jobs compute.

Each constant is a complete query over the source tables registered as views
under their own names. Tests run them in DuckDB and compare with the Spark jobs.
They use DuckDB's ``ASOF LEFT JOIN`` for the backward as-of lookups.
"""

# Eligible pairs and the codes their values come from.
RESOLVED_CODES = """
universe AS (
  SELECT DISTINCT s.related_code AS market_code, s.inner_code AS fund_code
  FROM security_main s
  WHERE s.related_code IS NOT NULL
    AND s.inner_code IN (SELECT inner_code FROM fund_basic)
    AND s.related_code IN (SELECT inner_code FROM fund_archives
                           WHERE fund_type IS NOT NULL AND fund_type <> '1109')
    AND s.related_code IN (SELECT inner_code FROM fund_attach
                           WHERE type_code IS NOT NULL AND type_code <> '55')
),
inception AS (
  SELECT inner_code AS code, MAX(CAST(establishment_date AS DATE)) AS inception
  FROM fund_archives GROUP BY inner_code
),
rel AS (
  SELECT inner_code AS code, MIN(related_inner_code) AS related_min
  FROM code_relationship GROUP BY inner_code
),
resolved AS (
  SELECT u.market_code, u.fund_code,
         CASE WHEN i.code IS NOT NULL AND i.inception IS NULL AND r.code IS NOT NULL
              THEN r.related_min ELSE u.market_code END AS resolved_code,
         COALESCE(i.code IS NOT NULL AND i.inception IS NULL AND r.code IS NOT NULL, FALSE) AS swapped
  FROM universe u
  LEFT JOIN inception i ON i.code = u.market_code
  LEFT JOIN rel r ON r.code = u.market_code
  WHERE NOT COALESCE(i.code IS NOT NULL AND i.inception IS NULL AND r.code IS NOT NULL
                     AND r.related_min IS NULL, FALSE)
)
"""

_CHAIN = RESOLVED_CODES + """,
last_dated AS (
  SELECT inner_code AS code, MAX(CAST(end_date AS DATE)) AS end_date
  FROM net_value WHERE end_date IS NOT NULL GROUP BY inner_code
),
win AS (
  SELECT rs.fund_code, rs.resolved_code,
         CASE WHEN i.inception IS NOT NULL AND i.inception > CAST(l.end_date - INTERVAL 1 MONTH AS DATE)
              THEN i.inception ELSE CAST(l.end_date - INTERVAL 1 MONTH AS DATE) END AS start_date,
         l.end_date
  FROM resolved rs
  JOIN last_dated l ON l.code = rs.resolved_code
  LEFT JOIN inception i ON i.code = rs.resolved_code
),
nav_obs AS (
  SELECT inner_code AS code, CAST(end_date AS DATE) AS d, CAST(MAX(unit_nv) AS DOUBLE) AS nv
  FROM net_value WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL GROUP BY 1, 2
),
fac_obs AS (
  SELECT inner_code AS code, CAST(ex_divi_date AS DATE) AS d, MAX(growth_rate_factor) AS f
  FROM adjusting_factor WHERE ex_divi_date IS NOT NULL AND growth_rate_factor IS NOT NULL GROUP BY 1, 2
),
par AS (
  SELECT inner_code AS code, CAST(MAX(par_value) AS DOUBLE) AS par FROM issue_listing GROUP BY inner_code
),
wp AS (
  SELECT w.*, p.par FROM win w JOIN par p ON p.code = w.resolved_code
),
s1 AS (SELECT wp.*, o.nv AS nav_s FROM wp ASOF LEFT JOIN nav_obs o
       ON o.code = wp.resolved_code AND wp.start_date >= o.d),
s2 AS (SELECT s1.*, o.nv AS nav_e FROM s1 ASOF LEFT JOIN nav_obs o
       ON o.code = s1.resolved_code AND s1.end_date >= o.d),
s3 AS (SELECT s2.*, f.f AS fac_s FROM s2 ASOF LEFT JOIN fac_obs f
       ON f.code = s2.resolved_code AND s2.start_date >= f.d),
s4 AS (SELECT s3.*, f.f AS fac_e FROM s3 ASOF LEFT JOIN fac_obs f
       ON f.code = s3.resolved_code AND s3.end_date >= f.d),
adjusted AS (
  SELECT fund_code, resolved_code, start_date, end_date,
         COALESCE(nav_s, par) AS start_nav, COALESCE(nav_e, par) AS end_nav,
         COALESCE(fac_s, 1.0) AS start_factor, COALESCE(fac_e, 1.0) AS end_factor,
         COALESCE(nav_s, par) * COALESCE(fac_s, 1.0) AS start_value,
         COALESCE(nav_e, par) * COALESCE(fac_e, 1.0) AS end_value,
         nav_s IS NULL AS start_from_par, nav_e IS NULL AS end_from_par, par
  FROM s4
),
returns AS (
  SELECT fund_code, resolved_code, start_date, end_date, start_value, end_value,
         CASE WHEN start_value = 0 THEN NULL ELSE end_value / start_value - 1 END AS cumulative_return
  FROM adjusted
)
"""

FUND_UNIVERSE_SQL = "WITH " + _CHAIN + "SELECT market_code, fund_code FROM universe"

RESOLVE_CODE_SQL = "WITH " + _CHAIN + "SELECT market_code, fund_code, resolved_code, swapped FROM resolved"

FUND_RETURN_WINDOW_SQL = "WITH " + _CHAIN + "SELECT fund_code, resolved_code, start_date, end_date FROM win"

FUND_ADJUSTED_NAV_SQL = ("WITH " + _CHAIN + "SELECT fund_code, resolved_code, start_date, end_date, "
                         "start_value, end_value FROM adjusted")

FUND_TRAILING_RETURN_SQL = "WITH " + _CHAIN + "SELECT * FROM returns"

PAR_FALLBACK_AUDIT_SQL = ("WITH " + _CHAIN +
                          "SELECT fund_code, 'start' AS side, par FROM adjusted WHERE start_from_par "
                          "UNION ALL SELECT fund_code, 'end', par FROM adjusted WHERE end_from_par")

FUND_RETURN_PUBLISH_SQL = ("WITH " + _CHAIN +
                           "SELECT CAST(fund_code AS VARCHAR) AS field, "
                           "COALESCE(CAST(cumulative_return AS VARCHAR), '') AS value FROM returns")

DROPPED_FUND_REPORT_SQL = "WITH " + _CHAIN + """
, funds AS (SELECT DISTINCT inner_code AS fund_code FROM fund_basic),
f AS (
  SELECT fu.fund_code, s.related_code AS market_code,
         EXISTS (SELECT 1 FROM fund_archives a WHERE a.inner_code = s.related_code) AS has_archive,
         EXISTS (SELECT 1 FROM fund_archives a WHERE a.inner_code = s.related_code
                 AND a.fund_type IS NOT NULL AND a.fund_type <> '1109') AS type_ok,
         EXISTS (SELECT 1 FROM fund_attach a WHERE a.inner_code = s.related_code
                 AND a.type_code IS NOT NULL AND a.type_code <> '55') AS tag_ok,
         i.inception, r.code IS NOT NULL AS linked, r.related_min
  FROM funds fu
  LEFT JOIN security_main s ON s.inner_code = fu.fund_code
  LEFT JOIN inception i ON i.code = s.related_code
  LEFT JOIN rel r ON r.code = s.related_code
),
g AS (
  SELECT *, CASE WHEN inception IS NULL AND linked THEN related_min ELSE market_code END AS rc FROM f
)
SELECT fund_code,
  CASE WHEN market_code IS NULL THEN 'no_security'
       WHEN NOT has_archive THEN 'no_archive'
       WHEN NOT type_ok THEN 'excluded_type'
       WHEN NOT tag_ok THEN 'no_attach'
       WHEN inception IS NULL AND linked AND related_min IS NULL THEN 'unresolved'
       WHEN NOT EXISTS (SELECT 1 FROM net_value n WHERE n.inner_code = rc AND n.end_date IS NOT NULL)
            THEN 'no_nav'
       WHEN NOT EXISTS (SELECT 1 FROM issue_listing l WHERE l.inner_code = rc) THEN 'no_par'
  END AS reason
FROM g
WHERE fund_code NOT IN (SELECT fund_code FROM adjusted)
"""

MULTI_HORIZON_RETURNS_SQL = "WITH " + _CHAIN + """,
h AS (SELECT unnest([1, 3, 6, 12, 36]) AS months),
mw AS (
  SELECT rs.fund_code, rs.resolved_code, h.months, l.end_date, p.par,
         CASE WHEN i.inception IS NOT NULL AND i.inception > CAST(l.end_date - to_months(h.months) AS DATE)
              THEN i.inception ELSE CAST(l.end_date - to_months(h.months) AS DATE) END AS start_date
  FROM resolved rs JOIN last_dated l ON l.code = rs.resolved_code JOIN par p ON p.code = rs.resolved_code
  LEFT JOIN inception i ON i.code = rs.resolved_code CROSS JOIN h
),
m1 AS (SELECT mw.*, o.nv AS nav_s FROM mw ASOF LEFT JOIN nav_obs o ON o.code = mw.resolved_code AND mw.start_date >= o.d),
m2 AS (SELECT m1.*, o.nv AS nav_e FROM m1 ASOF LEFT JOIN nav_obs o ON o.code = m1.resolved_code AND m1.end_date >= o.d),
m3 AS (SELECT m2.*, f.f AS fac_s FROM m2 ASOF LEFT JOIN fac_obs f ON f.code = m2.resolved_code AND m2.start_date >= f.d),
m4 AS (SELECT m3.*, f.f AS fac_e FROM m3 ASOF LEFT JOIN fac_obs f ON f.code = m3.resolved_code AND m3.end_date >= f.d),
mv AS (SELECT fund_code, months, start_date, end_date, COALESCE(nav_s, par) * COALESCE(fac_s, 1.0) AS sv,
              COALESCE(nav_e, par) * COALESCE(fac_e, 1.0) AS ev FROM m4)
SELECT fund_code, CAST(months AS INTEGER) AS months, start_date, end_date,
       CASE WHEN sv = 0 THEN NULL ELSE ev / sv - 1 END AS cumulative_return FROM mv
"""

FUND_RETURN_AS_OF_SQL = "WITH " + _CHAIN + """,
codes AS (SELECT DISTINCT resolved_code AS code FROM resolved),
pr AS (
  SELECT c.code, p.par, DATE '2025-12-31' AS end_date,
         CASE WHEN i.inception IS NOT NULL AND i.inception > CAST(DATE '2025-12-31' - INTERVAL 1 MONTH AS DATE)
              THEN i.inception ELSE CAST(DATE '2025-12-31' - INTERVAL 1 MONTH AS DATE) END AS start_date
  FROM codes c JOIN par p ON p.code = c.code LEFT JOIN inception i ON i.code = c.code
  WHERE EXISTS (SELECT 1 FROM net_value n WHERE n.inner_code = c.code AND n.end_date IS NOT NULL
                AND CAST(n.end_date AS DATE) <= DATE '2025-12-31')
),
a1 AS (SELECT pr.*, o.nv AS nav_s FROM pr ASOF LEFT JOIN nav_obs o ON o.code = pr.code AND least(pr.start_date, pr.end_date) >= o.d),
a2 AS (SELECT a1.*, o.nv AS nav_e FROM a1 ASOF LEFT JOIN nav_obs o ON o.code = a1.code AND a1.end_date >= o.d),
a3 AS (SELECT a2.*, f.f AS fac_s FROM a2 ASOF LEFT JOIN fac_obs f ON f.code = a2.code AND a2.start_date >= f.d),
a4 AS (SELECT a3.*, f.f AS fac_e FROM a3 ASOF LEFT JOIN fac_obs f ON f.code = a3.code AND a3.end_date >= f.d),
vals AS (SELECT code, start_date, end_date, COALESCE(nav_s, par) * COALESCE(fac_s, 1.0) AS start_value,
                COALESCE(nav_e, par) * COALESCE(fac_e, 1.0) AS end_value FROM a4)
SELECT rs.fund_code, v.start_date, v.end_date, v.start_value, v.end_value,
       CASE WHEN v.start_value = 0 THEN NULL ELSE v.end_value / v.start_value - 1 END AS cumulative_return
FROM resolved rs JOIN vals v ON v.code = rs.resolved_code
"""

FUND_RETURN_ATTRIBUTION_SQL = "WITH " + _CHAIN + """
SELECT fund_code,
       CASE WHEN start_nav = 0 THEN NULL ELSE end_nav / start_nav - 1 END AS nav_return,
       CASE WHEN start_factor = 0 THEN NULL ELSE end_factor / start_factor - 1 END AS dividend_return,
       CASE WHEN start_value = 0 THEN NULL ELSE end_value / start_value - 1 END AS cumulative_return
FROM adjusted
"""

# The same over each valuation's latest version among the clean rows: valued, positive, on a weekday, of a known code.
CLEAN_TRAILING_RETURN_SQL = """
WITH net_value AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY inner_code, end_date ORDER BY update_time DESC, insert_time DESC, id DESC) AS place
    FROM main.net_value
    WHERE unit_nv > 0 AND dayofweek(CAST(end_date AS DATE)) BETWEEN 1 AND 5
      AND (inner_code IN (SELECT inner_code FROM fund_archives)
           OR inner_code IN (SELECT related_inner_code FROM code_relationship WHERE related_inner_code IS NOT NULL)))
  WHERE place = 1),
""" + _CHAIN + "SELECT * FROM returns"
