"""Reference SQL (DuckDB dialect) for the publishing jobs of :mod:`fundlens.plans.publish`."""

NAV_ROW_COUNT_PAIRS_SQL = """
SELECT CAST(inner_code AS VARCHAR) AS field, CAST(count(*) AS VARCHAR) AS value FROM net_value GROUP BY inner_code
"""

NULL_VALUE_COUNT_LINES_SQL = """
SELECT '(' || inner_code || ',' || count(*) FILTER (WHERE unit_nv IS NULL) || ')' AS line
FROM net_value GROUP BY inner_code
"""

NAV_HISTORY_PARTITIONS_SQL = """
SELECT CAST(year(end_date) AS INTEGER) AS year, CAST(month(end_date) AS INTEGER) AS month, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM net_value WHERE end_date IS NOT NULL) GROUP BY 1, 2
"""

MERGED_NAV_SQL = """
SELECT inner_code, end_date, id, unit_nv, accumulated_nv, update_time FROM (
  SELECT *, row_number() OVER (PARTITION BY inner_code, end_date
                               ORDER BY update_time DESC, insert_time DESC, id DESC) AS rn
  FROM net_value WHERE end_date IS NOT NULL AND unit_nv IS NOT NULL)
WHERE rn = 1
"""
