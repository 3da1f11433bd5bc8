"""Reference SQL (DuckDB dialect) for the code-link jobs of :mod:`fundlens.plans.codes`."""

SHARE_CLASS_FAMILIES_SQL = """
WITH RECURSIVE e AS (
  SELECT inner_code AS a, related_code AS b FROM security_main WHERE related_code IS NOT NULL
  UNION SELECT inner_code, related_inner_code FROM code_relationship WHERE related_inner_code IS NOT NULL
),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(v, r) AS (SELECT a, a FROM u UNION SELECT reach.v, u.b FROM reach JOIN u ON u.a = reach.r),
fam AS (SELECT v AS code, min(r) AS family_id FROM reach GROUP BY v)
SELECT code, family_id, count(*) OVER (PARTITION BY family_id) AS family_size FROM fam
"""

MULTI_HOP_RESOLVE_SQL = """
WITH RECURSIVE inc AS (
  SELECT inner_code AS code, max(CAST(establishment_date AS DATE)) AS inception FROM fund_archives GROUP BY 1
),
lnk AS (
  SELECT i.code, min(r.related_inner_code) AS nxt FROM inc i JOIN code_relationship r ON r.inner_code = i.code
  WHERE i.inception IS NULL AND r.related_inner_code IS NOT NULL GROUP BY 1
),
walk(start, cur, hops, seen, cyc) AS (
  SELECT code, code, 0, [code], false FROM (SELECT DISTINCT inner_code AS code FROM fund_archives)
  UNION ALL
  SELECT w.start, l.nxt, w.hops + 1, list_append(w.seen, l.nxt), list_contains(w.seen, l.nxt)
  FROM walk w JOIN lnk l ON l.code = w.cur WHERE NOT w.cyc
)
SELECT start AS inner_code, arg_max(cur, hops) AS final_code, CAST(max(hops) AS INTEGER) AS hops,
       bool_or(cyc) AS cycle
FROM walk GROUP BY start
"""
