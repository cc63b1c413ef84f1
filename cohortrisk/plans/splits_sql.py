"""Split sizes and class weights restated in SQL (DuckDB dialect).

Membership of a split is random, so only its sizes have a SQL statement:
ceil(f * n) rows, the floor of each label's share, leftovers by largest
remainder with ties to label 0, all in integer arithmetic.
"""

from __future__ import annotations

from cohortrisk.plans.records_sql import ENCODED


def _holdout(src: str, name: str, num: int, den: int) -> str:
    """CTE ``name``(label, n, h): per-label holdout sizes of fraction num/den over ``src``(label, n)."""
    return f"""{name}_t AS (
  SELECT sum(n) AS total, CAST(ceil(sum(n) * {num} / {den}) AS BIGINT) AS h FROM {src}
), {name}_f AS (
  SELECT s.label, s.n, t.total, t.h,
         CASE WHEN t.total = 0 THEN 0 ELSE (t.h * s.n) // t.total END AS fl,
         CASE WHEN t.total = 0 THEN 0 ELSE (t.h * s.n) % t.total END AS rem
  FROM {src} s, {name}_t t
), {name}_r AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, label ASC) AS rk,
         h - sum(fl) OVER () AS leftover
  FROM {name}_f
), {name} AS (
  SELECT label, n, CAST(fl + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS BIGINT) AS h FROM {name}_r
)"""


_COUNTS = f"""{ENCODED}, counts AS (
  SELECT l.label, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM (VALUES (0), (1)) l(label)
  LEFT JOIN (SELECT label, count(*) AS n FROM encoded GROUP BY label) c ON c.label = l.label
), {_holdout('counts', 'test', 1, 5)}, rest AS (
  SELECT label, n - h AS n FROM test
), {_holdout('rest', 'val', 1, 4)}"""

SPLIT_SIZES = f"""
WITH {_COUNTS}, nested AS (
  SELECT sum(n) AS m, CAST(ceil(sum(n) / 5) AS BIGINT) AS v FROM rest
)
SELECT '80_20' AS scheme, 'test' AS split, CAST(label AS INTEGER) AS label, h AS rows FROM test
UNION ALL SELECT '80_20', 'train', label, n - h FROM test
UNION ALL SELECT '60_20_20', 'test', label, h FROM test
UNION ALL SELECT '60_20_20', 'validation', label, h FROM val
UNION ALL SELECT '60_20_20', 'train', label, n - h FROM val
UNION ALL SELECT '64_16_20', 'test', label, h FROM test
UNION ALL SELECT '64_16_20', 'validation', NULL, v FROM nested
UNION ALL SELECT '64_16_20', 'train', NULL, m - v FROM nested
"""

CLASS_WEIGHTS = f"""
WITH {_COUNTS}, train AS (
  SELECT label, n - h AS rows FROM val WHERE n - h > 0
)
SELECT CAST(label AS INTEGER) AS label, CAST(rows AS BIGINT) AS rows,
       CAST(sum(rows) OVER () AS DOUBLE) / (count(*) OVER () * rows) AS weight
FROM train
"""
