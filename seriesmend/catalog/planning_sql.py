"""DuckDB statements that state what the planning and ordering jobs return."""

from __future__ import annotations

from seriesmend.catalog.lines_sql import PROJECT_KEYS_SQL
from seriesmend.catalog.readings_sql import CLEAN_READINGS_SQL


def cuts_sql(source: str, ranges: int = 16) -> str:
    """Distinct equi-depth cut points over the device_id rows of ``source``."""
    return f"""
WITH s AS (SELECT device_id, row_number() OVER (ORDER BY device_id) - 1 AS idx FROM ({source})),
n AS (SELECT count(*) AS n FROM ({source})),
c AS (
  SELECT DISTINCT s.device_id AS cut FROM s, n, range(1, {ranges}) r(i)
  WHERE s.idx = least((2 * n.n * r.i + {ranges}) // {2 * ranges}, n.n - 1)
)
SELECT cut, CAST(row_number() OVER (ORDER BY cut) AS INTEGER) AS range_no FROM c
"""


RANGE_BOUNDARIES_SQL = cuts_sql("SELECT device_id FROM readings")

ASSIGN_RANGES_SQL = f"""
WITH cuts AS ({RANGE_BOUNDARIES_SQL})
SELECT seq, device_id, CAST((SELECT count(*) FROM cuts WHERE cut <= r.device_id) AS INTEGER) AS range_id
FROM readings r
"""

RANGE_ROW_COUNTS_SQL = f"""
WITH cuts AS ({RANGE_BOUNDARIES_SQL}),
a AS (SELECT device_id, (SELECT count(*) FROM cuts WHERE cut <= r.device_id) AS range_id FROM readings r),
ids AS (SELECT unnest(generate_series(0, (SELECT count(*) FROM cuts))) AS range_id)
SELECT CAST(ids.range_id AS INTEGER) AS range_id, count(a.device_id) AS rows, count(DISTINCT a.device_id) AS devices
FROM ids LEFT JOIN a ON a.range_id = ids.range_id GROUP BY ids.range_id
"""

SORT_BY_DEVICE_SQL = f"""
SELECT device_id, sensor_id, ts_ms, value, row_number() OVER (ORDER BY device_id, sensor_id, ts_ms) - 1 AS pos
FROM ({CLEAN_READINGS_SQL})
"""

SORT_BY_SENSOR_SQL = f"""
SELECT device_id, sensor_id, ts_ms, value, row_number() OVER (ORDER BY sensor_id, device_id, ts_ms) - 1 AS pos
FROM ({CLEAN_READINGS_SQL})
"""

SAMPLE_RANDOM_SQL = """
SELECT seq, device_id, h FROM (
  SELECT seq, device_id,
    CAST(CAST(('0x' || substr(md5('42:' || CAST(seq AS VARCHAR)), 1, 8)) AS UBIGINT) AS DOUBLE) / 4294967296.0 AS h
  FROM readings
) WHERE h <= 0.1 ORDER BY h, seq LIMIT 10000
"""


def head_sql(n: str, files: int = 10) -> str:
    """Head sample by the recursive rule: take_i = min(T_(i-1) + size_i, (i+1)*q) - T_(i-1)."""
    return f"""
WITH RECURSIVE pk AS ({PROJECT_KEYS_SQL}),
g AS (
  SELECT file_path, size, row_number() OVER (ORDER BY file_path) - 1 AS i, count(*) OVER () AS gg
  FROM (SELECT file_path, count(*) AS size FROM pk GROUP BY file_path ORDER BY file_path LIMIT {files})
),
t(i, file_path, total, take) AS (
  SELECT i, file_path, least(size, {n} // gg), least(size, {n} // gg) FROM g WHERE i = 0
  UNION ALL
  SELECT g.i, g.file_path, least(t.total + g.size, (g.i + 1) * ({n} // g.gg)),
    least(t.total + g.size, (g.i + 1) * ({n} // g.gg)) - t.total
  FROM t JOIN g ON g.i = t.i + 1
)
SELECT pk.file_path, pk.line_no, pk.device_id
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS rn FROM pk) pk
JOIN t ON t.file_path = pk.file_path WHERE pk.rn <= t.take
"""


SAMPLE_HEAD_SQL = head_sql("1000")

SAMPLE_INTERVAL_SQL = f"""
WITH pk AS ({PROJECT_KEYS_SQL}),
f AS (SELECT DISTINCT file_path FROM pk ORDER BY file_path LIMIT 10),
r AS (SELECT pk.file_path, pk.line_no, pk.device_id, row_number() OVER (ORDER BY pk.file_path, pk.line_no) AS r
      FROM pk JOIN f ON f.file_path = pk.file_path)
SELECT file_path, line_no, device_id, r FROM r
WHERE ceil(r * CAST(0.1 AS DECIMAL(18, 1))) > ceil((r - 1) * CAST(0.1 AS DECIMAL(18, 1)))
"""

PLAN_DEVICE_RANGES_SQL = cuts_sql(head_sql(f"(SELECT count(DISTINCT file_path) FROM ({PROJECT_KEYS_SQL}))"))
PLAN_RANGES_RANDOM_SQL = cuts_sql(SAMPLE_RANDOM_SQL)
PLAN_RANGES_INTERVAL_SQL = cuts_sql(SAMPLE_INTERVAL_SQL)
