"""DuckDB statements that state what the line jobs return."""

from __future__ import annotations

from seriesmend.catalog.readings_sql import curate_sql, float32_sql

_TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def scanned_sql(prefix: str | None = None) -> str:
    where = f"AND starts_with(file_path, '{prefix}')" if prefix else ""
    return rf"""
SELECT * FROM (
  SELECT line_id, file_path, line_no, regexp_replace(line, '\r$', '') AS line, received_at
  FROM reading_lines WHERE line_no <> 1 {where}
) WHERE NOT regexp_matches(line, '^[\x00-\x20]*$')
"""


def parsed_sql(prefix: str, device: int, sensor: int, ts: int, value: int) -> str:
    need = max(device, sensor, ts) + 1
    pat = "'^[+-]?[0-9]+$'"
    return f"""
SELECT *, CASE WHEN len(f) < {need} THEN 'missing_field' WHEN sensor_id IS NULL THEN 'bad_sensor'
  WHEN ts_ms IS NULL THEN 'bad_timestamp' END AS reason
FROM (
  SELECT *, {_TRIM.format(c=f'f[{device + 1}]')} AS device_id,
    CASE WHEN regexp_matches(f[{sensor + 1}], {pat}) THEN TRY_CAST(f[{sensor + 1}] AS INTEGER) END AS sensor_id,
    CASE WHEN regexp_matches(f[{ts + 1}], {pat}) THEN TRY_CAST(f[{ts + 1}] AS BIGINT) END AS ts_ms,
    f[{value + 1}] AS value_text
  FROM (SELECT *, string_split(line, ',') AS f FROM ({scanned_sql(prefix)}))
)
"""


_MINUTE = parsed_sql("landing/minute/", 0, 1, 2, 3)
_DAILY = parsed_sql("landing/daily/", 0, 1, 3, 2)

SCAN_DELIMITED_SQL = f"SELECT file_path, line_no, line FROM ({scanned_sql()})"
PROJECT_KEYS_SQL = f"SELECT file_path, line_no, device_id, sensor_id, ts_ms, value_text FROM ({_MINUTE}) WHERE reason IS NULL"
PROJECT_KEYS_SHIPPED_SQL = (
    f"SELECT file_path, line_no, device_id, sensor_id, ts_ms, value_text FROM ({_DAILY}) WHERE reason IS NULL"
)
REJECT_MALFORMED_SQL = f"SELECT file_path, line_no, line, reason FROM ({_MINUTE}) WHERE reason IS NOT NULL"
REJECTS_BY_FILE_SQL = f"SELECT file_path, reason, count(*) AS rejected FROM ({REJECT_MALFORMED_SQL}) GROUP BY ALL"
FILTER_LONG_LINES_SQL = f"""
SELECT file_path, line_no, CAST(strlen(line) AS INTEGER) AS bytes FROM ({scanned_sql('landing/minute/')})
WHERE strlen(line) < 1024
"""
REWRITE_FIELDS_SQL = f"""
SELECT file_path, line_no, array_to_string(list_transform(f, lambda x, i: CASE WHEN i = 1 THEN device_id
  WHEN i = 3 THEN CAST(ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS VARCHAR) ELSE x END), ',') AS line
FROM ({_MINUTE}) WHERE reason IS NULL
"""
INGEST_READING_LINES_SQL = (
    f"SELECT line_id, received_at, device_id, sensor_id, ts_ms, value_text FROM ({_MINUTE}) WHERE reason IS NULL"
)
DEDUP_LINES_SQL = f"""
SELECT device_id, sensor_id, ts_ms, file_path, line_no, {float32_sql('value_text')} AS value
FROM ({_MINUTE}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY device_id, sensor_id, ts_ms ORDER BY received_at, file_path, line_no) = 1
"""
CURATE_LINES_LINEAR_SQL = curate_sql(f"SELECT device_id, sensor_id, ts_ms, value FROM ({DEDUP_LINES_SQL})", 60_000, "linear")

DEVICE_SPELLINGS_SQL = f"""
WITH spellings AS (
  SELECT device_id, count(*) AS lines,
    translate(regexp_replace(device_id, '^[\\x00-\\x20\\x{{a0}}\\x{{3000}}]+|[\\x00-\\x20\\x{{a0}}\\x{{3000}}]+$', '', 'g'),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
  FROM ({PROJECT_KEYS_SQL}) GROUP BY device_id)
SELECT device_id, first_value(device_id) OVER (PARTITION BY plain ORDER BY lines DESC, device_id) AS keep_id, lines
FROM spellings QUALIFY count(*) OVER (PARTITION BY plain) > 1
"""

_HEADER_NAMES = ("device_id", "sensor_id", "timestamp", "value")
IMPORT_MIXED_FEEDS_SQL = rf"""
WITH lines AS (
  SELECT * FROM (SELECT file_path, line_no, received_at, regexp_replace(line, '\r$', '') AS line FROM reading_lines)
  WHERE NOT regexp_matches(line, '^[\x00-\x20]*$')
), names AS (
  SELECT file_path, list_transform(string_split(line, ','), lambda x:
    translate({_TRIM.format(c='x')}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS n FROM lines WHERE line_no = 1
), heads AS (
  SELECT DISTINCT file_path, {', '.join(f"list_position(n, '{name}') AS p{i}" for i, name in enumerate(_HEADER_NAMES))} FROM names
  WHERE {' AND '.join(f"len(list_filter(n, lambda x: x = '{name}')) = 1" for name in _HEADER_NAMES)}
), split AS (
  SELECT file_path, line_no, received_at, string_split(line, ',') AS f, coalesce(p0, 1) AS d, coalesce(p1, 2) AS s,
    coalesce(p2, CASE WHEN starts_with(file_path, 'landing/daily/') THEN 4 ELSE 3 END) AS t,
    coalesce(p3, CASE WHEN starts_with(file_path, 'landing/daily/') THEN 3 ELSE 4 END) AS v
  FROM lines LEFT JOIN heads USING (file_path) WHERE line_no > 1 OR p0 IS NULL
), parsed AS (
  SELECT *, {_TRIM.format(c='f[d]')} AS device_id, f[v] AS value_text,
    CASE WHEN regexp_matches(f[s], '^[+-]?[0-9]+$') THEN TRY_CAST(f[s] AS INTEGER) END AS sensor_id,
    CASE WHEN regexp_matches(f[t], '^[+-]?[0-9]+$') THEN TRY_CAST(f[t] AS BIGINT) END AS ts_ms
  FROM split
)
SELECT device_id, sensor_id, ts_ms, {float32_sql('value_text')} AS value, file_path, line_no FROM parsed
WHERE device_id IS NOT NULL AND sensor_id IS NOT NULL AND ts_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, sensor_id, ts_ms ORDER BY received_at, file_path, line_no) = 1
"""
