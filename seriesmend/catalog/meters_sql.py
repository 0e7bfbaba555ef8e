"""DuckDB statements that state what the meter jobs return."""

from __future__ import annotations

from seriesmend.catalog.readings_sql import curate_sql, float32_sql

_T = r"regexp_replace(local_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_PAT = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) (上午|下午)([0-9]{1,2}):([0-9]{2}):([0-9]{2})$'"

# Local midnight of a real date plus the 24-hour clock time, minus eight hours.
PARSE_LOCAL_TIMESTAMPS_SQL = f"""
WITH p AS (
  SELECT entry_id, regexp_extract({_T}, {_PAT}, ['y', 'mo', 'd', 'ap', 'h', 'mi', 's']) AS g,
    regexp_matches({_T}, {_PAT}) AS ok
  FROM daily_values
), q AS (
  SELECT entry_id, ok,
    TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(g.y AS INTEGER), TRY_CAST(g.mo AS INTEGER), TRY_CAST(g.d AS INTEGER)) AS DATE) AS day,
    TRY_CAST(g.h AS INTEGER) AS h, TRY_CAST(g.mi AS INTEGER) AS mi, TRY_CAST(g.s AS INTEGER) AS s, g.ap AS ap
  FROM p
)
SELECT entry_id, CASE WHEN ok AND day IS NOT NULL AND h BETWEEN 1 AND 12 AND mi <= 59 AND s <= 59 THEN
  epoch_ms(CAST(day AS TIMESTAMP)) + ((CASE WHEN ap = '上午' THEN h % 12 ELSE h % 12 + 12 END) * 3600 + mi * 60 + s) * 1000
  - 8 * 3600000 END AS ts_ms
FROM q
"""

CURATE_DAILY_METERS_SQL = curate_sql(
    f"""SELECT device_id, 0 AS sensor_id, ts_ms, {float32_sql('value')} AS value FROM (
      SELECT d.device_id, p.ts_ms, d.entry_id, d.value FROM daily_values d
      JOIN ({PARSE_LOCAL_TIMESTAMPS_SQL}) p ON p.entry_id = d.entry_id WHERE p.ts_ms IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY device_id, ts_ms ORDER BY entry_id) = 1""",
    86_400_000,
    "linear",
)

METER_MONTHLY_USAGE_SQL = f"""
WITH d AS (
  SELECT *, DATE '1970-01-01' + CAST(floor((ts_ms + 28800000) / 86400000.0) AS INTEGER) AS day FROM ({CURATE_DAILY_METERS_SQL})
  WHERE origin <> 'all_invalid' AND isfinite(value)
  QUALIFY row_number() OVER (PARTITION BY device_id, day ORDER BY origin <> 'observed', ts_ms) = 1
), m AS (
  SELECT device_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(CAST(value AS DOUBLE)) AS usage,
    count(*) FILTER (origin = 'observed') AS measured_days, count(*) FILTER (origin <> 'observed') AS estimated_days
  FROM d GROUP BY ALL
)
SELECT *, day(last_day(month)) - measured_days - estimated_days AS missing_days FROM m
"""
