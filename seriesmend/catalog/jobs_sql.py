"""DuckDB statements that state what the whole jobs return."""

from __future__ import annotations

from seriesmend.catalog.lines_sql import parsed_sql
from seriesmend.catalog.readings_sql import CLEAN_READINGS_SQL, curate_sql, float32_sql


def _first(prefix: str, layout: tuple[int, int, int, int]) -> str:
    return f"""
SELECT device_id, sensor_id, ts_ms, {float32_sql('value_text')} AS value FROM ({parsed_sql(prefix, *layout)})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY device_id, sensor_id, ts_ms ORDER BY received_at, file_path, line_no) = 1
"""


_MINUTE = _first("landing/minute/", (0, 1, 2, 3))
_DAILY = _first("landing/daily/", (0, 1, 3, 2))

RUN_DEFAULT_JOB_SQL = (
    f"SELECT device_id, sensor_id, ts_ms AS timestamp, value FROM ({curate_sql(_MINUTE, 60_000, 'previous')})"
)
RUN_SHIPPED_JOB_SQL = f"SELECT device_id, sensor_id, ts_ms AS timestamp, value FROM ({_DAILY})"
RUN_SHIPPED_JOB_FILLED_SQL = (
    f"SELECT device_id, sensor_id, ts_ms AS timestamp, value FROM ({curate_sql(_DAILY, 86_400_000, 'linear')})"
)
SINK_READINGS_CSV_SQL = f"SELECT device_id, sensor_id, ts_ms AS timestamp, value FROM ({CLEAN_READINGS_SQL})"
