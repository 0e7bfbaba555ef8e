"""DuckDB statements that state what the readings jobs return.

They run over views named after the tables and serve as an independent check
of the Spark plans: same rules, written as plain window SQL.
"""

from __future__ import annotations

# Trimmed text, the decimal pattern and the special spellings of a valid value.
_TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def float32_sql(c: str) -> str:
    """SQL for a value's float32, or NULL when invalid."""
    t = _TRIM.format(c=c)
    return (
        f"CASE WHEN regexp_matches({t}, {_DECIMAL}) THEN TRY_CAST({t} AS FLOAT) "
        f"WHEN {t} = 'NaN' THEN CAST('NaN' AS FLOAT) "
        f"WHEN {t} IN ('Infinity', '+Infinity') THEN CAST('Infinity' AS FLOAT) "
        f"WHEN {t} = '-Infinity' THEN CAST('-Infinity' AS FLOAT) END"
    )


def valid_sql(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"COALESCE(regexp_matches({t}, {_DECIMAL}) OR {t} IN ('NaN', 'Infinity', '+Infinity', '-Infinity'), false)"


PARSE_VALUES_SQL = f"SELECT seq, {valid_sql('raw_value')} AS valid, {float32_sql('raw_value')} AS value FROM readings"

DEDUP_FIRST_SQL = """
SELECT device_id, sensor_id, ts_ms, seq, raw_value FROM readings
QUALIFY row_number() OVER (PARTITION BY device_id, sensor_id, ts_ms ORDER BY seq) = 1
"""

CLEAN_READINGS_SQL = f"""
SELECT device_id, sensor_id, ts_ms, {float32_sql('raw_value')} AS value FROM readings
QUALIFY row_number() OVER (PARTITION BY device_id, sensor_id, ts_ms ORDER BY seq) = 1
"""

DUPLICATE_CONFLICTS_SQL = f"""
WITH p AS (
  SELECT device_id, sensor_id, ts_ms, seq, {float32_sql('raw_value')} AS v FROM readings
), t AS (
  SELECT *, CASE WHEN v IS NULL THEN 'invalid' WHEN isnan(v) THEN 'nan' WHEN v = 0 THEN '0' ELSE CAST(CAST(v AS DOUBLE) AS VARCHAR) END AS tok FROM p
)
SELECT device_id, sensor_id, ts_ms, count(*) AS copies, min(seq) AS kept_seq, count(DISTINCT tok) > 1 AS conflict
FROM t GROUP BY device_id, sensor_id, ts_ms HAVING count(*) >= 2
"""


def _linear(v0: str, v1: str, k: str, n: str) -> str:
    q = f"CAST(CAST(CAST({v1} - {v0} AS FLOAT) AS DOUBLE) / CAST(CAST({n} + 1 AS FLOAT) AS DOUBLE) AS FLOAT)"
    return f"CAST({v0} + CAST({q} * CAST({k} AS FLOAT) AS FLOAT) AS FLOAT)"


def gap_rows_sql(clean: str, step_ms: int | str) -> str:
    """Per deduplicated row: the gap it closes (kind, t0, v0, v1, n). ``step_ms`` may name a column."""
    return f"""
WITH d AS ({clean}),
w AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN ts_ms END IGNORE NULLS) OVER (
      PARTITION BY device_id, sensor_id ORDER BY ts_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt,
    last_value(value IGNORE NULLS) OVER (
      PARTITION BY device_id, sensor_id ORDER BY ts_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv,
    min(ts_ms) OVER (PARTITION BY device_id, sensor_id) AS first_ts,
    lead(ts_ms) OVER (PARTITION BY device_id, sensor_id ORDER BY ts_ms) AS nxt
  FROM d
),
k AS (
  SELECT *, CASE
    WHEN value IS NOT NULL AND pt IS NOT NULL THEN 'interior'
    WHEN value IS NOT NULL AND ts_ms > first_ts THEN 'leading'
    WHEN value IS NULL AND nxt IS NULL AND pt IS NOT NULL THEN 'trailing'
    WHEN value IS NULL AND nxt IS NULL AND ts_ms > first_ts THEN 'all_invalid' END AS kind
  FROM w
),
g AS (
  SELECT *, CASE WHEN kind IN ('interior', 'trailing') THEN pt ELSE first_ts END AS t0,
    CASE WHEN kind IN ('interior', 'trailing') THEN pv END AS v0,
    CASE WHEN kind IN ('interior', 'leading') THEN value END AS v1
  FROM k
)
SELECT *, greatest(CASE kind
    WHEN 'interior' THEN (ts_ms - t0) // {step_ms} - 1
    WHEN 'all_invalid' THEN (ts_ms - t0) // {step_ms} + 1
    ELSE (ts_ms - t0) // {step_ms} END, 0) AS n
FROM g
"""


def curate_sql(
    clean: str,
    step_ms: int | str,
    method: str,
    constant: float = 1.0,
    kinds: tuple[str, ...] = ("interior", "leading", "trailing", "all_invalid"),
    extra: str = "",
) -> str:
    """Observed valid rows plus the rows each selected gap kind adds."""
    c = f"CAST({constant} AS FLOAT)"
    if method == "constant":
        interior, leading, trailing = c, c, c
    elif method == "previous":
        interior, leading, trailing = "v0", "v1", "v0"
    elif method == "linear":
        interior, leading, trailing = _linear("v0", "v1", "k", "n"), "v1", "v0"
    else:
        raise ValueError(method)
    kind_list = ", ".join(f"'{k}'" for k in kinds)
    return f"""
WITH a AS ({gap_rows_sql(clean, step_ms)}),
f AS (
  SELECT *, unnest(generate_series(1, n)) AS i FROM a WHERE kind IN ({kind_list}) AND n > 0
),
e AS (
  SELECT *, CASE WHEN kind IN ('leading', 'all_invalid') THEN i - 1 ELSE i END AS k FROM f
)
SELECT device_id, sensor_id, ts_ms, value, 'observed' AS origin{extra} FROM a WHERE value IS NOT NULL
UNION ALL
SELECT device_id, sensor_id, t0 + k * {step_ms} AS ts_ms,
  CAST(CASE kind WHEN 'interior' THEN {interior} WHEN 'leading' THEN {leading}
    WHEN 'trailing' THEN {trailing} ELSE {c} END AS FLOAT) AS value, kind AS origin{extra}
FROM e
"""


QUARTER_HOUR_MS = 900_000
DAY_MS = 86_400_000
_CLEAN = CLEAN_READINGS_SQL

CURATE_READINGS_PREVIOUS_SQL = curate_sql(_CLEAN, QUARTER_HOUR_MS, "previous")
CURATE_READINGS_LINEAR_SQL = curate_sql(_CLEAN, QUARTER_HOUR_MS, "linear")
CURATE_READINGS_CONSTANT_SQL = curate_sql(_CLEAN, QUARTER_HOUR_MS, "constant")
FILL_CONSTANT_SQL = curate_sql(_CLEAN, QUARTER_HOUR_MS, "constant", kinds=("interior",))
FILL_PREVIOUS_SQL = curate_sql(_CLEAN, QUARTER_HOUR_MS, "previous", kinds=("interior",))
FILL_LINEAR_SQL = curate_sql(_CLEAN, QUARTER_HOUR_MS, "linear", kinds=("interior",))
FILL_LEADING_SQL = curate_sql(_CLEAN, QUARTER_HOUR_MS, "previous", kinds=("leading",))
FILL_TRAILING_SQL = curate_sql(_CLEAN, QUARTER_HOUR_MS, "previous", kinds=("trailing",))
FILL_ALL_INVALID_SQL = (
    "SELECT * FROM (" + curate_sql(_CLEAN, QUARTER_HOUR_MS, "previous", kinds=("all_invalid",)) + ") WHERE origin = 'all_invalid'"
)

CURATE_DAILY_TRUNCATED_SQL = curate_sql(
    f"""SELECT device_id, sensor_id, ts_ms, {float32_sql('raw_value')} AS value FROM
    (SELECT device_id, sensor_id, ts_ms - (ts_ms % {DAY_MS} + {DAY_MS}) % {DAY_MS} AS ts_ms, seq, raw_value FROM readings)
    QUALIFY row_number() OVER (PARTITION BY device_id, sensor_id, ts_ms ORDER BY seq) = 1""",
    DAY_MS,
    "linear",
)
CURATE_READINGS_DAILY_RAW_SQL = curate_sql(_CLEAN, DAY_MS, "linear")

FIND_GAPS_SQL = f"""
SELECT device_id, sensor_id, kind, t0, ts_ms AS t1, CAST(v0 AS FLOAT) AS v0, CAST(v1 AS FLOAT) AS v1, CAST(n AS BIGINT) AS n
FROM ({gap_rows_sql(_CLEAN, QUARTER_HOUR_MS)}) WHERE kind IS NOT NULL AND n > 0
"""

GAP_COUNTS_BY_SERIES_SQL = f"""
SELECT device_id, sensor_id,
  CAST(count(value) AS BIGINT) AS observed,
  CAST(coalesce(sum(CASE WHEN kind = 'interior' THEN n END), 0) AS BIGINT) AS interior,
  CAST(coalesce(sum(CASE WHEN kind = 'leading' THEN n END), 0) AS BIGINT) AS leading,
  CAST(coalesce(sum(CASE WHEN kind = 'trailing' THEN n END), 0) AS BIGINT) AS trailing,
  CAST(coalesce(sum(CASE WHEN kind = 'all_invalid' THEN n END), 0) AS BIGINT) AS all_invalid
FROM ({gap_rows_sql(_CLEAN, QUARTER_HOUR_MS)}) GROUP BY device_id, sensor_id
"""

# Per device, UTC day of the closing reading and cadence (5, 15, 60 minutes).
READING_GAPS_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT device_id, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS day,
  CAST({step} AS BIGINT) AS cadence_ms,
  CAST(count(value) AS BIGINT) AS observed,
  CAST(coalesce(sum(CASE WHEN kind = 'interior' THEN n END), 0) AS BIGINT) AS interior,
  CAST(coalesce(sum(CASE WHEN kind = 'leading' THEN n END), 0) AS BIGINT) AS leading,
  CAST(coalesce(sum(CASE WHEN kind = 'trailing' THEN n END), 0) AS BIGINT) AS trailing,
  CAST(coalesce(sum(CASE WHEN kind = 'all_invalid' THEN n END), 0) AS BIGINT) AS all_invalid
FROM ({gap_rows_sql(_CLEAN, step)}) GROUP BY 1, 2, 3
"""
    for step in (300_000, 900_000, 3_600_000)
)

LATE_ARRIVAL_PROFILE_SQL = """
SELECT device_id, sensor_id, count(*) AS readings, late, late / count(*) AS late_share FROM (
  SELECT *, count(*) FILTER (epoch_us(received_at) - ts_ms * 1000 > 3600000000) OVER (PARTITION BY device_id, sensor_id) AS late
  FROM readings)
GROUP BY device_id, sensor_id, late
"""

_FINITE = f"SELECT * FROM ({CLEAN_READINGS_SQL}) WHERE isfinite(value)"

HOURLY_AVERAGES_SQL = f"""
WITH held AS (
  SELECT *, least(ts_ms + 3600000, coalesce(lead(ts_ms) OVER (PARTITION BY device_id, sensor_id ORDER BY ts_ms), ts_ms + 3600000)) AS until
  FROM ({_FINITE})
), parts AS (
  SELECT *, unnest([ts_ms // 3600000 * 3600000, ts_ms // 3600000 * 3600000 + 3600000]) AS hour_ms FROM held
), timed AS (
  SELECT *, least(until, hour_ms + 3600000) - greatest(ts_ms, hour_ms) AS ms FROM parts
)
SELECT device_id, sensor_id, hour_ms, CAST(sum(ms) AS BIGINT) AS covered_ms, sum(CAST(value AS DOUBLE) * ms) / sum(ms) AS mean_value,
  min(value) AS min_value, max(value) AS max_value
FROM timed WHERE ms > 0 GROUP BY ALL
"""

STUCK_SENSORS_SQL = f"""
WITH marked AS (
  SELECT *, CASE WHEN value = lag(value) OVER (PARTITION BY device_id, sensor_id ORDER BY ts_ms) THEN 0 ELSE 1 END AS starts
  FROM ({CLEAN_READINGS_SQL}) WHERE value IS NOT NULL
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id, sensor_id ORDER BY ts_ms) AS run FROM marked
)
SELECT device_id, sensor_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, min(value) AS value, count(*) AS readings
FROM numbered GROUP BY device_id, sensor_id, run HAVING max(ts_ms) - min(ts_ms) >= 21600000 AND count(*) >= 6
"""

DEVICE_OUTAGES_SQL = """
WITH times AS (SELECT DISTINCT device_id, ts_ms FROM readings),
silences AS (
  SELECT device_id, ts_ms AS start_ms, lead(ts_ms) OVER (PARTITION BY device_id ORDER BY ts_ms) AS end_ms FROM times
), sensors AS (
  SELECT device_id, sensor_id, min(ts_ms) AS begun, max(ts_ms) AS ended FROM readings GROUP BY ALL
)
SELECT device_id, start_ms, end_ms, count(*) AS interrupted FROM silences JOIN sensors USING (device_id)
WHERE end_ms - start_ms > 9000000 AND begun <= start_ms AND ended >= end_ms GROUP BY ALL
"""

PROFILE_SERIES_SQL = f"""
WITH s AS (
  SELECT device_id, sensor_id, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS readings, count(*) FILTER (value IS NULL) AS invalid,
    count(*) FILTER (NOT isfinite(value)) AS not_finite, count(DISTINCT value) FILTER (isfinite(value)) AS distinct_values,
    avg(CAST(value AS DOUBLE)) FILTER (isfinite(value)) AS mean, list(value ORDER BY value) FILTER (isfinite(value)) AS v
  FROM ({CLEAN_READINGS_SQL}) GROUP BY ALL
)
SELECT * EXCLUDE v, v[1] AS min_value, v[(len(v) + 3) // 4] AS lower_quartile, v[(len(v) + 1) // 2] AS median,
  v[(3 * len(v) + 3) // 4] AS upper_quartile, v[len(v)] AS max_value FROM s
"""

SPIKE_READINGS_SQL = f"""
WITH w AS (
  SELECT *, list(CAST(value AS DOUBLE)) OVER (PARTITION BY device_id, sensor_id ORDER BY ts_ms ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS near
  FROM ({_FINITE})
), m AS (SELECT *, list_aggregate(near, 'median') AS median FROM w),
s AS (SELECT *, list_aggregate(list_transform(near, lambda x: abs(x - median)), 'median') AS spread FROM m)
SELECT device_id, sensor_id, ts_ms, value, median, spread FROM s
WHERE abs(value - median) > 5 * spread AND 100 * abs(value - median) > abs(median)
"""

_OWN_CADENCE = f"""
SELECT c.*, step_ms FROM ({CLEAN_READINGS_SQL}) c LEFT JOIN (
  SELECT device_id, sensor_id, greatest(60000, (apart + 30000) // 60000 * 60000) AS step_ms FROM (
    SELECT device_id, sensor_id, lead(ts_ms) OVER (PARTITION BY device_id, sensor_id ORDER BY ts_ms) - ts_ms AS apart FROM ({CLEAN_READINGS_SQL})
  ) WHERE apart IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY device_id, sensor_id ORDER BY count(*) DESC, step_ms) = 1
) USING (device_id, sensor_id)
"""
CURATE_OWN_CADENCE_SQL = curate_sql(_OWN_CADENCE, "step_ms", "linear", extra=", step_ms")

LATEST_READINGS_SQL = f"""
SELECT device_id, sensor_id, max(ts_ms) AS latest_ms, first(value ORDER BY ts_ms DESC) AS latest_value,
  max(ts_ms) FILTER (value IS NOT NULL) AS valid_ms, first(value ORDER BY ts_ms DESC) FILTER (value IS NOT NULL) AS valid_value
FROM ({CLEAN_READINGS_SQL}) GROUP BY ALL
"""
