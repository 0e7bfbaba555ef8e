"""Every job with a reference statement equals it on the small and the odd tables.

The odd tables carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import math

import duckdb
import pytest

from seriesmend.catalog import (
    jobs,
    jobs_sql,
    lines,
    lines_sql,
    meters,
    meters_sql,
    planning,
    planning_sql,
    readings,
    readings_sql,
)

CASES = {
    "dedup_first": (readings.dedup_first, readings_sql.DEDUP_FIRST_SQL),
    "parse_values": (readings.parse_values, readings_sql.PARSE_VALUES_SQL),
    "clean_readings": (readings.clean_readings, readings_sql.CLEAN_READINGS_SQL),
    "duplicate_conflicts": (readings.duplicate_conflicts, readings_sql.DUPLICATE_CONFLICTS_SQL),
    "curate_readings_previous": (readings.curate_readings_previous, readings_sql.CURATE_READINGS_PREVIOUS_SQL),
    "curate_readings_linear": (readings.curate_readings_linear, readings_sql.CURATE_READINGS_LINEAR_SQL),
    "curate_readings_constant": (readings.curate_readings_constant, readings_sql.CURATE_READINGS_CONSTANT_SQL),
    "merge_clean_readings": (readings.merge_clean_readings, readings_sql.CLEAN_READINGS_SQL),
    "recurate_touched_series": (readings.recurate_touched_series, readings_sql.CURATE_READINGS_LINEAR_SQL),
    "fill_constant": (readings.fill_constant, readings_sql.FILL_CONSTANT_SQL),
    "fill_previous": (readings.fill_previous, readings_sql.FILL_PREVIOUS_SQL),
    "fill_linear": (readings.fill_linear, readings_sql.FILL_LINEAR_SQL),
    "fill_leading": (readings.fill_leading, readings_sql.FILL_LEADING_SQL),
    "fill_trailing": (readings.fill_trailing, readings_sql.FILL_TRAILING_SQL),
    "fill_all_invalid": (readings.fill_all_invalid, readings_sql.FILL_ALL_INVALID_SQL),
    "find_gaps": (readings.find_gaps, readings_sql.FIND_GAPS_SQL),
    "gap_counts_by_series": (readings.gap_counts_by_series, readings_sql.GAP_COUNTS_BY_SERIES_SQL),
    "reading_gaps_report": (readings.reading_gaps_report, readings_sql.READING_GAPS_REPORT_SQL),
    "curate_daily_truncated": (readings.curate_daily_truncated, readings_sql.CURATE_DAILY_TRUNCATED_SQL),
    "curate_readings_daily_raw": (readings.curate_readings_daily_raw, readings_sql.CURATE_READINGS_DAILY_RAW_SQL),
    "late_arrival_profile": (readings.late_arrival_profile, readings_sql.LATE_ARRIVAL_PROFILE_SQL),
    "stuck_sensors": (readings.stuck_sensors, readings_sql.STUCK_SENSORS_SQL),
    "device_outages": (readings.device_outages, readings_sql.DEVICE_OUTAGES_SQL),
    "device_spellings": (lines.device_spellings, lines_sql.DEVICE_SPELLINGS_SQL),
    "scan_delimited": (lines.scan_delimited, lines_sql.SCAN_DELIMITED_SQL),
    "project_keys": (lines.project_keys, lines_sql.PROJECT_KEYS_SQL),
    "project_keys_shipped": (lines.project_keys_shipped, lines_sql.PROJECT_KEYS_SHIPPED_SQL),
    "reject_malformed": (lines.reject_malformed, lines_sql.REJECT_MALFORMED_SQL),
    "rejects_by_file": (lines.rejects_by_file, lines_sql.REJECTS_BY_FILE_SQL),
    "filter_long_lines": (lines.filter_long_lines, lines_sql.FILTER_LONG_LINES_SQL),
    "rewrite_fields": (lines.rewrite_fields, lines_sql.REWRITE_FIELDS_SQL),
    "ingest_reading_lines": (lines.ingest_reading_lines, lines_sql.INGEST_READING_LINES_SQL),
    "dedup_lines": (lines.dedup_lines, lines_sql.DEDUP_LINES_SQL),
    "curate_lines_linear": (lines.curate_lines_linear, lines_sql.CURATE_LINES_LINEAR_SQL),
    "range_boundaries": (planning.range_boundaries, planning_sql.RANGE_BOUNDARIES_SQL),
    "assign_ranges": (planning.assign_ranges, planning_sql.ASSIGN_RANGES_SQL),
    "range_row_counts": (planning.range_row_counts, planning_sql.RANGE_ROW_COUNTS_SQL),
    "sort_by_device": (planning.sort_by_device, planning_sql.SORT_BY_DEVICE_SQL),
    "sort_by_sensor": (planning.sort_by_sensor, planning_sql.SORT_BY_SENSOR_SQL),
    "sample_head": (planning.sample_head, planning_sql.SAMPLE_HEAD_SQL),
    "sample_interval": (planning.sample_interval, planning_sql.SAMPLE_INTERVAL_SQL),
    "sample_random": (planning.sample_random, planning_sql.SAMPLE_RANDOM_SQL),
    "plan_device_ranges": (planning.plan_device_ranges, planning_sql.PLAN_DEVICE_RANGES_SQL),
    "plan_ranges_random": (planning.plan_ranges_random, planning_sql.PLAN_RANGES_RANDOM_SQL),
    "plan_ranges_interval": (planning.plan_ranges_interval, planning_sql.PLAN_RANGES_INTERVAL_SQL),
    "parse_local_timestamps": (meters.parse_local_timestamps, meters_sql.PARSE_LOCAL_TIMESTAMPS_SQL),
    "curate_daily_meters": (meters.curate_daily_meters, meters_sql.CURATE_DAILY_METERS_SQL),
    "run_default_job": (jobs.run_default_job, jobs_sql.RUN_DEFAULT_JOB_SQL),
    "run_shipped_job": (jobs.run_shipped_job, jobs_sql.RUN_SHIPPED_JOB_SQL),
    "run_shipped_job_filled": (jobs.run_shipped_job_filled, jobs_sql.RUN_SHIPPED_JOB_FILLED_SQL),
    "sink_readings_csv": (jobs.sink_readings_csv, jobs_sql.SINK_READINGS_CSV_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(float(v))
    if hasattr(v, "timestamp"):
        return round(v.timestamp() * 1e6)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("readings", "reading_lines", "daily_values", "outlet_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    cols = got.columns
    want = _duck(folder).execute("SELECT " + ", ".join(f'"{c}"' for c in cols) + f" FROM ({sql})").fetchall()
    assert _rows(got.collect()) == _rows(want)
