"""Plan checks: no Python in the hot path, pruned and pushed-down scans."""

from __future__ import annotations

from seriesmend.catalog import lines, readings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_runs_without_python(spark, sf001):
    plan = _plan(readings.curate_readings_linear(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Generate" in plan and "Window" in plan


def test_readings_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(readings.clean_readings(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "unit" not in scan and "received_at" not in scan


def test_feed_prefix_reaches_the_scan(spark, sf001):
    plan = _plan(lines.project_keys(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "StringStartsWith(file_path" in scan.split("PushedFilters")[1]
