"""The whole job under its two standard option sets, and the readings CSV sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.catalog import table
from seriesmend.operators import records
from seriesmend.operators.dedup import clean_readings
from seriesmend.plans.job import run_job
from seriesmend.session import scratch_path
from seriesmend.sources.csv import read_readings_csv, replace_readings_csv

MINUTE_FEED = "landing/minute/"
DAILY_FEED = "landing/daily/"
MINUTE_MS = 60_000
DAY_MS = 86_400_000


def _feed(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return table(spark, data_dir, "reading_lines").filter(F.col("file_path").startswith(prefix))


def run_default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code defaults: filling on, previous value, device-first order, one-minute cadence."""
    result = run_job(
        spark,
        lines=_feed(spark, data_dir, MINUTE_FEED),
        output_path=scratch_path(spark, "default-job"),
        replace=True,
        step_ms=MINUTE_MS,
        fill=True,
        method="previous",
        order="device",
    )
    return result.read(spark)


def run_shipped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped options: daily feed, value before timestamp, filling off, sensor-first."""
    result = run_job(
        spark,
        lines=_feed(spark, data_dir, DAILY_FEED),
        output_path=scratch_path(spark, "shipped-job"),
        replace=True,
        layout=records.SHIPPED_LAYOUT,
        step_ms=DAY_MS,
        fill=False,
        order="sensor",
    )
    return result.read(spark)


def run_shipped_job_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped daily job with linear filling at one day."""
    result = run_job(
        spark,
        lines=_feed(spark, data_dir, DAILY_FEED),
        output_path=scratch_path(spark, "shipped-job-filled"),
        replace=True,
        layout=records.SHIPPED_LAYOUT,
        step_ms=DAY_MS,
        fill=True,
        method="linear",
        order="sensor",
    )
    return result.read(spark)


def sink_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings written as CSV with a header per file, read back."""
    clean = clean_readings(table(spark, data_dir, "readings"))
    path = scratch_path(spark, "readings-csv")
    replace_readings_csv(clean.withColumnRenamed("ts_ms", "timestamp"), path)
    return read_readings_csv(spark, path)
