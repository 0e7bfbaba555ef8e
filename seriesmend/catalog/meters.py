"""Jobs over ``daily_values``: the daily meter export without sensors.

Times are local (UTC+8) text with Chinese AM/PM markers; a meter is a series
of its own (sensor 0), and the lowest entry_id of a (meter, time) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.catalog import table
from seriesmend.functions.timestamps import parse_local_ampm_ms
from seriesmend.plans.curate import curate
from seriesmend.plans.usage import monthly_usage

METER_ZONE = "Asia/Shanghai"
DAY_MS = 86_400_000
METER_AHEAD_MS = 8 * 3_600_000


def parse_local_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local AM/PM time text as epoch milliseconds, null when it does not parse."""
    d = table(spark, data_dir, "daily_values")
    return d.select("entry_id", parse_local_ampm_ms("local_time", METER_ZONE).alias("ts_ms"))


def curate_daily_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter days filled by linear interpolation at a one-day cadence."""
    d = table(spark, data_dir, "daily_values")
    r = d.select(
        "device_id",
        F.lit(0).alias("sensor_id"),
        parse_local_ampm_ms("local_time", METER_ZONE).alias("ts_ms"),
        F.col("value").alias("raw_value"),
        F.col("entry_id").alias("seq"),
    ).filter(F.col("ts_ms").isNotNull())
    return curate(r, DAY_MS, "linear", 1.0).select("device_id", "sensor_id", "ts_ms", "value", "origin")


def meter_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage per meter for its bill, with measured, estimated and missing days told apart."""
    return monthly_usage(curate_daily_meters(spark, data_dir), METER_AHEAD_MS)
