"""Monthly usage of meters from their completed daily values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmend.functions.timestamps import utc_day
from seriesmend.operators.faults import finite


def monthly_usage(curated: DataFrame, ahead_ms: int = 0) -> DataFrame:
    """Per device and month with some value: usage, and its measured, estimated and missing days.

    ``curated`` holds observed and added values, each the amount of its local day, which is
    ``ahead_ms`` ahead of UTC. A day with several values counts the earliest observed one, or the
    earliest added one if none is observed. Values of meters that never sent a readable one, and
    values that are not finite, do not count. The three numbers of days add up to the month.
    """
    known = finite(curated.where("origin <> 'all_invalid'")).withColumn("_day", utc_day(F.col("ts_ms") + ahead_ms))
    added = F.col("origin") != "observed"
    days = known.groupBy("device_id", "_day").agg(F.min_by("value", F.struct(added, "ts_ms")).alias("value"), F.min(added).alias("_added"))
    months = days.groupBy("device_id", F.trunc("_day", "month").alias("month")).agg(
        F.sum(F.col("value").cast("double")).alias("usage"),
        F.count_if(~F.col("_added")).alias("measured_days"),
        F.count_if("_added").alias("estimated_days"),
    )
    length = F.day(F.last_day("month")).cast("long")
    return months.withColumn("missing_days", length - F.col("measured_days") - F.col("estimated_days"))
