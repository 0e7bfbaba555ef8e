"""Range planning and ordering jobs: cut points, range labels, samples, sorts.

Range planning decides how the job cuts device ids into output parts; the
samplers offer cheaper inputs for it, and the sorts give every cleaned
reading its place in the device-first or sensor-first order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.catalog import lines, table
from seriesmend.operators import ranges, records, sampling
from seriesmend.operators.dedup import clean_readings
from seriesmend.operators.ranks import positions

RANGES = 16
SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.1
SAMPLE_CAP = 10_000
HEAD_SAMPLE_ROWS = 1_000
SAMPLE_FILES = 10


def _readings(spark, data_dir):
    return table(spark, data_dir, "readings")


def _minute_keys(spark, data_dir) -> DataFrame:
    return records.accepted(lines._parsed(spark, data_dir)).select("file_path", "line_no", "device_id")


def range_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 16-way equi-depth device cuts over all readings."""
    return ranges.range_boundaries(_readings(spark, data_dir), "device_id", RANGES)


def assign_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading labelled with its device range under the exact cuts."""
    r = _readings(spark, data_dir)
    cuts = ranges.range_boundaries(r, "device_id", RANGES)
    return ranges.assign_ranges(r.select("seq", "device_id"), "device_id", cuts)


def range_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and devices per range under the exact cuts, empty ranges included."""
    r = _readings(spark, data_dir)
    cuts = ranges.collect_cuts(ranges.range_boundaries(r, "device_id", RANGES))
    per_device = r.groupBy("device_id").agg(F.count(F.lit(1)).alias("_c"))
    labelled = per_device.withColumn("range_id", ranges.range_id(F.col("device_id"), cuts))
    counts = labelled.groupBy("range_id").agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("devices"))
    ids = spark.range(len(cuts) + 1).select(F.col("id").cast("int").alias("range_id"))
    return ids.join(counts, "range_id", "left").select(
        "range_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
    )


def approx_range_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """16-way device cuts from a hash sample, within 1% rank error."""
    return ranges.approx_range_boundaries(_readings(spark, data_dir), "device_id", RANGES, id_col="seq")


def sort_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with their rank by device bytes, sensor and time; a device never spans two parts."""
    clean = clean_readings(_readings(spark, data_dir)).select("device_id", "sensor_id", "ts_ms", "value")
    return positions(clean, ["device_id", "sensor_id", "ts_ms"], keep_together=1)


def sort_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with their rank by sensor, device bytes and time, in parts cut by device and sorted by rank."""
    clean = clean_readings(_readings(spark, data_dir)).select("device_id", "sensor_id", "ts_ms", "value")
    ranked = positions(clean, ["sensor_id", "device_id", "ts_ms"])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranked.repartitionByRange(parts, "device_id").sortWithinPartitions("pos")


def sample_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First rows of the first ten minute-feed files, 1000 rows in all."""
    return sampling.sample_head(_minute_keys(spark, data_dir), "file_path", "line_no", HEAD_SAMPLE_ROWS, SAMPLE_FILES)


def sample_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tenth row across the first ten minute-feed files."""
    out = sampling.sample_interval(_minute_keys(spark, data_dir), "file_path", "line_no", "0.1", SAMPLE_FILES)
    return out.select("file_path", "line_no", "device_id", "r")


def sample_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-based 10% sample of readings, capped at 10000 rows."""
    r = _readings(spark, data_dir).select("seq", "device_id")
    return sampling.sample_random(r, "seq", SAMPLE_FRACTION, SAMPLE_CAP, SAMPLE_SEED).select("seq", "device_id", "h")


def plan_device_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default planning: head sample of the first ten files, cut into 16 ranges."""
    keys = _minute_keys(spark, data_dir)
    n_files = keys.select("file_path").distinct().count()
    sample = sampling.sample_head(keys, "file_path", "line_no", max(n_files, 1), SAMPLE_FILES)
    return ranges.range_boundaries(sample, "device_id", RANGES)


def plan_ranges_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-sampler planning: 10% hash sample, capped, cut into 16 ranges."""
    return ranges.range_boundaries(sample_random(spark, data_dir), "device_id", RANGES)


def plan_ranges_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-sampler planning: every tenth row of ten files, cut into 16 ranges."""
    return ranges.range_boundaries(sample_interval(spark, data_dir), "device_id", RANGES)
