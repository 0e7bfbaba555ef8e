"""Jobs over ``reading_lines``: raw lines of landed reading files.

The minute feed lives under ``landing/minute/`` in the default layout
(device, sensor, timestamp, value); the daily feed under ``landing/daily/``
puts the value before the timestamp. Arrival order of lines is received_at,
then file path, then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.catalog import table
from seriesmend.functions.values import parse_float32
from seriesmend.operators import records
from seriesmend.operators.dedup import first_arrival
from seriesmend.operators.gaps import fill_gaps
from seriesmend.plans.feeds import import_feeds, layout_places
from seriesmend.session import scratch_path
from seriesmend.sources.lines import scan_lines

MINUTE_FEED = "landing/minute/"
DAILY_FEED = "landing/daily/"
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
MAX_LINE_BYTES = 1024
ARRIVAL = ("received_at", "file_path", "line_no")


def _scanned(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    lines = table(spark, data_dir, "reading_lines")
    if prefix is not None:
        lines = lines.filter(F.col("file_path").startswith(prefix))
    return scan_lines(lines)


def _parsed(spark, data_dir, prefix=MINUTE_FEED, layout=records.DEFAULT_LAYOUT):
    return records.parse_records(_scanned(spark, data_dir, prefix), layout)


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every file: headers, trailing CRs and blank lines removed."""
    return _scanned(spark, data_dir).select("file_path", "line_no", "line")


def project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted minute-feed lines with their key fields and the value text."""
    p = records.accepted(_parsed(spark, data_dir))
    return p.select("file_path", "line_no", "device_id", "sensor_id", "ts_ms", "value_text")


def project_keys_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted daily-feed lines in the shipped layout (value before timestamp)."""
    p = records.accepted(_parsed(spark, data_dir, DAILY_FEED, records.SHIPPED_LAYOUT))
    return p.select("file_path", "line_no", "device_id", "sensor_id", "ts_ms", "value_text")


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute-feed lines whose key does not parse, with the first failing check."""
    return records.rejected(_parsed(spark, data_dir)).select("file_path", "line_no", "line", "reason")


def rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed minute-feed lines counted per file and reason."""
    r = records.rejected(_parsed(spark, data_dir))
    return r.groupBy("file_path", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def filter_long_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute-feed lines below the 1024-byte line limit, with their UTF-8 length."""
    kept = records.drop_long_lines(_scanned(spark, data_dir, MINUTE_FEED), MAX_LINE_BYTES)
    return kept.select("file_path", "line_no", F.octet_length("line").cast("int").alias("bytes"))


def rewrite_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines with the trimmed device and the timestamp floored to the hour."""
    p = records.accepted(_parsed(spark, data_dir))
    hour = (F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS))).cast("string")
    out = records.rewrite_fields(p, {0: F.col("device_id"), 2: hour})
    return out.select("file_path", "line_no", "line")


def ingest_lines(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted lines as the typed readings table and rejects as a quarantine.

    Both folders are replaced as a whole, so a rerun after a stop writes each
    row once. Returns the written table.
    """
    spark = parsed.sparkSession
    rows = records.accepted(parsed).select("line_id", "received_at", "device_id", "sensor_id", "ts_ms", "value_text")
    rows.write.parquet(f"{out_dir}/readings")
    quarantine = records.rejected(parsed).select("file_path", "line_no", "line", "reason")
    quarantine.write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/readings")


def ingest_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings table of the minute feed, malformed lines quarantined."""
    return ingest_lines(_parsed(spark, data_dir), scratch_path(spark, "ingest"))


def dedup_parsed_lines(accepted_lines: DataFrame) -> DataFrame:
    """First arrival per reading key, with its parsed value and source line."""
    parsed = accepted_lines.withColumn("value", parse_float32("value_text"))
    first = first_arrival(parsed, ["device_id", "sensor_id", "ts_ms"], list(ARRIVAL), ["value"])
    return first.select("device_id", "sensor_id", "ts_ms", "file_path", "line_no", "value")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-arrived minute-feed line per reading key, value parsed."""
    return dedup_parsed_lines(records.accepted(_parsed(spark, data_dir)))


def curate_lines_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw minute-feed lines to complete one-minute series, linear fill."""
    first = dedup_lines(spark, data_dir).select("device_id", "sensor_id", "ts_ms", "value")
    return fill_gaps(first, MINUTE_MS, "linear", 1.0).select("device_id", "sensor_id", "ts_ms", "value", "origin")


def device_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose id arrives in several spellings, with the most frequent one, which should be kept.

    Spellings differ in outer spaces (no-break and ideographic ones too) or in the case of A-Z.
    """
    outer = "".join(map(chr, range(0x21))) + "\u00a0\u3000"
    plain = F.translate(F.btrim("device_id", F.lit(outer)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spellings = project_keys(spark, data_dir).groupBy("device_id").agg(F.count("*").alias("lines")).withColumn("_plain", plain)
    first = F.min(F.struct(-F.col("lines"), "device_id"))["device_id"]
    several = spellings.groupBy("_plain").agg(first.alias("keep_id"), F.count("*").alias("_n")).where("_n > 1")
    return spellings.join(several, "_plain").select("device_id", "keep_id", "lines")


def import_mixed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed files as one clean readings table, each read by the column order of its own header."""
    daily = F.col("file_path").startswith(DAILY_FEED)
    usual = F.when(daily, layout_places(records.SHIPPED_LAYOUT)).otherwise(layout_places(records.DEFAULT_LAYOUT))
    found, _ = import_feeds(table(spark, data_dir, "reading_lines"), usual)
    return found
