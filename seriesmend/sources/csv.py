"""The readings CSV format: header ``device_id,sensor_id,timestamp,value``.

Every part file starts with the header; fields are separated by commas; an
invalid value is an empty field and an empty device id a quoted empty field.
Floats are written as Java's shortest text for the float32, which reads back
as the same float32 (NaN and infinities included). Quotes follow RFC 4180, and
leading or trailing spaces are written as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.sources.folders import whole_folder

READINGS_CSV_SCHEMA = "device_id STRING, sensor_id INT, timestamp BIGINT, value FLOAT"
READINGS_CSV_COLUMNS = ("device_id", "sensor_id", "timestamp", "value")

_EMPTY = "\u0001"
_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_readings_csv(df: DataFrame, path: str) -> None:
    """Write the readings as CSV parts to a new folder, one part per partition."""
    df.select(*READINGS_CSV_COLUMNS).write.options(**_OPTIONS).csv(path)


def replace_readings_csv(df: DataFrame, path: str) -> None:
    """Write the readings as ``write_readings_csv`` does, then put the folder in the place of an earlier one, which is kept beside it."""
    with whole_folder(df.sparkSession, path, replace=True) as written:
        write_readings_csv(df, written)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a readings CSV folder back, header skipped in every file."""
    # A quoted empty field would read as null, like an unquoted one, because
    # nullValue is empty; it comes in as U+0001 instead and is mapped back.
    # U+0001 alone cannot be a device id, which is trimmed of U+0000..U+0020.
    reader = spark.read.schema(READINGS_CSV_SCHEMA).options(**_OPTIONS).option("emptyValue", _EMPTY)
    df = reader.option("multiLine", "true").csv(path)
    return df.withColumn("device_id", F.when(F.col("device_id") == _EMPTY, F.lit("")).otherwise(F.col("device_id")))
