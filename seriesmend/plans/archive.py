"""Importing a history archive: a few very large delimited text files.

A file is read by as many tasks as it has splits. Each line is parsed once and written
with its split; line numbers are counted from that, so every reading and every rejected
line names the exact place it came from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.functions.text import strip_carriage_return
from seriesmend.functions.values import parse_float32
from seriesmend.operators import records
from seriesmend.operators.dedup import first_arrival
from seriesmend.session import scratch_path
from seriesmend.sources.lines import number_lines, scan_lines, scan_splits

KEY = ("device_id", "sensor_id", "ts_ms")


@dataclass(frozen=True)
class Archive:
    """``readings``: one row per reading key, with file_name and line_no; ``rejects``: lines whose key does not parse, with their reason."""

    readings: DataFrame
    rejects: DataFrame


def import_archive(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    sep_regex: bool = False,
    layout: records.Layout = records.DEFAULT_LAYOUT,
    header: bool = True,
    encoding: str = "UTF-8",
) -> Archive:
    """Read the text files under ``path``; with ``sep_regex``, ``sep`` is a regular expression.

    Each file's first line is skipped if the files have a header, and so are blank lines.
    Of a key that occurs again, the line that comes first by file name, then by line
    number, counts, whatever its value. Invalid and absent values are null.
    """
    lines = scan_splits(spark, path, encoding).withColumn("line", strip_carriage_return("line"))
    parsed = records.parse_records(lines, layout, sep, regex=sep_regex)
    copy = scratch_path(spark, "archive-lines")
    parsed.select(
        F.element_at(F.split("file_path", "/"), -1).alias("file_name"),
        "file_path",
        "split_start",
        "split_row",
        *KEY,
        parse_float32("value_text").alias("value"),
        "reason",
        # A blank line has no key either, so it is among these.
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    ).write.parquet(copy)
    numbered = number_lines(spark.read.parquet(copy))
    good = records.accepted(numbered if not header else numbered.where("line_no > 1"))
    bad = scan_lines(records.rejected(numbered), header=header, strip_cr=False)
    return Archive(
        first_arrival(good, KEY, ["file_name", "file_path", "line_no"], ["value"]).select(*KEY, "value", "file_name", "line_no"),
        bad.select("file_name", "line_no", "line", "reason"),
    )
