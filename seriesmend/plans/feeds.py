"""Importing landed files whose columns differ: each file's own header says where its fields are."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmend.functions.text import split_fields, strip_blank
from seriesmend.functions.values import parse_float32
from seriesmend.operators import records
from seriesmend.operators.dedup import first_arrival
from seriesmend.session import scratch_path
from seriesmend.sources.lines import scan_lines

KEY = ("device_id", "sensor_id", "ts_ms")
HEADER_NAMES = {"device": "device_id", "sensor": "sensor_id", "timestamp": "timestamp", "value": "value"}


@dataclass(frozen=True)
class Places:
    """Zero-based positions of a record's fields, as columns that may differ from row to row."""

    device: Column
    sensor: Column
    timestamp: Column
    value: Column

    @property
    def key_fields(self) -> Column:
        return F.greatest(self.device, self.sensor, self.timestamp) + 1


def header_places(line: str = "line", sep: str = ",") -> Column:
    """Where a header line has the four fields, or null if it does not name each once, in any case of A-Z."""
    def lower(f: Column) -> Column:
        return F.translate(strip_blank(f), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    names = F.transform(split_fields(line, sep), lower)
    complete, places = F.lit(True), []
    for field, name in HEADER_NAMES.items():
        complete = complete & (F.size(F.array_remove(names, name)) == F.size(names) - 1)
        places.append((F.array_position(names, name) - 1).cast("int").alias(field))
    return F.when(complete, F.struct(*places))


def layout_places(layout: records.Layout) -> Column:
    """A fixed layout in the form of ``header_places``."""
    return F.struct(*[F.lit(getattr(layout, field)).alias(field) for field in HEADER_NAMES])


def import_feeds(lines: DataFrame, without_header: Column, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Clean readings of all files in a line table, and the lines whose key does not parse.

    A file's first line is skipped if it is a header. ``without_header`` gives the places of the
    other files' fields. Of a key that occurs again, the line first by received_at, file_path and
    line_no counts, whatever its value. Readings name the file and line they come from; rejected
    lines have these and a reason. Every line is parsed once and written to the scratch folder.
    """
    scanned = scan_lines(lines.select("file_path", "line_no", "line", "received_at"), header=False)
    heads = scanned.where("line_no = 1").select("file_path", header_places("line", sep).alias("_places")).where("_places is not null")
    heads = heads.groupBy("file_path").agg(F.min("_places").alias("_places"))
    body = scanned.join(heads, "file_path", "left").where("line_no > 1 or _places is null").withColumn("_places", F.coalesce("_places", without_header))
    parsed = records.parse_records(body, Places(*[F.col(f"_places.{field}") for field in HEADER_NAMES]), sep)
    written = scratch_path(lines.sparkSession, "feed-lines")
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    parsed.select(*KEY, parse_float32("value_text").alias("value"), "file_path", "line_no", "received_at", "reason", rejected_line).write.parquet(written)
    parsed = lines.sparkSession.read.parquet(written)
    first = first_arrival(records.accepted(parsed), KEY, ["received_at", "file_path", "line_no"], ["value"])
    return first.select(*KEY, "value", "file_path", "line_no"), records.rejected(parsed).select("file_path", "line_no", "line", "reason")
