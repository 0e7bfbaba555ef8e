"""Jobs over ``outlet_lines``: the daily pollutant discharge export, GBK lines.

Every export file starts with its header; field 5 (zero-based) of a record is
the pollutant, the attribute the splitter routes by. Input order is file path,
then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.catalog import table
from seriesmend.plans import splitter
from seriesmend.plans.outlets import outlet_report
from seriesmend.session import scratch_path
from seriesmend.sources.lines import decode_lines, scan_lines

EXPORT_ENCODING = "GBK"
POLLUTANT_FIELD = 5
CHUNK_ROWS = 1000
INPUT_ORDER = ("file_path", "line_no")


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_lines(table(spark, data_dir, "outlet_lines"), raw="raw", encoding=EXPORT_ENCODING)


def export_header(decoded: DataFrame) -> str | None:
    """Line 1 of the first file by path: one short string."""
    first = decoded.filter(F.col("line_no") == 1).orderBy("file_path").select("line").limit(1).collect()
    return first[0].line if first else None


def scan_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded export lines, each file's header and blank lines skipped."""
    return scan_lines(_decoded(spark, data_dir), strip_cr=False).select("file_path", "line_no", "line")


def _split(spark, data_dir):
    return splitter.split_rows(scan_encoded(spark, data_dir), POLLUTANT_FIELD, INPUT_ORDER, CHUNK_ROWS)


def number_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pollutant, lines numbered newest first and cut into chunks of 1000."""
    kept, _ = _split(spark, data_dir)
    return kept.select("file_path", "line_no", "attribute", "pos", "chunk")


def split_export(spark: SparkSession, decoded: DataFrame, out_dir: str) -> DataFrame:
    """Write chunk files and the set-aside short lines; return the numbered rows."""
    scanned = scan_lines(decoded, strip_cr=False).select("file_path", "line_no", "line")
    kept, short = splitter.split_rows(scanned, POLLUTANT_FIELD, INPUT_ORDER, CHUNK_ROWS)
    splitter.write_chunks(kept, f"{out_dir}/chunks", export_header(decoded))
    short.select("file_path", "line_no", "line").write.parquet(f"{out_dir}/set_aside")
    return kept.select("attribute", "chunk", "pos", "line")


def split_outlet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The splitter: pollutant files of at most 1000 lines, newest first, with header."""
    return split_export(spark, _decoded(spark, data_dir), scratch_path(spark, "split"))


def sink_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole lines routed to one folder per pollutant, read back."""
    kept, _ = splitter.route_rows(scan_encoded(spark, data_dir), POLLUTANT_FIELD)
    path = scratch_path(spark, "by-attribute")
    splitter.write_by_attribute(kept, path)
    return splitter.read_by_attribute(spark, path)


def sink_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered chunk files with the header first, read back row by row."""
    decoded = _decoded(spark, data_dir)
    kept, _ = _split(spark, data_dir)
    path = scratch_path(spark, "chunked")
    splitter.write_chunks(kept, path, export_header(decoded))
    return splitter.read_chunks(spark, path)


def outlet_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentrations and days over the limit per enterprise, pollutant and month; unusable lines are written apart."""
    report = outlet_report(scan_encoded(spark, data_dir))
    report.set_aside.write.parquet(scratch_path(spark, "outlet-lines-set-aside"))
    return report.months
