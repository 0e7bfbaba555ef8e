"""Landed text files as line tables: ``file_path, line_no, line`` (+ metadata).

A line table holds every line of every file with its 1-based number. The scan
skips the first line of each file when the files carry a header (whatever that
line holds), removes one trailing carriage return, and skips lines that are
empty or made only of characters U+0000..U+0020 while reading on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmend.functions.text import is_blank, strip_carriage_return
from seriesmend.session import scratch_path


def scan_lines(
    lines: DataFrame, header: bool = True, line: str = "line", line_no: str = "line_no", strip_cr: bool = True
) -> DataFrame:
    """Data lines of a line table; other columns pass through."""
    out = lines
    if header:
        out = out.filter(F.col(line_no) != 1)
    if strip_cr:
        out = out.withColumn(line, strip_carriage_return(line))
    return out.filter(~is_blank(line))


def decode_lines(lines: DataFrame, raw: str = "raw", encoding: str = "UTF-8", line: str = "line") -> DataFrame:
    """Decode a binary line column to text in a named charset.

    Charsets beyond the standard UTF and ISO ones (GBK, for example) need
    ``spark.sql.legacy.javaCharsets``; it is switched on for the session,
    since plans are lazy and the setting must hold when the action runs.
    """
    if encoding.upper().replace("-", "") not in {"UTF8", "USASCII", "ISO88591", "UTF16", "UTF16BE", "UTF16LE", "UTF32"}:
        lines.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    return lines.withColumn(line, F.decode(F.col(raw), encoding))


def scan_splits(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Every line of the text files under ``path``, large files read by several tasks.

    Only U+000A ends a line. A line belongs to the split of its file that it begins
    in: ``split_start`` is that split's first byte and ``split_row`` rises by one from
    line to line in it. ``number_lines`` makes line numbers of them.
    """
    if encoding.upper().replace("-", "")[:5] in {"UTF16", "UTF32"}:
        raise ValueError(f"{encoding} writes line ends in several bytes; use lines_of_files")
    raw = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("split_row"),
        F.col("value").cast("binary").alias("_raw"),
    )
    return decode_lines(raw, raw="_raw", encoding=encoding).drop("_raw")


def number_lines(written: DataFrame) -> DataFrame:
    """Replace ``split_start`` and ``split_row`` by ``line_no``, counted from 1 in each file.

    A line's number is its place in its split plus the lines of the file's earlier
    splits. ``written`` holds all lines of ``scan_splits``, read from where they were
    written: a second scan of the files could cut them at other places.
    """
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = written.groupBy("file_path", "split_start").agg(F.count("*").alias("_lines"), F.min("split_row").alias("_first"))
    offsets = splits.select("file_path", "split_start", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_offset"))
    numbered = written.join(offsets, ["file_path", "split_start"]).withColumn("line_no", F.col("split_row") + F.col("_offset"))
    return numbered.drop("split_start", "split_row", "_offset")


def read_landed_files(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Line table of the text files under ``path``, of any size.

    ``received_at`` is the file's modification time. The lines are copied once into
    the session's checkpoint folder, where their numbers are counted.
    """
    copy = scratch_path(spark, "landed-lines")
    scan_splits(spark, path, encoding).write.parquet(copy)
    return number_lines(spark.read.parquet(copy)).select("file_path", "received_at", "line_no", "line")


def lines_of_files(files: DataFrame, content: str = "content", encoding: str = "UTF-8") -> DataFrame:
    """Split whole-file contents (binary) into numbered lines, without the ``\\n``."""
    text = decode_lines(files, raw=content, encoding=encoding, line="_text")
    exploded = text.select(
        *[c for c in files.columns if c != content],
        F.posexplode(F.split(F.col("_text"), "\n", -1)).alias("_pos", "line"),
        F.size(F.split(F.col("_text"), "\n", -1)).alias("_count"),
        F.col("_text").endswith("\n").alias("_ends_nl"),
    )
    # A final newline ends the last line rather than starting an empty one.
    exploded = exploded.filter(~(F.col("_ends_nl") & (F.col("_pos") == F.col("_count") - 1)))
    return exploded.select(
        *[c for c in files.columns if c != content], (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )
