"""The export splitter: route export lines by attribute into chunked files.

Each attribute gets its own folder; inside it each chunk of at most
``chunk_rows`` lines is one UTF-8 text file that starts with the export's
header, newest input line first. Folder names carry the attribute's UTF-8
bytes in hex (prefixed ``x``), so empty attributes and trailing spaces keep
their own folders and read back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmend.functions.text import field, split_fields
from seriesmend.operators.chunks import number_chunks

ATTRIBUTE_DIR = "attribute"
CHUNK_DIR = "chunk"


def folder_key(attribute: Column) -> Column:
    """Reversible folder name for an attribute value."""
    return F.concat(F.lit("x"), F.hex(F.encode(attribute, "UTF-8")))


def attribute_from_path(path: Column) -> Column:
    key = F.regexp_extract(path, f"{ATTRIBUTE_DIR}=x([0-9A-F]*)", 1)
    return F.decode(F.unhex(key), "UTF-8")


def with_attribute(lines: DataFrame, position: int, sep: str = ",", line: str = "line") -> DataFrame:
    """Add ``attribute`` (the field at ``position``, exactly) and ``fields``."""
    f = split_fields(line, sep)
    return lines.withColumn("fields", F.size(f)).withColumn("attribute", field(f, position))


def route_rows(lines: DataFrame, position: int, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """(kept, set_aside): lines with their attribute, and lines too short to have one."""
    tagged = with_attribute(lines, position, sep)
    return tagged.filter(F.col("fields") > position), tagged.filter(F.col("fields") <= position)


def split_rows(lines: DataFrame, position: int, order_by: Sequence[str], chunk_rows: int = 1000, sep: str = ","):
    """(kept, set_aside): kept lines numbered per attribute; short lines set aside."""
    kept, short = route_rows(lines, position, sep)
    return number_chunks(kept, "attribute", order_by, chunk_rows), short


def write_by_attribute(rows: DataFrame, path: str, line: str = "line") -> None:
    """One folder per attribute holding its lines, whole and unchanged."""
    out = rows.select(folder_key(F.col("attribute")).alias(ATTRIBUTE_DIR), F.col(line).alias("value"))
    out.write.partitionBy(ATTRIBUTE_DIR).text(path, lineSep="\n")


def write_chunks(numbered: DataFrame, path: str, header: str | None, line: str = "line") -> None:
    """One file per (attribute, chunk): the header, then lines by ascending pos.

    Rows are shuffled by (attribute, chunk), so a file is written by exactly one
    task, and each chunk is bounded by its size.
    """
    body = numbered.select("attribute", "chunk", "pos", F.col(line).alias("value"))
    if header is not None:
        heads = numbered.select("attribute", "chunk").distinct().select(
            "attribute", "chunk", F.lit(-1).cast("long").alias("pos"), F.lit(header).alias("value")
        )
        body = body.unionByName(heads)
    keyed = body.select(folder_key(F.col("attribute")).alias(ATTRIBUTE_DIR), F.col("chunk").alias(CHUNK_DIR), "pos", "value")
    keyed = keyed.repartition(ATTRIBUTE_DIR, CHUNK_DIR).sortWithinPartitions(ATTRIBUTE_DIR, CHUNK_DIR, "pos")
    keyed.drop("pos").write.partitionBy(ATTRIBUTE_DIR, CHUNK_DIR).text(path, lineSep="\n")


def read_by_attribute(spark, path: str) -> DataFrame:
    """Lines written by ``write_by_attribute``, the attribute recovered from folders."""
    t = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("_p"), "value")
    return t.select(attribute_from_path(F.col("_p")).alias("attribute"), F.col("value").alias("line"))


def read_chunks(spark, path: str) -> DataFrame:
    """Chunk files read back whole: attribute, chunk, row_in_file (header excluded), line."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("_p"), "value")
    rows = files.select(
        attribute_from_path(F.col("_p")).alias("attribute"),
        F.regexp_extract("_p", f"{CHUNK_DIR}=([0-9]+)", 1).cast("int").alias("chunk"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("_i", "line"),
    )
    return rows.filter(F.col("_i") > 0).select("attribute", "chunk", F.col("_i").cast("int").alias("row_in_file"), "line")
