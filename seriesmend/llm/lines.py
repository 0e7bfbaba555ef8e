"""Removing lines that many documents share.

An index keeps, for every line seen so far, the number of documents that hold
it. Each batch of documents adds one run, sorted by line hash. When a level
has ``fan_out`` runs, they are merged to one run of the next level, so a line
is rewritten once per level and not with every batch. Built-in
functions do all of the work.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.llm.texts import WHITE_SPACE
from seriesmend.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The two hashes, 96 bits together, by which lines are told apart.
LINE = ["line", "line_check"]


def lines_of(text: str) -> Column:
    """A text's lines; null and empty texts have one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_hash(line: Column) -> Column:
    """Hashes of a line without outer white space, A-Z in lower case; null for a blank line."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    folded = F.when(F.length(key) == F.octet_length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))
    return F.when(key != "", F.struct(F.xxhash64(folded).alias("line"), F.hash(folded).alias("line_check")))


class LineIndex:
    """Document counts of lines as levelled sorted runs in one shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None, fan_out: int = 4):
        self.spark, self.fan_out = spark, fan_out
        self.folder = folder or scratch_path(spark, "line-index")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch's lines (line, line_check), one row per document and different line."""
        self._write(lines.groupBy(LINE).agg(F.count("*").alias("documents")), 0)

    def counts(self) -> DataFrame:
        """Every line's document count over all runs."""
        return self._merged([run for level in self.levels for run in level])

    def _merged(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], "line long, line_check int, documents long")
        rows = functools.reduce(DataFrame.unionByName, [self.spark.read.parquet(run) for run in runs])
        return rows.groupBy(LINE).agg(F.sum("documents").alias("documents"))

    def _write(self, counts: DataFrame, level: int) -> None:
        run = f"{self.folder}/level={level}/run={self.written}"
        self.written += 1
        counts.sortWithinPartitions(LINE).write.parquet(run)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_out:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)


def drop_common_lines(documents: DataFrame, min_documents: int = 10, batches: int = 4) -> DataFrame:
    """Remove every line that at least ``min_documents`` documents hold, wherever it stands.

    Lines count as equal without their outer white space and the case of A-Z. Blank
    lines always stay. Needs doc_id and text; all columns come back with the
    shortened text, followed by n_lines (before) and n_dropped. Rows that share
    a doc_id are one document when lines are counted, and rows without doc_id are another.

    The documents enter the index in ``batches`` parts, as they would when
    they arrive over time.
    """
    spark = documents.sparkSession
    hashed = F.array_distinct(F.filter(F.transform(lines_of("text"), line_hash), lambda h: h.isNotNull()))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("part")
    arrived = scratch_path(spark, "document-lines")
    held = documents.select("doc_id", part, F.explode(hashed).alias("own")).select("doc_id", "part", "own.*")
    held.write.partitionBy("part").parquet(arrived)
    held = spark.read.schema(f"{held.drop('part')._jdf.schema().toDDL()}, part int").parquet(arrived)

    index = LineIndex(spark)
    for number in range(batches):
        index.add(held.where(F.col("part") == number).drop("part").distinct())
    common = index.counts().where(F.col("documents") >= min_documents).select(LINE)

    dropped = held.join(common, LINE).groupBy("doc_id").agg(F.collect_set(F.struct(LINE)).alias("common"))
    # As one column each, no name of a document's own columns can clash.
    rows = documents.select(F.struct(*documents.columns).alias("document"))
    marked = rows.join(dropped, F.col("document.doc_id").eqNullSafe(dropped["doc_id"]), "left")
    lines = lines_of("document.text")
    left = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("common", line_hash(line)), F.lit(False)))
    marked = marked.select("document", F.when(F.col("common").isNotNull(), left).alias("left"))
    columns = [F.col("document")[c].alias(c) for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    before = F.size(lines).cast("long")
    return marked.select(
        *columns,
        F.when(F.col("left").isNull(), F.coalesce("document.text", F.lit(""))).otherwise(F.array_join("left", "\n")).alias("text"),
        before.alias("n_lines"),
        F.when(F.col("left").isNull(), 0).otherwise(before - F.size("left")).cast("long").alias("n_dropped"),
    )
