"""Each document beside the next one in descending order of doc_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmend.operators.ranges import range_id


def with_next_text(documents: DataFrame, out: str = "next_text") -> DataFrame:
    """Add the text of the document with the next lower doc_id; the last gets the first's.

    Returns doc_id, text and ``out``; a null text is an empty one. Rows without doc_id come last, and rows
    that share one are ordered by text. The table is cut into ranges of doc_id, so
    texts are shuffled once and no task orders the whole table; only the first document
    of each range is looked up separately.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = sorted(set(rows.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    placed = rows.withColumn("part", F.when(F.col("doc_id").isNull(), -1).otherwise(range_id(F.col("doc_id"), [int(c) for c in cuts])))
    first_ids = placed.groupBy("part").agg(F.max("doc_id").alias("doc_id")).orderBy(F.desc("part")).collect()
    if not first_ids:
        return rows.withColumn(out, F.col("text"))

    ids = [r["doc_id"] for r in first_ids if r["doc_id"] is not None]
    first = placed.where(F.col("doc_id").isin(ids) | F.col("doc_id").isNull()).groupBy("part").agg(F.min("text").alias("first_text"))
    order = [r["part"] for r in first_ids]
    after = F.create_map(*[F.lit(x) for pair in zip(order, order[-1:] + order[:-1]) for x in pair])
    first = first.select(after[F.col("part")].alias("part"), "first_text")
    following = F.lead("text").over(Window.partitionBy("part").orderBy(F.desc("doc_id"), "text"))
    found = placed.withColumn("following", following).join(F.broadcast(first), "part")
    return found.select("doc_id", "text", F.coalesce("following", "first_text").alias(out))
