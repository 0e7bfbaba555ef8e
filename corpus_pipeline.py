"""A training corpus from raw documents: five stages, each written before the next reads it.

Toxic documents go first, then lines that many documents share, near copies of
other documents, and documents that hold benchmark passages. What is left is
encoded as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.llm.byte_pairs import BytePairCodec, token_count
from seriesmend.llm.decontamination import drop_leaks
from seriesmend.llm.lines import drop_common_lines
from seriesmend.llm.simhash import near_duplicates
from seriesmend.llm.toxicity import fit_toxicity
from seriesmend.session import scratch_path

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(spark) < TOXIC_FROM)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that ten or more of them share."""
    shorter = drop_common_lines(docs, min_documents=10)
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest doc_id, nulls last.

    Rows are numbered, as a doc_id may be null or stand in several rows. The
    numbers are written, so that every later read finds the same ones.
    """
    written = scratch_path(spark, "corpus-numbered")
    docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row_number")).write.parquet(written)
    numbered = spark.read.parquet(written)
    place = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row_number")
    groups = near_duplicates(numbered.select(place.alias("doc_id"), "document.text"), shingle_words=3, max_bits=3)
    first = groups.where("doc_id.row_number = component_id.row_number").select("doc_id.row_number")
    return numbered.join(first, "row_number", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Per document its token ids, as packed unsigned 32-bit integers, and whether they decode to its text."""
    encoded = docs.select("doc_id", "text", BytePairCodec(spark).encode_and_decode().alias("own")).select("doc_id", "text", "own.*")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", token_count().alias("n_tokens"), "token_ids", same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("common lines", drop_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        written = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
