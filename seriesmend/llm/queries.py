"""The corpus operators over whole tables, with the settings used in production.

Each function takes the session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.llm.alignment import align_tokenizers
from seriesmend.llm.byte_pairs import BytePairCodec, token_count
from seriesmend.llm.decontamination import find_leaks
from seriesmend.llm.digests import byte_information, compare
from seriesmend.llm.fill_in_middle import fill_in_middle, restored
from seriesmend.llm.lines import drop_common_lines
from seriesmend.llm.neighbours import with_next_text
from seriesmend.llm.personal_data import KINDS, find_personal_data
from seriesmend.llm.quality import rate_documents
from seriesmend.llm.repeats import drop_repeated_bytes, drop_repeated_words
from seriesmend.llm.simhash import near_duplicates
from seriesmend.llm.token_files import read_token_ids, write_token_ids
from seriesmend.llm.toxicity import fit_toxicity
from seriesmend.session import scratch_path


BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def sha256(column: str):
    return F.sha2(F.col(column), 256)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with place and agreement."""
    return find_leaks(documents_of(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without words in passages of 35 words that stand elsewhere too, as counts and a digest."""
    kept = drop_repeated_words(documents_of(spark, data_dir), words=35)
    return kept.select("doc_id", "n_words", "n_removed", sha256("kept").alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without bytes in strings of 200 bytes that stand elsewhere too, as counts and a digest."""
    kept = drop_repeated_bytes(documents_of(spark, data_dir), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", sha256("kept").alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: spans found per kind, those that are not disguised as a digest, and all as text."""
    found = documents_of(spark, data_dir).select("doc_id", find_personal_data().alias("found"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    plain = F.sha2(listed(F.filter("found", lambda s: s["plain"])), 256)
    return found.select("doc_id", *counts, plain.alias("base_sha256"), listed(F.col("found")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from three quarters of the labels.

    The last quarter, marked held_out, stays unseen, so that the score can be judged on it.
    """
    documents, labels = documents_of(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with those of an edited copy and of the next document.

    The edited copy ends with the beginning of the next document instead of its own second half.
    """
    documents = documents_of(spark, data_dir)
    information = byte_information(documents)
    texts = with_next_text(documents)
    n_chars = F.length("text").cast("long")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    marked = texts.withColumn("edited", edited).select(
        "doc_id",
        n_chars.alias("n_chars"),
        sha256("edited").alias("edited_sha256"),
        compare(spark, information, "text", ["edited", "next_text"]).alias("own"),
    )
    edited, following = F.col("own.others")[0], F.col("own.others")[1]
    return marked.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "own.fingerprint",
        edited["fingerprint"].alias("edited_fingerprint"),
        edited["likeness"].alias("near_edited"),
        following["likeness"].alias("near_next"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as counts and a digest."""
    kept = drop_common_lines(documents_of(spark, data_dir).select("doc_id", "text"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality from its text, its source and its language there, and whether to keep it."""
    return rate_documents(documents_of(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and its group of near copies, named by the smallest doc_id."""
    found = near_duplicates(documents_of(spark, data_dir), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids, and the text decoded from them, as counts and digests."""
    decoded = documents_of(spark, data_dir).select("doc_id", BytePairCodec(spark).encode_and_decode().alias("own")).select("doc_id", "own.*")
    return decoded.select("doc_id", token_count().alias("n_tokens"), sha256("token_ids").alias("ids_sha256"), sha256("decoded").alias("decoded_sha256"))


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged so that its middle comes last, and the text rebuilt from that, as digests."""
    rearranged = documents_of(spark, data_dir).select("doc_id", fill_in_middle().alias("own")).select("doc_id", "own.*")
    rebuilt = F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return rearranged.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars", sha256("output").alias("output_sha256"), rebuilt)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual these matches are in all of them."""
    aligned = align_tokenizers(documents_of(spark, data_dir), vocabulary(BYTE_LEVEL_FILE), vocabulary(PIECE_FILE))
    digest = F.when(F.col("groups") == "", "").otherwise(sha256("groups"))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def written_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written to files in document order and read back, as place, number and checksum."""
    path = scratch_path(spark, "token-ids")
    write_token_ids(documents_of(spark, data_dir), path, vocabulary(BYTE_LEVEL_FILE))
    found = read_token_ids(spark, path)
    return found.select("doc_id", "start", token_count().alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
