"""Held-out accuracy on made-up junk, shrinking of small sites, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from seriesmend.llm.quality import rate_documents, surface
from tests.llm.conftest import made_up_text


def test_unseen_junk_is_told_apart_and_sites_count(spark):
    rows = []
    for i in range(400):
        host = "bad" if i % 4 == 0 else "good"
        junk = i % 20 < 5 if host == "good" else i % 20 < 16
        text = made_up_text(i, 80)
        rows.append((i, text.upper().replace(" ", "!! ") if junk else text, host, "a" if i % 3 else "b", int(not junk)))
    rows.append((1000, made_up_text(1000, 80).upper().replace(" ", "!! "), "tiny", "a", 0))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    rated = rate_documents(documents, documents.where("doc_id % 3 > 0")).drop("quality").join(documents, "doc_id").collect()
    assert len(rated) == len(rows)
    assert sum(r["keep"] == (r["quality"] == 1) for r in rated) > 0.98 * len(rows)
    site = {r["source"]: r["site_quality"] for r in rated}
    assert site["bad"] < site["tiny"] < site["good"]


def test_repeats_late_in_a_long_text_count():
    clean = random.Random(1).randbytes(600_000).hex().encode()
    assert surface(clean + b"again " * 400_000)[-1] < 0.4 * surface(clean)[-1]


def test_odd_rows(documents, no_documents):
    labels = documents.select("doc_id", F.lit(1).alias("quality"))
    placed = documents.withColumnsRenamed({"score": "source", "n_dropped": "lang"})
    assert rate_documents(placed, labels).count() == documents.count()
    assert [r["quality"] for r in rate_documents(placed, labels.limit(0)).collect()] == pytest.approx([0.5] * documents.count())
    assert rate_documents(no_documents, labels, host="score", path="n_dropped").count() == 0
