"""Rearranged texts against slicing characters, and the way back."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from seriesmend.llm.fill_in_middle import Places, fill_in_middle, restored


def by_characters(text: str, doc_id: object) -> tuple:
    digest = hashlib.sha256((f"1:{doc_id}" if doc_id is not None else "1").encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_places_in_characters_and_bytes():
    text = "aé€\U0001f600b" * 3 + "plain"
    places, byte = Places(text.encode()), 0
    assert places.n_characters == len(text)
    for at, character in enumerate([*text, ""]):
        assert (places.to_byte(at), places.to_character(byte)) == (byte, at)
        byte += len(character.encode())


def test_equals_slicing_and_restores(spark, documents, odd_texts):
    # Made-up texts that hold a mark, or parts of one at every border.
    marks = ["a <P> b", "<M>", "<S<S<P<P<M<M", "S>P>M>S>P>M>", "é<é>S" * 50]
    more = spark.createDataFrame([(100 + i, t, "x", "y") for i, t in enumerate(marks * 40)], documents.schema)
    rows = documents.union(more).select("doc_id", "text", fill_in_middle().alias("own")).select("doc_id", "text", "own.*")
    found = rows.withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == documents.count() + len(marks) * 40
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    for row in found:
        assert tuple(row[2:7]) == by_characters(row.text or "", row.doc_id)
        assert row.restored == (row.text or "")


def test_no_documents(no_documents):
    assert no_documents.select(fill_in_middle()).count() == 0
