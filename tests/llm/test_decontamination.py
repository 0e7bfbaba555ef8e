"""Benchmark passages with exchanged words are found; other documents are not."""

import random

from seriesmend.llm import decontamination
from seriesmend.llm.decontamination import drop_leaks, find_leaks
from tests.llm.conftest import made_up_text


def exchanged(text, share, seed):
    draw = random.Random(seed)
    return " ".join("other" if draw.random() < share else w.capitalize() + "," for w in text.split())


def test_passages_are_found_despite_exchanged_words(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 60)  # several blocks
    items = {i: " ".join(f"{w}{i}" for w in made_up_text(i, 15 + 3 * i).split()) for i in range(10)}
    rows = [(i, f"{made_up_text(100 + i, 50)} {exchanged(text, 0.1, i)} {made_up_text(200 + i, 50)}") for i, text in items.items()]
    rows += [(100 + i, made_up_text(300 + i, 400)) for i in range(20)]
    rows += [(200, items[9]), (201, " ".join(items[9].split()[10:30])), (202, " ".join(items[9].split()[10:19]))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (98, None), (None, "x"), (99, "")], "item_id long, text string")
    found = find_leaks(documents, benchmark).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    assert pairs == {(i, i) for i in range(10)} | {(200, 9), (201, 9)}
    whole = next(r for r in found if r["doc_id"] == 200)
    assert (whole["first_word"], whole["n_words"], whole["n_equal"]) == (0, 42, 42)
    left = {r["doc_id"] for r in drop_leaks(documents, benchmark).collect()}
    assert left == {100 + i for i in range(20)} | {202}


def test_odd_rows(spark, documents, no_documents):
    benchmark = spark.createDataFrame([(1, "one"), (2, made_up_text(1, 40))], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(documents, benchmark).collect()} == {(6, 2)}
    assert drop_leaks(documents, benchmark).columns == documents.columns
    assert find_leaks(no_documents, benchmark).count() == 0
    assert find_leaks(documents, benchmark.limit(0)).count() == 0
    assert drop_leaks(documents, benchmark.limit(0)).count() == documents.count()
