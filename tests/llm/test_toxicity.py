"""Held-out accuracy, smoothing that sums to one, and odd rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmend.llm import toxicity
from seriesmend.llm.toxicity import fit_toxicity
from seriesmend.llm.word_evidence import count_words, letter_probabilities
from tests.llm.conftest import made_up_text


def test_held_out_documents_are_told_apart(spark):
    """Made-up texts; every tenth word of the toxic ones starts with an invented insult."""
    draw, rows = random.Random(5), []
    for doc_id in range(600):
        words = made_up_text(doc_id, 60).split()
        if doc_id % 4 == 0:
            words[::10] = [f"zwurg{w[:2]}" for w in words[::10]]
        rows.append((doc_id, " ".join(words), int(doc_id % 4 == 0), draw.random() < 0.3))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int, held_out boolean")
    model = fit_toxicity(documents, documents.where("not held_out").select("doc_id", "toxic"))
    unseen = documents.where("held_out").select("toxic", model.score(spark).alias("score")).collect()
    assert len(unseen) > 100
    assert np.mean([(r["score"] >= 0.3) == (r["toxic"] == 1) for r in unseen]) > 0.97


def test_insults_made_of_common_syllables_are_told_apart(spark):
    """Made-up texts; a twelfth of the words in toxic ones begin with three syllables that are common elsewhere."""
    draw, rows = random.Random(6), []
    for doc_id in range(800):
        words = ["".join(draw.choices(["ka", "lo", "mi", "pe", "ru", "ta", "no", "si"], k=draw.randint(2, 5))) for _ in range(120)]
        if doc_id % 4 == 0:
            words[::12] = [f"mipeka{w}" for w in words[::12]]
        rows.append((doc_id, " ".join(words), int(doc_id % 4 == 0), draw.random() < 0.3))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int, held_out boolean")
    model = fit_toxicity(documents, documents.where("not held_out").select("doc_id", "toxic"))
    unseen = documents.where("held_out").select("toxic", model.score(spark).alias("score")).collect()
    assert np.mean([r["score"] >= 0.3 for r in unseen if r["toxic"]]) > 0.9
    assert np.mean([r["score"] >= 0.3 for r in unseen if not r["toxic"]]) < 0.1


def labelled_texts(spark):
    return spark.createDataFrame([(made_up_text(i, 300), i % 2, i < 2) for i in range(6)], "text string, toxic int, held_back boolean")


def test_letters_after_a_beginning_sum_to_one(spark):
    found = letter_probabilities(count_words(labelled_texts(spark)))
    names = ["p_a", "p_b", "p_part_a", "p_part_b"]
    sums = found.groupBy("before").agg(*(F.sum(name).alias(name) for name in names)).collect()
    assert len(sums) > 50 and np.allclose([[r[name] for name in names] for r in sums], 1)


def test_probabilities_equal_a_plain_count(spark):
    """Counts every beginning of every word by hand and smooths it letter by letter."""
    rows = [r for r in labelled_texts(spark).collect()]
    after = {kind: defaultdict(Counter) for kind in (0, 1)}
    for row in rows:
        for word in row["text"].encode().split():
            for at in range(len(word) + 1):
                after[row["toxic"]][word[:at]][word[at : at + 1]] += 1

    def mixed(counts, letter, shorter):
        total = sum(counts.values())
        kept = {k: n - 0.75 if n > 1 else 0.0 for k, n in counts.items()}
        return (kept.get(letter, 0.0) + (total - sum(kept.values())) * shorter) / total if total else shorter

    expected = []
    for start in after[0].keys() | after[1].keys():
        both = after[0][start] + after[1][start]
        for letter in both:
            shared = mixed(both, letter, 1 / len(both))
            expected.append((after[0][start][letter], after[1][start][letter], *(mixed(after[kind][start], letter, shared) for kind in (0, 1))))
    found = letter_probabilities(count_words(labelled_texts(spark))).select("a", "b", "p_a", "p_b").collect()
    assert len(found) == len(expected) and np.allclose(sorted(map(tuple, found)), sorted(expected))


def test_smoothed_probabilities_sum_to_one():
    counts = np.random.default_rng(3).poisson(0.3, (toxicity.SYMBOLS,) * 3)
    shorter = np.full(toxicity.SYMBOLS, 1 / toxicity.SYMBOLS)
    assert np.allclose(toxicity._smoothed(counts, shorter).sum(-1), 1)


def test_odd_rows(spark, documents, no_documents):
    labels = spark.createDataFrame([(3, 1), (6, 0), (7, 0), (8, None), (9, 5), (50, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0), labels.where("toxic = 1")):
        model = fit_toxicity(documents, known)
        scores = [r[0] for r in documents.select(model.score(spark)).collect()]
        assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    assert fit_toxicity(documents, labels.limit(0)).score is not None
    empty = [r[0] for r in documents.where(F.coalesce("text", F.lit("")) == "").select(fit_toxicity(documents, labels.limit(0)).score(spark)).collect()]
    assert empty == pytest.approx([0.5, 0.5])
    assert no_documents.select(fit_toxicity(no_documents, labels).score(spark)).count() == 0
