"""Fingerprints tell shared text from other text; neighbours follow doc_id."""

import numpy as np
import pytest

from seriesmend.llm.digests import byte_information, compare, digest, features, fingerprint, likeness_of
from seriesmend.llm.neighbours import with_next_text
from tests.llm.conftest import made_up_text


@pytest.fixture(scope="module")
def information(documents):
    return byte_information(documents)


def test_likeness_follows_the_shared_part(information):
    texts = [made_up_text(i, 900).encode() for i in range(12)]
    own = [digest(t, information) for t in texts]
    for i, text in enumerate(texts[:-1]):
        half = digest(text[: len(text) // 2] + texts[i + 1][: len(text) // 2], information)
        moved = digest(b"Before. " + text, information)
        assert likeness_of(own[i], own[i]) == 1 and likeness_of(own[i], moved) > 0.85
        assert 0.25 < likeness_of(own[i], half) < 0.8
        assert likeness_of(own[i], own[i + 1]) == likeness_of(own[i + 1], own[i]) < 0.15


def test_text_put_before_a_long_one_leaves_it_alike(information):
    long = made_up_text(20, 16_000).encode()
    for words in (100, 400, 700):
        longer = made_up_text(21, words).encode() + b" " + long
        assert likeness_of(digest(long, information), digest(longer, information)) > 0.9


def test_windows_hold_the_most_information_in_reach(information):
    text = made_up_text(5, 100).encode()
    pairs = [0, *np.frombuffer(text, np.uint8).tolist()]
    held = [sum(information[pairs[i] * 256 + pairs[i + 1]] for i in range(s + 1, s + 64)) for s in range(len(text) - 63)]
    chosen = sorted({max(range(s, s + 64), key=lambda i: (held[i], -i)) for s in range(len(held) - 63)})
    assert features(text, information) == [text[p : p + 64] for p in chosen]


def test_next_text_goes_down_and_around(spark):
    ids = [5, 9, 1, 7, 3, 1000, -4, 20, 21, 22]
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids] + [(None, "none")], "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["next_text"] for r in with_next_text(rows).collect()}
    order = [*sorted(ids, reverse=True), None]
    assert found == {a: f"text {b}" if b is not None else "none" for a, b in zip(order, [*order[1:], order[0]])}


def test_odd_rows(spark, documents, no_documents, information):
    rows = with_next_text(documents)
    assert rows.count() == documents.count() and with_next_text(no_documents).count() == 0
    marked = documents.select("doc_id", fingerprint(spark, information).alias("a"), compare(spark, information, "text", ["text", "score"]).alias("own")).collect()
    marks = {r["doc_id"]: r["a"] for r in marked}
    assert marks[0] == marks[1] == "" and marks[3] == marks[4] != marks[2]
    assert all(r["own"]["fingerprint"] == r["a"] == r["own"]["others"][0]["fingerprint"] for r in marked)
    assert {r["own"]["others"][0]["likeness"] for r in marked} == {1.0}
    assert byte_information(no_documents).shape == (1 << 16,)
