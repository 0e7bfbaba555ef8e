"""Repeated words and bytes against listing every window in Python."""

import random
from collections import Counter

import pytest

from seriesmend.llm import repeats
from seriesmend.llm.repeats import drop_repeated_bytes, drop_repeated_words
from tests.llm.conftest import made_up_text


def expected(sequences, length):
    """Per sequence, which places a repeated window covers."""
    count = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if count[tuple(s[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        yield gone


@pytest.fixture(scope="module")
def passages(spark):
    """Copies, near copies, passages just long enough or one short, and periodic texts."""
    draw, texts = random.Random(3), [None, "", "a", "la " * 30, "la " * 9, "x" * 90, "é" * 45]
    base = made_up_text(0, 120)
    texts += [base, base, base + "!", *(base[:at] + "#" + base[at + 1 :] for at in draw.sample(range(len(base)), 12))]
    for i in range(40):
        source = made_up_text(draw.randrange(6), 100)
        start = draw.randrange(300)
        texts.append(made_up_text(50 + i, 20) + source[start : start + draw.randint(20, 120)] + made_up_text(90 + i, 20))
    rows = [*enumerate(texts), (7, base), (None, base[5:90])]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_runs_hold_every_window_once(monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 50)
    for text in (made_up_text(1, 300), "la " * 300, "a b"):
        codes = repeats.word_codes(text.encode())
        _, _, starts, sizes, _ = repeats.runs(codes, 9)
        assert [s + i for s, n in zip(starts, sizes) for i in range(n)] == list(range(max(len(codes) - 8, 0)))


@pytest.mark.parametrize("cell_bits", [25, 14])
def test_repeated_words(passages, cell_bits):
    rows, documents = passages
    words = [(text or "").encode().split() for _, text in rows]
    wanted = Counter()
    for (doc_id, _), own, gone in zip(rows, words, expected(words, 7)):
        wanted[doc_id, len(own), sum(gone), b" ".join(w for w, g in zip(own, gone) if not g).decode()] += 1
    assert Counter(map(tuple, drop_repeated_words(documents, words=7, cell_bits=cell_bits).collect())) == wanted


def test_repeated_bytes(passages):
    rows, documents = passages
    texts = [(text or "").encode() for _, text in rows]
    wanted = Counter()
    for (doc_id, _), own, gone in zip(rows, texts, expected(texts, 40)):
        stretches = sum(g and not before for g, before in zip(gone, [False, *gone]))
        wanted[doc_id, len(own), sum(gone), stretches, bytes(b for b, g in zip(own, gone) if not g)] += 1
    found = Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in drop_repeated_bytes(documents, length=40).collect())
    assert found == wanted


def test_odd_rows(documents, no_documents):
    for drop in (drop_repeated_words, drop_repeated_bytes):
        assert drop(documents).count() == documents.count()
        assert drop(no_documents).count() == 0
