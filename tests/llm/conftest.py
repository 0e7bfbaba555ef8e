"""Small document tables with odd rows, for every corpus operator's tests."""

from __future__ import annotations

import random

import pytest

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "pe", "ru", "ta") for b in ("no", "sil", "der", "fa", "gon", "wé", "x")]


def made_up_text(seed: int, words: int) -> str:
    """Invented words in lines of about twelve."""
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + draw.choice(["\n"] + [" "] * 11) for _ in range(words)).strip()


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " \n\t ", "one", "one", "\n\n", made_up_text(1, 30_000), "É A é a K k", "x" * 5000, "\x1f \x0b 　  "]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """Odd texts with extra columns named like the operators' own results; the last two rows are equal."""
    rows = [(i, t, "clash", "clash") for i, t in enumerate(odd_texts)]
    rows += [(None, "no id", None, None), (50, "twice", "a", "b"), (50, "twice", "a", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_dropped string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
