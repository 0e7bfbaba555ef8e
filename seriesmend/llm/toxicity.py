"""Toxicity scores from class-conditional Kneser-Ney language models.

Two models of four-symbol sequences, one for toxic and one for ordinary text,
share their backoff distributions. A document's score is the difference of its
two log-likelihoods per symbol, to which that of its words is added, turned into a
probability. Sequences of letters also catch insults inside compounds, and words,
counted letter by letter from their beginning, those made of common syllables.

Bytes fold to 32 symbols, so the sequences have 32^4 entries for any corpus. The
table of words grows with the labelled texts, of which at most ``max_labelled`` are
used. Both are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.llm.texts import utf8
from seriesmend.llm.word_evidence import WordEvidence, count_words, fit_word_evidence, share_of_class

SYMBOLS = 32
ORDER = 4
SEQUENCES = SYMBOLS**ORDER
DISCOUNT = 0.75

#: Labelled documents that the models learn from, at most, so that their table of words stays small enough for every task.
MAX_LABELLED = 200_000

#: The share of a toxic text's sequences that its class is expected to show in.
SHARE = 0.01

#: Sequences that a task counts at once.
BLOCK = 1 << 22


KINDS = ["ordinary", "toxic", "held_ordinary", "held_toxic"]


def _fold() -> np.ndarray:
    """Each byte's symbol: white space, 26 letters, digits, other signs, three for non-ASCII."""
    symbols = np.full(256, 28, np.int32)
    symbols[[9, 10, 11, 12, 13, 32]] = 0
    symbols[48:58] = 27
    for letter in range(26):
        symbols[[65 + letter, 97 + letter]] = 1 + letter
    symbols[0x80:0xC0] = 29
    symbols[0xC0:0xC4] = 30
    symbols[0xC4:] = 31
    return symbols


FOLD = _fold()


def sequences(text: bytes) -> np.ndarray:
    """The number of the four-symbol sequence that ends at each byte."""
    folded = np.concatenate([np.zeros(ORDER - 1, np.int32), FOLD[np.frombuffer(text, np.uint8)]])
    numbers = folded[: len(text)]
    for at in range(1, ORDER):
        numbers = numbers * SYMBOLS + folded[at : at + len(text)]
    return numbers


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences by class and by whether their text is held back."""
    counts = np.zeros((4, SEQUENCES), np.int64)
    waiting, sizes = [[], [], [], []], [0] * 4

    def add(kind: int) -> None:
        if waiting[kind]:
            counts[kind] += np.bincount(np.concatenate(waiting[kind]), minlength=SEQUENCES)
        waiting[kind], sizes[kind] = [], 0

    for batch in batches:
        for text, toxic, held_back in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            kind = toxic + 2 * held_back
            waiting[kind].append(sequences(text))
            sizes[kind] += len(text)
            if sizes[kind] >= BLOCK:
                add(kind)
    for kind in range(4):
        add(kind)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *counts[:, seen])], ["sequence", *KINDS])


def _smoothed(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney: discounted counts plus the freed mass spread by ``shorter``."""
    total = counts.sum(-1, keepdims=True)
    followers = (counts > 0).sum(-1, keepdims=True)
    mixed = np.maximum(counts - DISCOUNT, 0) + DISCOUNT * followers * shorter
    return np.where(total > 0, mixed / np.maximum(total, 1), shorter)


def log_ratios(ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Per sequence, the toxic less the ordinary log-probability of its last symbol.

    Both classes back off to the same counts: those of the sequence in either
    class, and below them the numbers of different symbols seen before shorter ones.
    """
    both = (ordinary + toxic).reshape((SYMBOLS,) * ORDER)
    shared = np.full(SYMBOLS, 1 / SYMBOLS)
    for length in range(1, ORDER):
        longer = (both > 0).any(axis=tuple(range(ORDER - length - 1)))
        shared = _smoothed(longer.sum(axis=0), shared)
    shared = _smoothed(both, shared)
    toxic_model, ordinary_model = (_smoothed(counts.reshape(both.shape), shared) for counts in (toxic, ordinary))
    return (np.log(toxic_model) - np.log(ordinary_model)).ravel()


def _fit_sequences(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """What each sequence says, learnt without the held-back texts, and from all."""
    counted = labelled.mapInArrow(_count, f"sequence long, {', '.join(f'{kind} long' for kind in KINDS)}")
    totals = counted.groupBy("sequence").agg(*(F.sum(kind).alias(kind) for kind in KINDS)).toPandas()
    counts = np.zeros((4, SEQUENCES), np.int64)
    counts[:, totals["sequence"].to_numpy(np.int64)] = totals[KINDS].to_numpy(np.int64).T
    part, whole = (share_of_class(log_ratios(*own), SHARE).astype(np.float32) for own in (counts[:2], counts[:2] + counts[2:]))
    return part, whole


def _fit_probability(rows: DataFrame) -> tuple[float, float]:
    """Logistic intercept and slope from ``ratio`` to the probability of ``toxic``.

    Ratios are counted in steps of 0.0001 between -2 and 2, so what reaches the
    Spark driver has a fixed size. A few imagined rows of each class on both
    sides of 0 keep the fit finite when the labels are few or separable.
    """
    bounded = F.greatest(F.least("ratio", F.lit(2.0)), F.lit(-2.0))
    steps = rows.groupBy(F.round(bounded * 10_000).cast("int").alias("step"), "toxic").count().toPandas()
    x = np.concatenate([steps["step"].to_numpy(float) / 100, [-0.5, 0.5, -0.5, 0.5]])
    y = np.concatenate([steps["toxic"].to_numpy(float), [0, 0, 1, 1]])
    weight = np.concatenate([steps["count"].to_numpy(float), [0.5, 0.05, 0.05, 0.5]])
    features, fitted = np.stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(fitted @ features, -30, 30)))
        change = np.linalg.solve((features * (weight * p * (1 - p))) @ features.T + 1e-6 * np.eye(2), features @ (weight * (y - p)))
        fitted += change * min(1.0, 2 / np.abs(change).max(initial=1e-9))
        if np.abs(change).max() < 1e-6:
            break
    return float(fitted[0]), float(fitted[1]) * 100


@dataclass(frozen=True)
class ToxicityModel:
    """``ratios``: what each sequence says for the toxic class; ``words``: what words say; the rest makes a probability of them."""

    ratios: np.ndarray
    words: WordEvidence
    intercept: float = 0.0
    slope: float = 1.0

    def log_ratio(self, spark: SparkSession, text: str = "text") -> Column:
        """Toxic less ordinary log-likelihood of each whole text, per symbol and per word; 0 for an empty or null one."""
        shared = spark.sparkContext.broadcast((self.ratios, self.words))

        @F.arrow_udf("double")
        def mean_ratio(texts: pa.Array) -> pa.Array:
            ratios, words = shared.value
            return pa.array([float(ratios[sequences(t)].mean(dtype=np.float64)) + words.of_text(t) if t else 0.0 for t in utf8(texts)], pa.float64())

        return mean_ratio.asNondeterministic()(F.lower(text))

    def score(self, spark: SparkSession, text: str = "text") -> Column:
        """Probability from 0 to 1 that a text is toxic."""
        return 1 / (1 + F.exp(-(self.log_ratio(spark, text) * self.slope + self.intercept)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the texts of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Of more than ``max_labelled`` labels, about as many are chosen by a hash of doc_id.
    A first model is counted on three quarters of the labelled documents. The others, which
    it has not seen, fit the step from log-likelihoods to a probability.
    The model that scores is counted on all. Both counts come from one pass.
    Labels other than 0 and 1 and unlabelled documents teach nothing; without
    any label every score is that of an even chance.
    """
    spark = documents.sparkSession
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_labelled / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("chosen")), F.lit(1_000_000_007)) < share * 1_000_000_007)
    # At most about max_labelled rows of two numbers, so texts need no shuffle.
    counted = documents.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    counted = counted.select("text", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held_back"))

    models = [ToxicityModel(*both) for both in zip(_fit_sequences(counted), fit_word_evidence(count_words(counted)))]
    probability = _fit_probability(counted.where("held_back").select(models[0].log_ratio(spark).alias("ratio"), "toxic"))
    return replace(models[1], intercept=probability[0], slope=probability[1])
