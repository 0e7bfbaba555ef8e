"""How much each beginning of a word speaks for one of two classes of text.

The words of both classes form one tree of letters. In each class, a letter's
probability after the word so far backs off by Kneser-Ney to that in both classes
together, and this one to how many beginnings the letter follows. The tree
is a grouped table that grows with the corpus, so whole words of any length count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmend.llm.texts import utf8

DISCOUNT = 0.75

#: Bytes of text that are looked at together.
BLOCK = 1 << 20

#: Changes a beginning's number into that of any unknown letter after it.
OTHER = np.uint64(0x9E3779B97F4A7C15)

#: The share of a text's words that its class is expected to show in.
SHARE = 0.02

FACTOR = 0xD6E8FEB86659FD93
POWERS = np.cumprod(np.r_[np.uint64(1), np.full(BLOCK + 2, FACTOR, np.uint64)])
INVERSE = np.uint64(pow(FACTOR, -(BLOCK + 2), 1 << 64))
VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

#: The characters between words, as ``IN_WORD`` has them.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

COUNTS = ["a", "b", "part_a", "part_b"]


def share_of_class(ratios: np.ndarray, share: float) -> np.ndarray:
    """How much likelier each part of a text is if a share of the parts comes from class 1 than if none does, from log-ratios."""
    return np.log1p(share * np.expm1(np.minimum(ratios, 20)))


def pieces(text: bytes) -> list[bytes]:
    """A text as pieces of at most ``BLOCK`` bytes that end between words where they can."""
    found, start = [], 0
    while len(text) - start > BLOCK:
        end = max(text.rfind(sign, start, start + BLOCK) for sign in (b" ", b"\n")) + 1 or start + BLOCK
        found.append(text[start:end])
        start = end
    return [*found, text[start:]]


def beginnings(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of a word and the one after it: the numbers of the word before and with it, and the byte.

    All bytes outside words count as the same one, 0.
    """
    codes = np.frombuffer(b" " + text + b" ", np.uint8)
    inside = IN_WORD[codes]
    codes = np.where(inside, codes, 0)
    total = np.cumsum(VALUES[codes] * POWERS[: len(codes)])
    # Sums since the word began, brought to the same power wherever it stands.
    last = np.maximum.accumulate(np.where(inside, 0, np.arange(len(codes))))
    places = np.flatnonzero(inside[1:] | inside[:-1]) + 1
    start = last[places - 1]
    number = (total[places] - total[start]) * POWERS[BLOCK + 2 - start] * INVERSE
    number ^= number >> np.uint64(32)
    return np.where(start == places - 1, np.uint64(0), np.roll(number, 1)), number, codes[places]


def count_words(labelled: DataFrame) -> DataFrame:
    """How often each word stands in the texts of (text, toxic 0 or 1, held_back): a and b by class, part_a and part_b without held-back texts."""
    words = labelled.select(F.explode(F.split("text", NO_WORD)).alias("word"), "toxic", "held_back").where("word != ''")
    ordinary, toxic = (F.col("toxic") == label for label in (0, 1))
    counted = {"a": ordinary, "b": toxic, "part_a": ordinary & ~F.col("held_back"), "part_b": toxic & ~F.col("held_back")}
    return words.groupBy("word").agg(*(F.count_if(rows).alias(name) for name, rows in counted.items()))


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words as counts of their beginnings, added up within blocks of words."""

    def spelled(words: list[bytes], counts: list[np.ndarray]) -> pa.RecordBatch:
        before, number, codes = beginnings(b" ".join(words))
        _, at, same = np.unique(number, return_index=True, return_inverse=True)
        # Each word has a place for every byte and one for its end.
        places = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 1)
        totals = [np.bincount(same, c[places]).astype(np.int64) for c in np.array(counts, float).T]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (before[at].view(np.int64), number[at].view(np.int64), codes[at].astype(np.int32), *totals)], ["before", "number", "letter", *COUNTS])

    words, counts, size = [], [], 0
    for batch in batches:
        for word, *own in zip(utf8(batch.column(0)), *(batch.column(name).to_pylist() for name in COUNTS)):
            for piece in pieces(word):
                if size + len(piece) + 1 > BLOCK and words:
                    yield spelled(words, counts)
                    words, counts, size = [], [], 0
                words.append(piece)
                counts.append(own)
                size += len(piece) + 1
    if words:
        yield spelled(words, counts)


def _discounted(n):
    """What a count keeps; of a single occurrence, all goes to the shorter distribution."""
    return F.when(n > 1, n - DISCOUNT).otherwise(0.0)


def letter_probabilities(words: DataFrame) -> DataFrame:
    """From ``count_words``: per beginning of a word, its last letter's probability in each class (p_a, p_b, p_part_a, p_part_b).

    ``rest_a`` and so on are the shares of the shorter distribution after the beginning without that letter.
    """
    spelled = words.mapInArrow(_spell, f"before long, number long, letter int, {', '.join(f'{name} long' for name in COUNTS)}").repartition("before")
    counts = spelled.groupBy("before", "number", "letter").agg(*(F.sum(name).alias(name) for name in COUNTS))
    same = Window.partitionBy("before")
    for a, b, both in (("a", "b", "both"), ("part_a", "part_b", "part_both")):
        counts = counts.withColumn(both, F.col(a) + F.col(b))
        for kind in (a, b, both):
            total = F.sum(kind).over(same)
            rest = F.when(total > 0, 1 - F.sum(_discounted(F.col(kind))).over(same) / total).otherwise(1.0)
            kept = F.when(total > 0, _discounted(F.col(kind)) / total).otherwise(0.0)
            # Letters after a beginning are few, so their share there stands for the lowest distribution.
            counts = counts.withColumn(f"kept_{kind}", kept).withColumn(f"rest_{kind}", rest).withColumn("letters", F.count("*").over(same))
        shorter = F.col(f"kept_{both}") + F.col(f"rest_{both}") / F.col("letters")
        for kind in (a, b):
            counts = counts.withColumn(f"p_{kind}", F.col(f"kept_{kind}") + F.col(f"rest_{kind}") * shorter)
    return counts


@dataclass(frozen=True)
class WordEvidence:
    """Log-ratios of beginnings in order of their numbers, after which comes the highest number.

    ``starts`` says where the numbers with the same first ``bits`` bits begin.
    """

    numbers: np.ndarray
    ratios: np.ndarray
    starts: np.ndarray
    bits: int

    @classmethod
    def of(cls, numbers: np.ndarray, ratios: np.ndarray) -> WordEvidence:
        """``numbers`` in ascending order, and the log-ratio of each."""
        bits = len(numbers).bit_length() + 1
        starts = np.searchsorted(numbers, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)
        return cls(np.append(numbers, np.uint64(2**64 - 1)), np.append(ratios, np.float32(0)), starts, bits)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which numbers are known, and their log-ratios, 0 for others."""
        at, left = self.starts[numbers >> np.uint64(64 - self.bits)], np.arange(len(numbers))
        while len(left):
            left = left[self.numbers[at[left]] < numbers[left]]
            at[left] += 1
        known = self.numbers[at] == numbers
        return known, np.where(known, self.ratios[at], 0)

    def of_words(self, text: bytes) -> np.ndarray:
        """Each word's log-probability in class 1 less that in class 0."""
        before, number, codes = beginnings(text)
        known, ratios = self.find(number)
        # The first unknown letter after a known beginning; what follows it is as likely in both classes.
        first = np.flatnonzero(~known & (np.roll(known, 1) | (before == 0)))
        ratios[first] = self.find(before[first] ^ OTHER)[1]
        return np.add.reduceat(ratios, np.r_[0, np.flatnonzero(codes[:-1] == 0) + 1]) if len(ratios) else ratios

    def of_text(self, text: bytes) -> float:
        """Per word, how much likelier a text is if a share of its words comes from class 1 than if none does.

        Words are compared with the text's middle one, so that a language or subject that is
        rarer in class 1 does not speak against a text.
        """
        words = np.concatenate([self.of_words(piece) for piece in pieces(text)])
        return float(share_of_class(words - np.median(words), SHARE).mean(dtype=float)) if len(words) else 0.0


def fit_word_evidence(words: DataFrame) -> tuple[WordEvidence, WordEvidence]:
    """Learn from ``count_words``: without the held-back texts, and from all.

    A letter seen at most once in each class says what any unknown letter there
    says, so it needs no entry of its own.
    """
    found = letter_probabilities(words).where("a > 1 or b > 1")

    def entry(number: Column, kind: str) -> Column:
        ratios = (F.ln(F.col(f"{kind}_{part}b") / F.col(f"{kind}_{part}a")).cast("float").alias(name) for part, name in (("part_", "part"), ("", "whole")))
        return F.struct(number.alias("number"), *ratios)

    own, other = entry(F.col("number"), "p"), entry(F.col("before").bitwiseXOR(F.lit(int(OTHER.view(np.int64)))), "rest")
    first = F.col("number") == F.min("number").over(Window.partitionBy("before"))
    rows = found.select(F.when(first, F.array(own, other)).otherwise(F.array(own)).alias("entries")).select(F.inline("entries")).toArrow()
    numbers = rows["number"].to_numpy().view(np.uint64)
    order = np.argsort(numbers)
    part = WordEvidence.of(numbers[order], rows["part"].to_numpy()[order])
    return part, replace(part, ratios=np.append(rows["whole"].to_numpy()[order], np.float32(0)))
