"""Fingerprints of texts from their most improbable byte windows.

A byte's information is how rarely it follows the byte before it in the whole
corpus. Windows are ranked by the information they hold, and the
highest within reach of each place is a feature, so texts that share a passage share its
features wherever it stands. Features go into a chain of Bloom filters, and two
chains are compared by the bits they share beyond chance. Which features end a
filter depends on their neighbours' hashes alone, so the cuts move with the text.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmend.llm.texts import utf8

WINDOW = 64

#: Window starts among which one feature is chosen.
REACH = 64

FILTER_BITS = 2048

#: A feature ends a filter if none of so many on either side has a higher hash: about every 160th does.
CUT_REACH = 80
BITS_PER_FEATURE = 5


def _pairs(text: bytes) -> np.ndarray:
    """Each byte with the one before it, as a number below 65,536."""
    codes = np.frombuffer(b"\n" + text, np.uint8).astype(np.int32)
    return codes[:-1] * 256 + codes[1:]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for texts in itertools.batched(utf8(batch.column(0)), 256):
            counts += np.bincount(_pairs(b"\n".join(texts)), minlength=1 << 16)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])


def byte_information(documents: DataFrame, text: str = "text") -> np.ndarray:
    """For each pair of bytes, the second's information after the first, in hundredths of a bit, over all texts."""
    counted = documents.select(F.col(text).cast("string")).mapInArrow(_count_pairs, "pair long, n long")
    rows = counted.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(1 << 16)
    counts[rows["pair"].to_numpy(np.int64)] += rows["n"].to_numpy(float)
    counts = counts.reshape(256, 256)
    return np.round(-100 * np.log2(counts / counts.sum(axis=1, keepdims=True))).astype(np.int64).ravel()


def features(text: bytes, information: np.ndarray) -> list[bytes]:
    """The chosen windows in text order; the whole text if it is shorter than a window."""
    if len(text) <= WINDOW:
        return [text] if text else []
    total = np.concatenate([[0], np.cumsum(information[_pairs(text)])])
    # The first byte of a window counts without its neighbour, which another text may not share.
    held = total[WINDOW:] - total[1 : len(total) - WINDOW + 1]
    best = (held << 32) - np.arange(len(held))  # of equal windows, the first
    width = 1
    while width < REACH and len(best) > width:
        best = np.maximum(best[:-width], best[width:])
        width *= 2
    places = np.unique(-best & 0xFFFFFFFF)
    return [text[p : p + WINDOW] for p in places.tolist()]


def filter_numbers(hashed: np.ndarray) -> np.ndarray:
    """For the hash of each feature, in text order, the number of the filter that it goes into."""
    ends = np.zeros(len(hashed), np.int64)
    if len(hashed) > 2 * CUT_REACH:
        highest = np.lib.stride_tricks.sliding_window_view(hashed, 2 * CUT_REACH + 1).max(axis=1)
        ends[CUT_REACH + 1 : len(hashed) - CUT_REACH + 1] = hashed[CUT_REACH : len(hashed) - CUT_REACH] == highest
    return np.cumsum(ends)


def digest(text: bytes, information: np.ndarray) -> bytes:
    """The chain of Bloom filters that holds a text's features; empty for an empty text."""
    hashed = np.array([xxhash.xxh64_intdigest(f) for f in dict.fromkeys(features(text, information))], np.uint64)
    if not len(hashed):
        return b""
    number = filter_numbers(hashed)
    bits = np.zeros((number[-1] + 1, FILTER_BITS), np.uint8)
    for part in range(BITS_PER_FEATURE):
        bits[number, (hashed >> np.uint64(11 * part) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1).tobytes()


def likeness_of(a: bytes, b: bytes) -> float:
    """How much of the shorter chain the other one holds, from 0 (as by chance) to 1.

    Each filter of the shorter chain counts with its best match, weighted by its bits. Two empty
    chains are alike, an empty and another are not.
    """
    if a == b or not a or not b:
        return float(a == b)
    short, long = sorted((np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in (a, b)), key=lambda f: (len(f), np.bitwise_count(f).sum()))
    sizes, matched = np.bitwise_count(long).sum(axis=1, dtype=float), []
    for one in short:
        size = float(np.bitwise_count(one).sum())
        shared = np.bitwise_count(long & one).sum(axis=1, dtype=float)
        chance, most = size * sizes / FILTER_BITS, np.minimum(size, sizes)
        matched.append((size, max(0.0, ((shared - chance) / np.maximum(most - chance, 1)).max())))
    return min(1.0, sum(size * share for size, share in matched) / sum(size for size, _ in matched))


def fingerprint(spark: SparkSession, information: np.ndarray, text: str = "text") -> Column:
    """The Bloom filter chain of each whole text in base64; an empty string for null and empty texts.

    Equal texts have equal fingerprints. Compare only those made with the same ``information``.
    """
    shared = spark.sparkContext.broadcast(information)

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(digest(t, shared.value)).decode() for t in utf8(texts)], pa.string())

    return digests.asNondeterministic()(F.col(text))


def compare(spark: SparkSession, information: np.ndarray, text: str, others: list[str]) -> Column:
    """Fingerprints of a text and of other texts in its row, and how like its own the others are.

    One struct: fingerprint, and others as an array of (fingerprint, likeness from
    0 to 1) in the order given. Doing both at once needs one Python worker per task.
    """
    shared = spark.sparkContext.broadcast(information)

    @F.arrow_udf("struct<fingerprint:string,others:array<struct<fingerprint:string,likeness:double>>>")
    def compared(columns: pa.Array) -> pa.Array:
        rows = []
        for own, *rest in zip(*(utf8(column) for column in columns.flatten())):
            mark = digest(own, shared.value)
            marks = [digest(other, shared.value) for other in rest]
            rows.append({"fingerprint": base64.b64encode(mark), "others": [{"fingerprint": base64.b64encode(m), "likeness": likeness_of(mark, m)} for m in marks]})
        pair = pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())])
        return pa.array(rows, pa.struct([("fingerprint", pa.string()), ("others", pa.list_(pair))]))

    return compared.asNondeterministic()(F.struct(text, *others))
