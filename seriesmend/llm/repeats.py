"""Removing passages that stand in more than one place, from one document or many.

A window is a fixed number of consecutive words or bytes. Every window has an
anchor: of the shorter sequences inside it, the one with the smallest hash. Equal
windows have equal anchors at the same place, and neighbouring windows mostly share
theirs, so a run of windows is handled as one row.

1. Count-min sketches of the anchors, one per partition, are merged. They may count
   too much but never too little, so windows whose anchor they count once are unique.
2. The other runs are grouped exactly. Equal runs repeat as a whole.
   What turns out to be unique is few, so that is what goes back to the texts.
3. Where different runs share an anchor, as at the edges of a shared passage, one copy
   of each run is taken apart and its pieces are grouped, down to single windows. Only
   pieces whose windows have text in common with another piece are taken apart further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmend.llm.texts import hashes, utf8
from seriesmend.session import scratch_path

#: Each of the sketch's two rows has a cell for so many bytes of text, about ten for each anchor, so that the share
#: of unique windows that it lets through stays the same. They go to the exact grouping, which costs time but changes no result.
CELL_BYTES = 8

#: Cells of a row, as a power of two: 14 at least, and at most what is small enough to broadcast (32 MB).
FEWEST_BITS, MOST_BITS = 14, 27

#: Windows hashed at once in a long text.
BLOCK = 1 << 22

FACTOR = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 24) - 1)

_powers = np.ones((2, 1), np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


def word_codes(text: bytes) -> np.ndarray:
    return hashes(text.split())


def byte_codes(text: bytes) -> np.ndarray:
    return BYTE_CODES[np.frombuffer(text, np.uint8)]


class Windows:
    """Hashes of any sequence in one text, from sums that are built once."""

    def __init__(self, codes: np.ndarray):
        global _powers
        if _powers.shape[1] <= len(codes):
            factors = np.full((2, 2 * len(codes) + 1), FACTOR, np.uint64)
            factors[1] = pow(FACTOR, -1, 1 << 64)
            factors[:, 0] = 1
            _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers[0, : len(codes)], dtype=np.uint64)])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the sequences of ``length`` that begin at ``starts``."""
        return _mixed((self.sums[starts + length] - self.sums[starts]) * _powers[1, starts])

    def all(self, first: int, last: int, length: int) -> np.ndarray:
        """Hashes of the sequences that begin from ``first`` up to ``last``."""
        return _mixed((self.sums[first + length : last + length] - self.sums[first:last]) * _powers[1, first:last])

    def runs(self, starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
        """Hashes of runs of windows; a run's first and last window together hold all of its text."""
        return _mixed(self.at(starts, length) * np.uint64(3) + self.at(starts + sizes - 1, length) + sizes.astype(np.uint64))


def runs(codes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Each run of windows with one anchor: anchor, hash, start, number of windows, and how far the anchor is from the start."""
    found, windows, inner = [], Windows(codes), length // 2
    reach = length - inner + 1
    for first in range(0, len(codes) - length + 1, BLOCK):
        last = min(first + BLOCK, len(codes) - length + 1)
        grams = windows.all(first, last + reach - 1, inner)
        least, width = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < reach:
            least = np.minimum(least[: width - reach], least[reach - width :])
        places = (least & PLACE).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        sizes = np.diff(np.append(starts, len(places)))
        found.append((grams[places[starts]], windows.runs(first + starts, sizes, length), first + starts, sizes, places[starts] - starts))
    if not found:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    return tuple(np.concatenate(part) for part in zip(*found))


def _cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each anchor in either row of the sketch."""
    high, low = anchors >> np.uint64(64 - bits), anchors & np.uint64((1 << bits) - 1)
    return np.stack([high, low + np.uint64(1 << bits)]).astype(np.int64)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()], list(columns))


RUNS = "key long not null, anchor long not null, run long not null, start long, n long, lead long, copies long"


def _run_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = zip(*(parts or [(np.zeros(0, np.int64),) * 7]))
    return _batch(**{part.split()[0]: np.concatenate(column) for part, column in zip(RUNS.split(", "), columns)})


def _repeated_cells(texts: DataFrame, codes: Callable, length: int, cell_bits: int) -> np.ndarray:
    """The sketch's cells that count two or more, as bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = [runs(codes(text), length)[0] for text in utf8(batch.column(0))]
            cells, n = np.unique(_cells(np.concatenate([np.zeros(0, np.uint64), *anchors]), cell_bits), return_counts=True)
            yield _batch(cell=cells, n=n)

    counts = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    numbered = counts.where("n > 1").select((F.col("cell") + 1).alias("number"))
    bits = numbered.groupBy(F.bitmap_bucket_number("number").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    repeated = np.zeros((2 << cell_bits) // 8, np.uint8)
    for part, held in bits.collect():
        repeated[(part - 1) * 4096 : part * 4096] = np.frombuffer(held, np.uint8)
    return repeated


def _likely_runs(text: bytes, codes: Callable, length: int, repeated: np.ndarray, cell_bits: int) -> list[np.ndarray]:
    """The runs whose anchor the sketch counts twice or more."""
    own = runs(codes(text), length)
    cells = _cells(own[0], cell_bits)
    twice = np.flatnonzero((repeated[cells >> 3] >> (cells & 7) & 1).all(axis=0))
    return [column[twice] for column in own]


def _all_likely_runs(codes: Callable, length: int, repeated: Broadcast, cell_bits: int) -> Callable:
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                own = _likely_runs(text, codes, length, repeated.value, cell_bits)
                parts.append((np.full(len(own[0]), key), *own, np.ones(len(own[0]), np.int64)))
            yield _run_batch(parts)

    return likely


def _pieces(codes: Callable, length: int, size: int) -> Callable:
    """Cut runs into pieces of up to ``size`` windows, at fixed distances from the anchor so that equal windows meet.

    A piece's anchor is the text that all windows of a full piece share.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for key, text, edges in zip(*(batch.column(name).to_pylist() for name in ("key", "text", "edges"))):
                hashed = Windows(codes(text.encode()))
                start, n, lead, copies = np.array([(e["start"], e["n"], e["lead"], e["copies"]) for e in edges]).T
                nearest = (lead - n + 1) // size
                count = lead // size - nearest + 1
                start, n, lead, copies, nearest, before = (np.repeat(c, count) for c in (start, n, lead, copies, nearest, np.cumsum(count) - count))
                shared = start + lead - size * (nearest + np.arange(len(start)) - before)
                first, last = np.maximum(start, shared - size + 1), np.minimum(start + n - 1, shared)
                sizes = last - first + 1
                anchor, run = hashed.at(shared, length - size + 1), hashed.runs(first, sizes, length)
                parts.append((np.full(len(first), key), anchor, run, first, sizes, start + lead - first, copies))
            yield _run_batch(parts)

    return pieces


def _kinds(found: DataFrame) -> DataFrame:
    """Each different run once, with the place of one copy and the number of copies."""
    place = F.min("key").alias("key"), F.min_by("start", "key").alias("start"), F.min("n").alias("n"), F.min("lead").alias("lead")
    return found.groupBy("anchor", "run").agg(F.sum("copies").alias("copies"), *place)


def unique_windows(texts: DataFrame, likely: Callable, codes: Callable, length: int, sizes: tuple[int, ...]) -> DataFrame:
    """Per text (key, text and others), the windows of likely runs that start nowhere else: key and spans (start, n windows, lead).

    ``sizes`` are the windows in a piece each time that runs are taken apart; the last is 1.
    """
    folder = scratch_path(texts.sparkSession, "runs")
    _kinds(texts.select("key", "text").mapInArrow(likely, RUNS)).write.parquet(folder)
    # Without nulls, both joins below read one shuffle.
    found = kinds = texts.sparkSession.read.parquet(folder).where("anchor is not null")
    unique = []
    for size in sizes:
        mixed = found.groupBy("anchor").agg(F.min("run").alias("least"), F.max("run").alias("most")).where("least < most").select("anchor")
        unique.append(kinds.join(mixed, "anchor", "left_anti"))
        edges = kinds.join(mixed, "anchor", "left_semi").groupBy("key").agg(F.collect_list(F.struct("start", "n", "lead", "copies")).alias("edges"))
        # All columns of the texts are handed on, here and by the caller, so that they are shuffled once for all.
        found = texts.join(edges, "key").mapInArrow(_pieces(codes, length, size), RUNS)
        kinds = _kinds(found)
    # With the same columns as the edges, the unique runs come from the same shuffle.
    spans = [part.where("copies = 1").select("key", F.struct("start", "n", "lead").alias("span")) for part in (*unique, kinds)]
    return reduce(DataFrame.union, spans).groupBy("key").agg(F.collect_list("span").alias("spans"))


def _covered(size: int, likely: list[np.ndarray], unique: list[dict] | None, length: int) -> np.ndarray:
    """Which words or bytes lie in a repeated window: one of the likely runs that is not known as unique."""
    steps = np.zeros(size + 1, np.int64)
    alone = np.array([(s["start"], s["n"]) for s in unique or []], np.int64).reshape(-1, 2).T
    for (starts, n), step in ((likely[2:4], 1), (alone, -1)):
        np.add.at(steps, starts, step)
        np.add.at(steps, starts + n, -step)
    edges = np.diff(np.cumsum(steps), prepend=0)
    covered = np.zeros(size + 1, np.int64)
    covered[edges > 0] = 1
    np.add.at(covered, np.flatnonzero(edges < 0) - 1 + length, -1)
    return np.cumsum(covered[:-1]) > 0


def _without_repeats(documents: DataFrame, codes: Callable, length: int, sizes: tuple[int, ...], cut: Callable, result: str, cell_bits: int | None) -> DataFrame:
    """Find the repeated places of each document and let ``cut`` make the result columns."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    if cell_bits is None:
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        cell_bits = min(max((size // CELL_BYTES).bit_length(), FEWEST_BITS), MOST_BITS)
    repeated = documents.sparkSession.sparkContext.broadcast(_repeated_cells(texts, codes, length, cell_bits))
    unique = unique_windows(texts, _all_likely_runs(codes, length, repeated, cell_bits), codes, length, sizes)

    @F.arrow_udf(result)
    def shortened(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [cut(t, _likely_runs(t, codes, length, repeated.value, cell_bits), s.as_py()) for t, s in zip(utf8(text), spans)]
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*rows)], names=[part.split(":")[0] for part in result[7:-1].split(",")])

    marked = texts.join(unique, "key", "left")
    return marked.select("doc_id", shortened.asNondeterministic()("text", "spans").alias("out")).select("doc_id", "out.*")


def drop_repeated_words(documents: DataFrame, words: int = 35, cell_bits: int | None = None) -> DataFrame:
    """Remove every word in a window of ``words`` words that also starts anywhere else, the same document included.

    Takes doc_id and text, and returns doc_id, n_words (before), n_removed and kept: the other words, joined by
    single spaces. All windows are judged on the texts as given. Shorter texts
    stay whole; rows that are equal repeat each other.
    """

    def cut(text: bytes, likely: list[np.ndarray], unique: list[dict] | None) -> tuple[int, int, str]:
        own = text.split()
        gone = _covered(len(own), likely, unique, words)
        kept = [own[i] for i in np.flatnonzero(~gone).tolist()]
        return len(own), len(own) - len(kept), b" ".join(kept).decode()

    return _without_repeats(documents, word_codes, words, (1,), cut, "struct<n_words:long,n_removed:long,kept:string>", cell_bits)


def drop_repeated_bytes(documents: DataFrame, length: int = 200, cell_bits: int | None = None) -> DataFrame:
    """Remove every byte of a string of ``length`` UTF-8 bytes that also starts anywhere else, the same document included.

    Takes doc_id and text, and returns doc_id, n_bytes (before), n_removed, n_spans (removed stretches) and kept:
    the other bytes, which may end or begin inside a character. All strings are judged on
    the texts as given, and none reaches from one document into another.
    """

    def cut(text: bytes, likely: list[np.ndarray], unique: list[dict] | None) -> tuple[int, int, int, bytes]:
        gone = _covered(len(text), likely, unique, length)
        stretches = int((np.diff(gone, prepend=False) & gone).sum())
        return len(text), int(gone.sum()), stretches, np.frombuffer(text, np.uint8)[~gone].tobytes()

    return _without_repeats(documents, byte_codes, length, (min(8, length), 1), cut, "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>", cell_bits)
