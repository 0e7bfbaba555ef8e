"""Finding benchmark passages in training documents, also with words exchanged.

Spaced seeds hash only some words of a window: fixed masks leave out the others,
so a hash still matches when a left-out word was replaced. Where a
document and a benchmark item share a seed, the two are laid over each other at that place
and their words compared one by one.

Items are taken in blocks of a fixed number of words. Each block is small
enough to broadcast, whatever the benchmark's size, and no document is shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmend.llm.texts import hashes, utf8

#: Which words of a window count (1) and which are ignored (0).
MASKS = ("1101011", "110010101", "10110000011")

#: Letters in lower case, other ASCII signs as spaces; digits and non-ASCII stay.
FOLD = bytes(b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

BLOCK_WORDS = 1_000_000

TABLE_BITS = 22

FOUND = "array<struct<item_id:long,first_word:int,n_words:int,n_equal:int>>"


def word_hashes(text: bytes) -> np.ndarray:
    return hashes(text.translate(FOLD).split())


def seeds(words: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, the hash at every place where its window fits."""
    for number, mask in enumerate(MASKS):
        fits = max(len(words) - len(mask) + 1, 0)
        seed = np.full(fits, number + 1, np.uint64)
        for at, counts in enumerate(mask):
            if counts == "1":
                seed = (seed ^ words[at : at + fits]) * np.uint64(0x9E3779B97F4A7C15)
                seed ^= seed >> np.uint64(29)
        yield seed


@dataclass(frozen=True)
class Block:
    """Benchmark items with their sorted seeds, and where each seed stands."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    table: np.ndarray


def _block(items: list[tuple[int, np.ndarray]]) -> Block:
    found = [(seed, np.full(len(seed), i), np.arange(len(seed))) for i, (_, words) in enumerate(items) for seed in seeds(words)]
    seed, item, place = (np.concatenate(x) for x in zip(*found))
    order, table = np.argsort(seed), np.zeros(1 << TABLE_BITS, bool)
    table[seed >> np.uint64(64 - TABLE_BITS)] = True
    return Block([i for i, _ in items], [w for _, w in items], seed[order], item[order].astype(np.int32), place[order].astype(np.int32), table)


def _blocks(benchmark: DataFrame) -> Iterator[Block]:
    items: list[tuple[int, np.ndarray]] = []
    size = 0
    for item_id, text in benchmark.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        items.append((item_id, word_hashes(text.encode())))
        size += len(items[-1][1]) + 1
        if size >= BLOCK_WORDS:
            yield _block(items)
            items, size = [], 0
    if items:
        yield _block(items)


def overlap(words: np.ndarray, item: np.ndarray, offset: int, min_words: int, min_share: float) -> tuple[int, int, int] | None:
    """Compare an item laid over a document ``offset`` words from its start.

    Returns first word, length and equal words of the longest stretch made of
    windows of ``min_words`` words (the whole item, if it is shorter)
    with at least ``min_share`` of them equal; None without such a window.
    """
    first, last = max(offset, 0), min(offset + len(item), len(words))
    size = min(min_words, len(item))
    if last - first < size:
        return None
    equal = np.concatenate([[0], np.cumsum(words[first:last] == item[first - offset : last - offset])])
    good = np.flatnonzero(equal[size:] - equal[:-size] >= min_share * size)
    if not len(good):
        return None
    runs = np.split(good, np.flatnonzero(np.diff(good) > size) + 1)
    start, end = max(((int(r[0]), int(r[-1]) + size) for r in runs), key=lambda r: r[1] - r[0])
    return first + start, end - start, int(equal[end] - equal[start])


def matches(text: bytes, block: Block, min_words: int, min_share: float) -> list[dict]:
    """The block's items found in one text, each at its longest overlap."""
    words = word_hashes(text)
    best: dict[int, tuple[int, int, int]] = {}
    seen = set()
    for seed in seeds(words):
        likely = np.flatnonzero(block.table[seed >> np.uint64(64 - TABLE_BITS)])
        low, high = (np.searchsorted(block.seeds, seed[likely], side) for side in ("left", "right"))
        for place, a, b in zip(likely[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
            seen.update(zip(block.item[a:b].tolist(), (place - block.place[a:b]).tolist()))
    for item, offset in sorted(seen):
        found = overlap(words, block.words[item], offset, min_words, min_share)
        if found and found[1:] > best.get(item, (0, 0, 0))[1:]:
            best[item] = found
    return [dict(zip(("item_id", "first_word", "n_words", "n_equal"), (block.ids[i], *found))) for i, found in best.items()]


def _search(block: Broadcast, min_words: int, min_share: float):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("n_equal", pa.int32())]))

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([matches(t, block.value, min_words, min_share) for t in utf8(texts)], kind)

    return search.asNondeterministic()


def _searches(benchmark: DataFrame, min_words: int, min_share: float) -> list:
    context = benchmark.sparkSession.sparkContext
    return [_search(context.broadcast(block), min_words, min_share) for block in _blocks(benchmark)]


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_words: int = 13, min_share: float = 0.8) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it holds a passage of.

    A passage is an overlap of at least ``min_words`` words, or of the whole item
    if that is shorter, in which ``min_share`` of the words are equal, place by place. Case
    of A-Z and ASCII punctuation are ignored. Items of fewer than seven words
    are too short to tell a passage by and match nothing.

    Returns doc_id, item_id, first_word, n_words and n_equal: the longest overlap of
    each pair, counted in words of the document. Items with a null id or text are left out; repeated
    rows of either table give repeated pairs.
    """
    texts = documents.select("doc_id", "text")
    found = [texts.select("doc_id", F.inline(search("text"))) for search in _searches(benchmark, min_words, min_share)]
    return functools.reduce(DataFrame.union, found) if found else texts.select("doc_id", F.inline(F.lit(None).cast(FOUND)))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, min_words: int = 13, min_share: float = 0.8) -> DataFrame:
    """The documents in which ``find_leaks`` finds nothing, with all their columns."""
    for search in _searches(benchmark, min_words, min_share):
        documents = documents.where(F.size(search("text")) == 0)
    return documents
