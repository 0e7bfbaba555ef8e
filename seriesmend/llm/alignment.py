"""Which tokens of one tokenizer stand for which of another, counted over a corpus.

Both tokenizers write the same bytes, so where a token of each ends at one byte, the
two are linked. One of them then ends with the other's bytes. The pairs that this
allows follow from the vocabularies and do not grow with the corpus; a minimal perfect
hash numbers them. A first pass over the texts adds up a vector of counts per task, by
these numbers, and the vectors are summed as a tree. A second pass aligns the texts
again and looks up the counts.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmend.llm.distinct_words import ByteLevelWords, blocks, byte_level_words, numbered, shared_file, spread_out

SPACE_SIGN = "▁"

#: Count vectors that one task adds up.
BRANCHES = 16

#: Words aligned at once.
WORDS = 1 << 14


class PairIndex:
    """Numbers n different 64-bit keys from 0 to n - 1. Stored keys verify what is looked up.

    Keys alone in their cell of a bit row stay there; the others go on to the next row.
    A key's number is how many taken cells come before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.rows, left, taken = [], keys.astype(np.uint64), []
        while len(left):
            size = 2 * len(left) + 1
            cells = self._cells(left, len(self.rows), size)
            held = np.bincount(cells, minlength=size)
            self.rows.append((sum(map(len, taken)), size))
            taken.append(held == 1)
            left = left[held[cells] > 1]
        self.taken = np.concatenate([np.zeros(0, bool), *taken])
        self.numbers = np.cumsum(self.taken) - 1
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._numbers(keys.astype(np.uint64))] = keys

    @staticmethod
    def _cells(keys: np.ndarray, row: int, size: int) -> np.ndarray:
        mixed = (keys ^ keys >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15 + 2 * row)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for row, (before, size) in enumerate(self.rows):
            cells = before + self._cells(keys[left], row, size)
            here = self.taken[cells]
            found[left[here]] = self.numbers[cells[here]]
            left = left[~here]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of keys; any other key is an error."""
        keys = keys.astype(np.uint64)
        found = self._numbers(keys)
        if len(keys) and not (len(self.keys) and (self.keys[found] == keys).all()):
            raise KeyError("a pair is not in the index")
        return found


class PieceWords:
    """A sentencepiece BPE model whose pieces hold spaces only at their beginning."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        if any(SPACE_SIGN in piece.lstrip(SPACE_SIGN) for piece in pieces):
            raise ValueError("pieces of this model reach across words")
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_SIGN, " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(t) for t in self.tokens])
        self.space = self.model.piece_to_id(SPACE_SIGN)

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word as it stands inside a text: the model adds a space before every string it gets."""
        found = self.model.encode([w[1:] if w.startswith(" ") else w for w in words], num_threads=1)
        return [[self.space] if w == " " else ids if w.startswith(" ") else ids[1:] for w, ids in zip(words, found)]


# Python workers outlive a query, and the next one shares its file anew: only the latest is kept.
@functools.lru_cache(maxsize=1)
def _piece_words(file: Broadcast) -> PieceWords:
    return PieceWords(file.value)


def possible_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Every pair of ids of which one token ends with the other, as a * 2^32 + b."""

    def ends(longer: list[bytes], shorter: list[bytes]) -> Iterator[tuple[int, int]]:
        by_bytes = defaultdict(list)
        for number, token in enumerate(shorter):
            by_bytes[token].append(number)
        for number, token in enumerate(longer):
            for at in range(len(token)):
                for other in by_bytes.get(token[at:], ()):
                    yield number, other

    found = {x << 32 | y for x, y in ends(a, b)} | {x << 32 | y for y, x in ends(b, a)}
    return np.array(sorted(found), np.uint64)


@dataclass(frozen=True)
class Aligned:
    """The words of a block, aligned: columns have an entry per word, ``links`` one per link, in order."""

    sound: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    groups: list[str]


def _written(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, n_words: int, last: np.ndarray) -> list[str]:
    """Each word's groups as ``a1,a2|b1;a3|b2,b3;``; ``of_a`` and ``of_b`` give each token's group, ``last`` each word's end in groups."""
    group = np.concatenate([of_a, of_b])
    order = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), group))
    side, group, ids = (order >= len(a)), group[order], np.concatenate([a, b])[order]
    ends = np.append((side[1:] != side[:-1]) | (group[1:] != group[:-1]), True) if len(ids) else np.zeros(0, bool)
    signs = np.where(ends, np.where(side, ";", "|"), ",")
    parts = [f"{i}{s}" for i, s in zip(ids.tolist(), signs.tolist())]
    cuts = np.searchsorted(group, last).tolist()
    return ["".join(parts[x:y]) for x, y in zip([0, *cuts], cuts)]


def align_words(words: list[str], a: ByteLevelWords, b: PieceWords, index: PairIndex, written: bool) -> Aligned:
    """Align different words, each once. A word is sound if both tokenizers keep its bytes."""
    parts = [_align(words[at : at + WORDS], a, b, index, written) for at in range(0, max(len(words), 1), WORDS)]
    columns = ("sound", "n_a", "n_b", "n_links", "links")
    return Aligned(*(np.concatenate([getattr(part, name) for part in parts]) for name in columns), [g for part in parts for g in part.groups])


def _align(words: list[str], a: ByteLevelWords, b: PieceWords, index: PairIndex, written: bool) -> Aligned:
    ids_a, n_a = a.encode(words)
    found_b = b.encode(words)
    sound = np.array([b"".join(map(b.tokens.__getitem__, ids)) == word.encode() for word, ids in zip(words, found_b)], bool)
    ids_a, n_a = ids_a[np.repeat(sound, n_a)], n_a * sound
    n_b = np.array([len(ids) for ids in found_b], np.int64) * sound
    ids_b = np.array([i for ids, kept in zip(found_b, sound) if kept for i in ids], np.int64)
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    at = np.searchsorted(ends_b, ends_a)
    linked = np.append(ends_b, -1)[at] == ends_a
    links = index.find(ids_a[linked].astype(np.uint64) << np.uint64(32) | ids_b[at[linked]].astype(np.uint64))
    before = np.concatenate([[0], np.cumsum(linked)])
    last = before[np.cumsum(n_a)]
    groups = []
    if written:
        groups = _written(ids_a, ids_b, before[:-1], np.searchsorted(ends_a[linked], ends_b), len(words), last)
    return Aligned(sound, n_a, n_b, np.diff(last, prepend=0), links, groups)


@dataclass(frozen=True)
class Aligner:
    """Both tokenizers and the index of their pairs, as shared with the executors."""

    byte_level: Broadcast
    pieces: Broadcast
    index: Broadcast

    def blocks(self, batches: Iterator[pa.RecordBatch], written: bool) -> Iterator[tuple[pa.RecordBatch, Aligned, np.ndarray, np.ndarray, np.ndarray]]:
        """Per block of documents: its rows, the aligned words, the texts by word number, where each text begins, and which texts have tokens."""
        a, b, index = byte_level_words(self.byte_level), _piece_words(self.pieces), self.index.value
        for batch in blocks(batches):
            texts = batch.column(1).to_pylist()
            words, which, starts = numbered(" " + (text or "") for text in texts)
            aligned = align_words(words, a, b, index, written)
            sound = np.logical_and.reduceat(aligned.sound[which], starts) if len(texts) else np.zeros(0, bool)
            yield batch, aligned, which, starts, sound & np.array([bool(text) for text in texts], bool)


def _count(aligner: Aligner) -> Callable:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(aligner.index.value.keys), np.int64)
        for _, words, which, starts, kept in aligner.blocks(batches, written=False):
            lengths = np.diff(np.append(starts, len(which)))
            uses = np.bincount(which[np.repeat(kept, lengths)], minlength=len(words.sound))
            counts += np.bincount(words.links, np.repeat(uses, words.n_links), len(counts)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([counts.tobytes()])], ["node", "counts"])

    return counted


def _added(vectors: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_py(), np.int64) for v in vectors.column("counts"))
    return pa.table({"node": vectors.column("node")[:1], "counts": pa.array([total.tobytes()])})


def pair_counts(texts: DataFrame, aligner: Aligner) -> np.ndarray:
    """How many links of the whole corpus hold each pair, by the pair's number."""
    vectors, left = texts.mapInArrow(_count(aligner), "node long, counts binary"), texts.rdd.getNumPartitions()
    while left > 1:
        nodes = vectors.withColumn("node", F.floor(F.col("node") / BRANCHES)).groupBy("node")
        vectors = nodes.applyInArrow(_added, "node long, counts binary")
        left = -(-left // BRANCHES)
    return sum((np.frombuffer(row.counts, np.int64) for row in vectors.collect()), np.zeros(len(aligner.index.value.keys), np.int64))


RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _look_up(aligner: Aligner, counts: Broadcast) -> Callable:
    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_pair, best = counts.value
        for batch, words, which, starts, kept in aligner.blocks(batches, written=True):
            word = np.repeat(np.arange(len(words.sound)), words.n_links)
            n_best, count_sum = np.zeros((2, len(words.sound)), np.int64)
            np.add.at(n_best, word, best[words.links])
            np.add.at(count_sum, word, of_pair[words.links])
            columns = [pa.array(np.add.reduceat(c[which], starts) * kept) for c in (words.n_a, words.n_b, words.n_links, words.n_links, n_best, count_sum)]
            ends = np.append(starts[1:], len(which))
            groups = ["".join(map(words.groups.__getitem__, which[x:y].tolist()))[:-1] if k else "" for x, y, k in zip(starts, ends, kept)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(groups, pa.string())], ["doc_id", *(c.split()[0] for c in RESULT.split(", "))])

    return looked_up


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align two tokenizers over every whole text, and count each linked pair of ids over all texts.

    ``byte_level`` (A) is a byte-level BPE file of the tokenizers library, ``pieces`` (B) a sentencepiece
    BPE model. Both encode a space and the text; strings that look like special tokens are ordinary text.
    Returns doc_id and

    - n_a, n_b: tokens of A and B;
    - n_groups: parts between neighbouring bytes where tokens of both end; groups lists their ids
      as ``a1,a2|b1;a3|b2,b3``;
    - n_links: tokens of A and B that end together; one pair closes each group;
    - n_best: links whose pair is linked most often of all with its B id, ties included;
    - count_sum: over its links, how often the corpus links their pair.

    A null or empty text, and one whose bytes a tokenizer does not keep, has no tokens: zeros and no groups.
    """
    spark = documents.sparkSession
    files = shared_file(spark, byte_level), shared_file(spark, pieces)
    index = PairIndex(possible_pairs(byte_level_words(files[0]).tokens, _piece_words(files[1]).tokens))
    aligner = Aligner(*files, spark.sparkContext.broadcast(index))
    texts = documents.select("doc_id", "text")
    counts = pair_counts(texts, aligner)
    of_b = (index.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(int(of_b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, of_b, counts)
    shared = spark.sparkContext.broadcast((counts, counts == most[of_b]))
    return texts.mapInArrow(_look_up(aligner, shared), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {RESULT}")
