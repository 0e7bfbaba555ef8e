"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint has one bit per bit of a 64-bit hash, set when more than half of
the document's word shingles set it. Documents whose fingerprints differ in a
few bits are linked, and linked documents form components.

Only different fingerprints are compared, so copies cost nothing. Fingerprints
within three bits agree on one quarter of their bits, and on one quarter of
the rest; sixteen such keys of 28 bits send every pair that may link to a common
task. There, a tree over the fingerprints in Gray-code order keeps the bits that
each subtree shares. Two subtrees are skipped as soon as their shared
bits differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmend.llm.components import connected_components
from seriesmend.llm.texts import ASCII_LOWER, cut_lineage, utf8

SEED = 42

#: Fingerprints that are compared directly, without a further subtree.
LEAF = 64


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(words) - size] + 1]).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    hashed = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())], ">u8")
    for at in range(0, len(hashed), 1 << 16):
        ones += np.unpackbits(hashed[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashed)).view(">i8")[0])


def fingerprint(text: str = "text", shingle_words: int = 3) -> Column:
    """SimHash of each whole text as a long; null and empty texts have fingerprint 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle_words) for t in utf8(texts)], pa.int64())

    return simhash.asNondeterministic()(F.col(text))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray-code sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _joined(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Roots after linking ``left`` with ``right``; a root is its group's lowest position."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]


def linked_groups(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For different ``codes`` in Gray order, the position of the first code linked to each, directly or not."""
    roots = np.arange(len(codes))
    shared: dict[tuple[int, int], tuple[int, int]] = {}

    def bits(node: tuple[int, int]) -> tuple[int, int]:
        """The bits that all codes of a subtree share: which, and their values."""
        if node not in shared:
            own = codes[node[0] : node[1]]
            every, some = int(np.bitwise_and.reduce(own)), int(np.bitwise_or.reduce(own))
            shared[node] = ~(every ^ some) & (1 << 64) - 1, every
        return shared[node]

    pairs = [((0, len(codes)), (0, len(codes)))]
    while pairs:
        a, b = pairs.pop()
        (mask_a, bits_a), (mask_b, bits_b) = bits(a), bits(b)
        if ((bits_a ^ bits_b) & mask_a & mask_b).bit_count() > max_bits:
            continue
        if max(a[1] - a[0], b[1] - b[0]) <= LEAF:
            first, second = roots[a[0] : a[1]], roots[b[0] : b[1]]
            if first.min() == first.max() == second.min() == second.max():
                continue
            near = np.bitwise_count(codes[a[0] : a[1], None] ^ codes[None, b[0] : b[1]]) <= max_bits
            left, right = np.nonzero(near)
            roots = _joined(roots, left + a[0], right + b[0])
        elif a == b:
            middle = (a[0] + a[1]) // 2
            low, high = (a[0], middle), (middle, a[1])
            pairs += [(low, high), (high, high), (low, low)]
        else:
            if a[1] - a[0] < b[1] - b[0]:
                a, b = b, a
            middle = (a[0] + a[1]) // 2
            pairs += [((a[0], middle), b), ((middle, a[1]), b)]
    return roots


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each key's fingerprints, from rows (key, code) sorted by key: one per linked code at most."""
    held = np.zeros((2, 0), np.int64)

    def found(rows: np.ndarray) -> pa.RecordBatch:
        keys, codes = rows
        edges = [np.zeros((2, 0), np.int64)]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(keys)])
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = codes[start : start + size].view(np.uint64)
            own = own[np.argsort(gray_rank(own))]
            roots = linked_groups(own, max_bits)
            far = np.flatnonzero(roots != np.arange(size))
            edges.append(np.stack([own[far], own[roots[far]]]).view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(edges, axis=1)], ["a", "b"])

    for batch in batches:
        held = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in (0, 1)])], axis=1)
        if held.shape[1]:
            last = np.searchsorted(held[0], held[0, -1])
            yield found(held[:, :last])
            held = held[:, last:].copy()
    yield found(held)


def _keys(code: Column) -> Column:
    """Sixteen keys: a quarter of the bits and a quarter of the rest, with which quarters they are."""
    keys = []
    for quarter in range(4):
        turned = F.shiftleft(code, 16 * quarter).bitwiseOR(F.shiftrightunsigned(code, 64 - 16 * quarter)) if quarter else code
        top = F.shiftrightunsigned(turned, 48)
        for part in range(4):
            rest = F.shiftrightunsigned(turned, 12 * part).bitwiseAND(0xFFF)
            keys.append(F.shiftleft(top, 16).bitwiseOR(F.shiftleft(rest, 4)).bitwiseOR(F.lit(quarter * 4 + part)))
    return F.array(*keys)


def link_fingerprints(fingerprints: DataFrame, code: str = "code", max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``max_bits`` (0 to 3) bits.

    ``fingerprints`` holds each one once. Within a key only links that join two
    groups are kept, so there are never more than sixteen for a fingerprint.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3: more could miss links")
    keyed = fingerprints.select(F.explode(_keys(F.col(code))).alias("key"), F.col(code).alias("code"))
    dealt = keyed.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document (doc_id, text): its fingerprint and the smallest doc_id it is linked with, itself included.

    Returns doc_id, fingerprint (long) and component_id. Equal texts always
    share a component, texts without words have fingerprint 0 and
    are linked like any other, and a null doc_id never names a component that has another.
    """
    marked = cut_lineage(documents.select("doc_id", fingerprint(shingle_words=shingle_words).alias("code")))
    codes = marked.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(link_fingerprints(codes, max_bits=max_bits))
    grouped = codes.join(components.withColumnRenamed("node", "code"), "code", "left")
    grouped = grouped.select("code", "first_id", F.coalesce("component", "code").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("code", "component_id")
    return marked.join(named, "code").select("doc_id", F.col("code").alias("fingerprint"), "component_id")
