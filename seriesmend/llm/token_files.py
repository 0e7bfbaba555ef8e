"""Token ids of a corpus in a compact binary table, in document order.

Ids are cut into blocks of a fixed size. A block's ids are transposed into planes, one
for each byte (or bit) of a 32-bit id, and every plane is compressed on its own: high
planes hold little else than zeros. A row of the table is a chunk of whole documents,
with an index of where each plane ends and how many ids each document has, so that any
chunk can be read alone. Spark writes the rows as Parquet, so a lost task leaves nothing behind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmend.llm.distinct_words import blocks, remembered_words, shared_file, spread_out

BLOCK_IDS = 1 << 16

#: Bytes of text that are encoded together.
BLOCK_BYTES = 4 << 20

#: Documents share a chunk until it has so many ids.
CHUNK_IDS = 1 << 20

LEVEL = 3


def planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """Transpose unsigned 32-bit ids into planes of 8 bits or 1 bit, the lowest first."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        columns = np.packbits(np.unpackbits(columns, axis=1, bitorder="little"), axis=0)
    return [plane.tobytes() for plane in np.ascontiguousarray(columns.T)]


def ids_of(found: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that were transposed into these planes."""
    columns = np.stack([np.frombuffer(plane, np.uint8) for plane in found], axis=1)
    if len(found) == 32:
        columns = np.packbits(np.unpackbits(columns, axis=0, count=n), axis=1, bitorder="little")
    return np.ascontiguousarray(columns).view("<u4").ravel()


def pack(ids: np.ndarray, bits: int) -> tuple[bytes, list[int]]:
    """The compressed planes of all blocks, and where each ends."""
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    packed = [compress(plane) for at in range(0, len(ids), BLOCK_IDS) for plane in planes(ids[at : at + BLOCK_IDS], bits)]
    return b"".join(packed), np.cumsum([len(p) for p in packed], dtype=np.int64).tolist()


def unpack(packed: bytes, ends: list[int], n: int) -> np.ndarray:
    """The ``n`` ids that were packed."""
    expand, found = zstandard.ZstdDecompressor().decompress, memoryview(packed)
    opened = [expand(found[a:b]) for a, b in pairwise([0, *ends])]
    sizes = [min(BLOCK_IDS, n - at) for at in range(0, n, BLOCK_IDS)]
    each = len(opened) // max(len(sizes), 1)
    return np.concatenate([np.zeros(0, "<u4"), *(ids_of(opened[i * each : (i + 1) * each], size) for i, size in enumerate(sizes))])


def _chunks(vocabulary: Broadcast, end_id: int, bits: int) -> Callable:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, known = TaskContext.get().partitionId(), 0, remembered_words(vocabulary)
        for batch in blocks(batches, size=BLOCK_BYTES):
            which, starts = known.encode(text or "" for text in batch.column(1).to_pylist())
            # The end of a document is one more word.
            which = np.insert(which, np.append(starts[1:], len(which)), len(known.sizes))
            starts = starts + np.arange(len(starts))
            ids, sizes = np.append(known.ids, np.uint32(end_id)), np.append(known.sizes, 1)
            lengths = np.add.reduceat(sizes[which], starts)
            ids = ids[spread_out(which, sizes)]
            ends = np.cumsum(lengths)
            cuts = np.flatnonzero(np.diff((ends - 1) // CHUNK_IDS)) + 1
            for first, last in pairwise([0, *cuts.tolist(), len(lengths)]):
                own = ids[ends[first] - lengths[first] : ends[last - 1]]
                packed, index = pack(own, bits)
                documents = pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), batch.column(0).slice(first, last - first))
                columns = [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(own)], pa.int64()), documents]
                columns += [pa.array([lengths[first:last]], pa.list_(pa.int64())), pa.array([packed], pa.binary()), pa.array([index], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["part", "before", "n_ids", "doc_ids", "lengths", "planes", "ends"])
                before += len(own)

    return encoded


def write_token_ids(documents: DataFrame, path: str, vocabulary: str, end_id: int = 0, plane_bits: int = 8) -> None:
    """Encode every whole text and write the ids to a new folder, by ascending doc_id, nulls last.

    ``vocabulary`` is a byte-level tokenizer file of the tokenizers library. Strings that look like
    special tokens are ordinary text. ``end_id`` follows each document; a null or empty text is
    only that. Rows with equal ids are kept one after another, in an order set by their texts.
    ``plane_bits`` is 8 for byte planes or 1 for bit planes.
    """
    if plane_bits not in (1, 8):
        raise ValueError(f"plane_bits must be 1 or 8, got {plane_bits}")
    file = shared_file(documents.sparkSession, vocabulary)
    kind = documents.schema["doc_id"].dataType.simpleString()
    # The texts' hashes split a doc_id that many rows share.
    order = [F.col("doc_id").asc_nulls_last(), F.col("tie").asc()]
    ordered = documents.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"part int, before long, n_ids long, doc_ids array<{kind}>, lengths array<long>, planes binary, ends array<long>"
    chunks = ordered.select("doc_id", "text").mapInArrow(_chunks(file, end_id, plane_bits), schema)
    chunks.write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            start, n, lengths, packed, ends = (batch.column(name)[row].as_py() for name in ("start", "n_ids", "lengths", "planes", "ends"))
            ids, places = unpack(packed, ends, n).tobytes(), np.cumsum([0, *lengths])
            texts = pa.array([ids[4 * a : 4 * b] for a, b in pairwise(places.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[row].values, pa.array(start + places[:-1]), texts], ["doc_id", "start", "token_ids"])


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read written ids back: doc_id, start (ids of all documents before it) and token_ids.

    ``token_ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    chunks = spark.read.parquet(path)
    # One row for each task that wrote, so ordering them in one place is cheap.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    placed = chunks.join(F.broadcast(parts), "part").withColumn("start", F.col("earlier") + F.col("before"))
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    wanted = placed.select("doc_ids", "start", "n_ids", "lengths", "planes", "ends")
    return wanted.mapInArrow(_documents, f"doc_id {kind}, start long, token_ids binary")
