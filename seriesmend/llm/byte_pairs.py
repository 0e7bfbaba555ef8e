"""Byte-level BPE token ids for whole texts, and back.

Uses the tiktoken library with a file of merge ranks. Long texts are encoded in
parts, cut before a space or line break that follows another character: no
match of the split pattern crosses such a place, so the ids are the same.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The pattern that the rank files' vocabularies were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Rank files are copied to every executor, so larger ones are refused.
MAX_RANK_BYTES = 64 << 20

PART_CHARS = 50_000
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")


# Python workers outlive a query, and the next one shares its file anew: only the latest is kept.
@functools.lru_cache(maxsize=1)
def _encoding(ranks: Broadcast) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.value.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> list[str]:
    """Cut a text at the first safe place after every ``size`` characters."""
    cuts = [0]
    while len(text) - cuts[-1] > size and (cut := SAFE_CUT.search(text, cuts[-1] + size)):
        cuts.append(cut.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class BytePairCodec:
    """Columns that encode and decode with one rank file, read from ``folder`` (by default $TOKENIZER_DIR)."""

    def __init__(self, spark: SparkSession, folder: str | None = None, rank_file: str = RANK_FILE):
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], rank_file)
        if os.path.getsize(path) > MAX_RANK_BYTES:
            raise ValueError(f"{path} has over {MAX_RANK_BYTES} bytes")
        with open(path, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def encode_and_decode(self, text: str = "text") -> Column:
        """token_ids as from ``encode``, and decoded as from ``decode`` of them, by one Python worker for each task."""
        ranks = self.ranks

        @F.arrow_udf("struct<token_ids:binary,decoded:binary>")
        def both(texts: pa.Array) -> pa.Array:
            encoding, ids, decoded = _encoding(ranks), [], []
            for text in texts:
                found = [np.array(encoding.encode_ordinary(part), "<u4") for part in parts(text.as_py() or "")]
                ids.append(b"".join(part.tobytes() for part in found))
                decoded.append(b"".join(encoding.decode_bytes(part.tolist()) for part in found))
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], names=["token_ids", "decoded"])

        return both.asNondeterministic()(F.col(text))

    def encode(self, text: str = "text") -> Column:
        """Token ids of each whole text as little-endian unsigned 32-bit integers; none for a null or empty text.

        Strings that look like special tokens are ordinary text.
        """
        ranks = self.ranks

        @F.arrow_udf("binary")
        def ids(texts: pa.Array) -> pa.Array:
            encode = _encoding(ranks).encode_ordinary
            return pa.array([b"".join(np.array(encode(p), "<u4").tobytes() for p in parts(t or "")) for t in texts.to_pylist()], pa.binary())

        return ids.asNondeterministic()(F.col(text))

    def decode(self, ids: str = "token_ids") -> Column:
        """The bytes that encoded ids stand for; null ids give none."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decoded(packed: pa.Array) -> pa.Array:
            decode = _encoding(ranks).decode_bytes
            return pa.array([decode(np.frombuffer(i or b"", "<u4").tolist()) for i in packed.to_pylist()], pa.binary())

        return decoded.asNondeterministic()(F.col(ids))


def token_count(ids: str = "token_ids") -> Column:
    return F.floor(F.octet_length(ids) / 4)
