"""Words, hashes and checkpoints that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from seriesmend.session import checkpoint_root

#: The characters that separate words and pad lines: space and U+0009 to U+000D.
WHITE_SPACE = " \t\n\x0b\x0c\r"

ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def utf8(column: pa.Array) -> Iterator[bytes]:
    """A string column's values as UTF-8 bytes, nulls as empty; one at a time, as texts may be long."""
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def hashes(words: list[bytes]) -> np.ndarray:
    """XXH64 of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
