"""Rearranging documents so that a model learns to fill in their middle.

A text is cut twice, at places counted in characters (code points). The cuts are
made in its UTF-8 bytes. An index lists only the characters of several bytes, with
the bytes that they take beyond one; everywhere else a character is a byte, and
places differ by what the index holds before them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmend.llm.texts import utf8

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: Of 100 documents, how many are rearranged, and how many of these begin with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20


class Places:
    """Converts between places in characters and in bytes of one UTF-8 text."""

    def __init__(self, text: bytes):
        codes = np.frombuffer(text, np.uint8)
        self.bytes = np.flatnonzero(codes >= 0xC0) if not text.isascii() else np.zeros(0, np.int64)
        first = codes[self.bytes]
        #: Bytes beyond one of each listed character and all before it; none at first.
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.characters = self.bytes - self.excess[:-1]
        self.n_characters = len(text) - int(self.excess[-1])

    def to_byte(self, character: int) -> int:
        return character + int(self.excess[np.searchsorted(self.characters, character)])

    def to_character(self, byte: int) -> int:
        """The place of a byte that begins a character, or of the text's end."""
        return byte - int(self.excess[np.searchsorted(self.bytes, byte)])


@dataclass(frozen=True)
class Rearranged:
    n_chars: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def rearrange(text: bytes, name: str) -> Rearranged:
    """Cut and rearrange one text; ``name`` alone decides where and how."""
    digest = hashlib.sha256(name.encode()).hexdigest()
    draws = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
    places = Places(text)
    n = places.n_characters
    if not text or draws[2] % 100 >= REARRANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Rearranged(n, "plain", None, None, text)
    first, last = sorted(draw % (n + 1) for draw in draws[:2])
    a, b = places.to_byte(first), places.to_byte(last)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < SUFFIX_FIRST:
        return Rearranged(n, "spm", first, last - first, b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]))
    return Rearranged(n, "psm", first, last - first, b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]))


def fill_in_middle(text: str = "text", doc_id: str = "doc_id", seed: int = 1) -> Column:
    """Each whole text rearranged: n_chars, form, prefix_chars, middle_chars and output.

    ``form`` is psm (prefix, suffix, middle), spm (suffix first) or plain. Plain texts stay
    as they are and have no cuts: a share of all, empty and null texts, and those that hold
    one of the marks ``<P>``, ``<S>`` and ``<M>`` themselves. The seed and the doc_id decide
    form and cuts, so a rerun gives the same; rows with equal ids, or null ones, share theirs.
    """

    @F.arrow_udf("struct<n_chars:long,form:string,prefix_chars:long,middle_chars:long,output:string>")
    def rearranged(texts: pa.Array, names: pa.Array) -> pa.Array:
        rows = [rearrange(t, name) for t, name in zip(utf8(texts), names.to_pylist())]
        columns = [
            pa.array([r.n_chars for r in rows], pa.int64()),
            pa.array([r.form for r in rows], pa.string()),
            pa.array([r.prefix_chars for r in rows], pa.int64()),
            pa.array([r.middle_chars for r in rows], pa.int64()),
            pa.array([r.output for r in rows], pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, names=["n_chars", "form", "prefix_chars", "middle_chars", "output"])

    name = F.concat_ws(":", F.lit(str(seed)), F.col(doc_id).cast("string"))
    return rearranged.asNondeterministic()(F.col(text), name)


def restored(output: Column, form: Column) -> Column:
    """The text before it was rearranged, from output and form alone."""

    def joined(parts: Column) -> Column:
        # Before the first mark is nothing.
        return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))

    cut = F.transform(F.array(F.split(output, "<[PSM]>")), joined)[0]
    return F.when(form == "plain", output).otherwise(cut)
