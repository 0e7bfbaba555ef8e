"""Encoding each different word of a block of texts once.

Texts are cut before every space or line break that follows another character. No
token of a byte-level vocabulary, or of one whose pieces hold spaces only at their
beginning, reaches across such a place, so the words' ids side by side are the text's.
"""

from __future__ import annotations

import functools
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from seriesmend.llm.byte_pairs import SAFE_CUT

#: Vocabulary files are copied to every executor, so larger ones are refused.
MAX_FILE_BYTES = 64 << 20

#: Bytes of text whose words are numbered together.
BLOCK = 8 << 20

#: Ids of different words that a Python worker remembers before it starts afresh. They bound the words' number and length too.
REMEMBERED = 3 << 20

#: Spaces or line breaks that follow other white space, where a text must not be cut.
UNSAFE = re.compile(r"\s[ \n]")

#: A lone surrogate, which no text from a table can hold.
CUT = "\ud800"

#: Words that the tokenizers library gets as one string, and strings it gets at once: its results are large.
JOINED = 1000
STRINGS = 8


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file's bytes, of a checked size, for all executors."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} has over {MAX_FILE_BYTES} bytes")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def blocks(batches: Iterable[pa.RecordBatch], text: int = 1, size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts whose texts, in column ``text``, have about ``size`` bytes; a longer text is a part."""
    for batch in batches:
        read = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(read // size)) + 1
        for first, last in pairwise([0, *cuts.tolist(), len(read)]):
            yield batch.slice(first, last - first)


def words_of(text: str) -> list[str]:
    """Cut a text at every safe place. One that begins with a space or line break may begin with an empty word."""
    if UNSAFE.search(text):
        return SAFE_CUT.split(text)
    return text.replace(" ", CUT + " ").replace("\n", CUT + "\n").split(CUT)


class WordNumbers:
    """Numbers different words in the order in which they are met."""

    def __init__(self):
        self.numbers = defaultdict(count().__next__)

    def of(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts by number, and where each text begins among them. Every text has at least one word."""
        number = self.numbers.__getitem__
        rows = [np.array(list(map(number, words_of(text))), np.int64) for text in texts]
        return np.concatenate([np.zeros(0, np.int64), *rows]), np.cumsum([0, *map(len, rows)])[:-1]

    def since(self, first: int) -> list[str]:
        """The words numbered from ``first`` on."""
        return list(islice(self.numbers, first, None))


def numbered(texts: Iterable[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words, the words of all texts by number, and where each text begins among them."""
    words = WordNumbers()
    which, starts = words.of(texts)
    return words.since(0), which, starts


def spread_out(which: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where the items of each of ``which`` lists lie in the lists' concatenation, whose ``sizes`` are given."""
    own = sizes[which]
    ends = np.cumsum(own)
    return np.arange(own.sum()) + np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - own), own)


def byte_alphabet() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable characters as themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(c): b for b, c in [*zip(printable, printable), *zip(others, count(256))]}


class ByteLevelWords:
    """A byte-level BPE vocabulary of the tokenizers library; strings that look like special tokens are ordinary text."""

    def __init__(self, file: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(file)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        alphabet, vocabulary = byte_alphabet(), self.tokenizer.get_vocab(with_added_tokens=False)
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = bytes(alphabet.get(c, 0) for c in token)
        self.sizes = np.array([len(t) for t in self.tokens])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        strings, first = [], 0
        for at in range(1, len(words) + 1):
            # Words are joined where their border is safe to cut again.
            if at == len(words) or at - first == JOINED or words[at][:1] not in (" ", "\n") or words[at - 1][-1:].isspace() or not words[at - 1]:
                strings.append("".join(words[first:at]))
                first = at
        encode, ids = self.tokenizer.encode_batch_fast, [np.zeros(0, np.int64)]
        for at in range(0, len(strings), STRINGS):
            ids += [np.array(found.ids, np.int64) for found in encode(strings[at : at + STRINGS], add_special_tokens=False)]
        ids = np.concatenate(ids)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in words]), "right")
        return ids, np.diff(ends, prepend=0)


# Python workers outlive a query, and the next one shares its file anew: only the latest is kept.
@functools.lru_cache(maxsize=1)
def byte_level_words(file: Broadcast) -> ByteLevelWords:
    """The vocabulary of a shared file, built once in each Python worker."""
    return ByteLevelWords(file.value)


class RememberedWords:
    """The ids of words met so far, so that later blocks and tasks of a Python worker encode only new ones."""

    def __init__(self, tokenizer: ByteLevelWords, most: int = REMEMBERED):
        self.tokenizer, self.most = tokenizer, most
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.sizes = WordNumbers(), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts by number, and where each text begins; ``ids`` and ``sizes`` hold each number's ids."""
        if len(self.ids) >= self.most:
            self._forget()
        which, starts = self.words.of(texts)
        ids, sizes = self.tokenizer.encode(self.words.since(len(self.sizes)))
        self.ids, self.sizes = np.append(self.ids, ids.astype(np.uint32)), np.append(self.sizes, sizes)
        return which, starts


@functools.lru_cache(maxsize=1)
def remembered_words(file: Broadcast) -> RememberedWords:
    """The words that this Python worker has encoded with a shared vocabulary file."""
    return RememberedWords(byte_level_words(file))
