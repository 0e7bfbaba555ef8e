"""Aligned tokenizers against encoding whole texts and comparing every pair of ends."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from seriesmend.llm.alignment import PairIndex, align_tokenizers
from seriesmend.llm.distinct_words import byte_alphabet


def test_pair_index_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 5000, dtype=np.uint64))
    index = PairIndex(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        index.find(np.array([1 << 60], np.uint64))
    assert len(PairIndex(keys[:0]).find(keys[:0])) == 0


def tokens(text: str, a: Tokenizer, b: sentencepiece.SentencePieceProcessor) -> tuple[list, list]:
    """(id, end in bytes) of both, none where the bytes differ."""
    alphabet, whole, found = byte_alphabet(), (" " + text).encode(), ([], [])
    if not text:
        return found
    own = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    other = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
    for side, parts in zip(found, (own, other)):
        if b"".join(t for _, t in parts) != whole:
            return [], []
        end = 0
        for i, t in parts:
            side.append((i, end := end + len(t)))
    return found


def test_equals_brute_force(spark, documents, no_documents):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    # Made-up texts: special tokens as text, a sign that one model reads as a space, unusual white space.
    odd = ["a <|endoftext|> b </s>", "a▁b c", "a\t b\n\n  c　 d\x1f e\x85 f  ", "\n a", "naïve 中文 words  ", "the the then"]
    rows = documents.union(spark.createDataFrame([(100 + i, t, "x", "y") for i, t in enumerate(odd)], documents.schema))
    found = align_tokenizers(rows, *files).collect()
    texts = [r.text or "" for r in rows.collect()]
    aligned, counts = [], Counter()
    for text in texts:
        own, other = tokens(text, a, b)
        by_end = [{e: i for i, e in side} for side in (own, other)]
        ends = [e for e in by_end[0] if e in by_end[1]]
        links = [(by_end[0][e], by_end[1][e]) for e in ends]
        groups, at = [], [0, 0]
        for end in ends:
            parts = []
            for side, ids in enumerate((own, other)):
                first = at[side]
                while at[side] < len(ids) and ids[at[side]][1] <= end:
                    at[side] += 1
                parts.append(",".join(str(i) for i, _ in ids[first : at[side]]))
            groups.append("|".join(parts))
        aligned.append((len(own), len(other), len(ends), links, ";".join(groups)))
        counts.update(links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    want = [(n_a, n_b, n, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups) for n_a, n_b, n, links, groups in aligned]
    assert sorted(tuple(row[1:]) for row in found) == sorted(want)
    assert align_tokenizers(no_documents, *files).count() == 0
