"""Written token ids against encoding whole texts one by one."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from seriesmend.llm import token_files
from seriesmend.llm.distinct_words import ByteLevelWords, RememberedWords, spread_out
from seriesmend.llm.token_files import pack, read_token_ids, unpack, write_token_ids


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_round_trip(bits):
    draw = np.random.default_rng(1)
    for n in (0, 1, 7, 8, 9, token_files.BLOCK_IDS, token_files.BLOCK_IDS + 3):
        ids = draw.integers(0, 1 << 32, n, dtype=np.uint32)
        packed, ends = pack(ids, bits)
        assert (unpack(packed, ends, n) == ids).all()


@pytest.mark.parametrize("most", [1, 12, 1000])
def test_remembered_words_give_the_same_ids(vocabulary, most):
    with open(vocabulary, "rb") as file:
        known = RememberedWords(ByteLevelWords(file.read()), most)
    tokenizer = Tokenizer.from_file(vocabulary)
    # Made-up texts, with white space at odd places.
    for texts in (["one two two", "", " one\nthree"], ["three  two \n one", "\u3000 four\r\n"], ["two", "five one "]):
        which, starts = known.encode(texts)
        for text, words in zip(texts, np.split(which, starts[1:]), strict=True):
            assert known.ids[spread_out(words, known.sizes)].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 8])
def test_equals_whole_texts_in_order(spark, documents, no_documents, vocabulary, tmp_dir, bits):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    # Made-up texts: one looks like a special token, others hold unusual white space.
    odd = ["a <|endoftext|> b", "a\t b\n\n  c　 d\x1f e\x85 f  ", " 's it's"]
    more = spark.createDataFrame([(-i, t, "x", "y") for i, t in enumerate(odd)], documents.schema)
    rows = documents.union(more)
    write_token_ids(rows, f"{tmp_dir}/ids", vocabulary, end_id=7, plane_bits=bits)
    found = sorted(read_token_ids(spark, f"{tmp_dir}/ids").collect(), key=lambda row: row.start)
    want = sorted((r.doc_id is None, r.doc_id or 0, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [7]) for r in rows.collect())
    at = 0
    for row, (unnamed, doc_id, _) in zip(found, want, strict=True):
        assert (row.doc_id is None, row.doc_id or 0, row.start) == (unnamed, doc_id, at)
        at += len(row.token_ids) // 4
    assert sorted((r.doc_id is None, r.doc_id or 0, np.frombuffer(r.token_ids, "<u4").tolist()) for r in found) == want
    write_token_ids(no_documents, f"{tmp_dir}/none", vocabulary)
    assert read_token_ids(spark, f"{tmp_dir}/none").count() == 0
