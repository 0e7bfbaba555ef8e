"""Token ids against encoding whole texts at once, and the way back."""

import base64
import os

import numpy as np

from seriesmend.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, parts, token_count

with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
    TOKENS = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks)}


def test_parts_do_not_change_ids(odd_texts):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in [*odd_texts, "a  b \n\n c 　 d\x1f e\x85 f  ", "it's  'll \n x"]:
        for size in (1, 3, 50_000):
            cut = parts((text or "")[:3000], size)
            assert [i for p in cut for i in whole.encode_ordinary(p)] == whole.encode_ordinary((text or "")[:3000])


def test_round_trip_and_counts(spark, documents, no_documents):
    codec = BytePairCodec(spark)
    rows = documents.select("text", codec.encode().alias("token_ids"))
    rows = rows.select("text", "token_ids", codec.decode().alias("decoded"), token_count().alias("n")).collect()
    assert len(rows) == documents.count()
    for text, ids, decoded, n in rows:
        assert bytes(decoded) == (text or "").encode()
        assert len(np.frombuffer(ids, "<u4")) == n
    assert no_documents.select(codec.encode()).count() == 0


def test_both_ways_at_once(spark, documents):
    codec = BytePairCodec(spark)
    for ids, both in documents.select(codec.encode(), codec.encode_and_decode()).collect():
        assert both.token_ids == ids
        assert both.decoded == codec_free_text(ids)


def codec_free_text(ids: bytes) -> bytes:
    """The ids' bytes, looked up one by one in the rank file."""
    return b"".join(TOKENS[i] for i in np.frombuffer(ids, "<u4").tolist())
