"""SimHash fingerprints and groups against comparing every pair."""

import random

import numpy as np
import pytest
import xxhash

from seriesmend.llm.components import connected_components
from seriesmend.llm.simhash import fingerprint_of, gray_rank, link_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashed = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def plain_groups(codes, max_bits):
    group = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_match_their_definition(odd_texts):
    for text in odd_texts:
        assert fingerprint_of((text or "").encode(), 3) % (1 << 64) == plain_fingerprint(text)


def test_gray_ranks_invert_the_gray_code():
    ranks = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(ranks ^ ranks >> np.uint64(1)) == ranks).all()


@pytest.mark.parametrize("max_bits", [0, 1, 3])
def test_groups_match_comparing_all_pairs(spark, max_bits):
    draw, codes = random.Random(7), {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):  # chains of small steps, and one dense ball
        code = draw.getrandbits(64)
        for _ in range(15):
            codes.add(code)
            for _ in range(draw.randint(1, 5)):
                code ^= 1 << draw.randrange(64)
    centre = draw.getrandbits(64)
    codes |= {centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(300)}
    signed = [c - (c >> 63 << 64) for c in codes]
    links = link_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long"), max_bits=max_bits)
    component = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = plain_groups(sorted(codes), max_bits)
    for a in codes:
        own = {b - (b >> 63 << 64) for b in codes if expected[b] == expected[a]}
        assert component.get(a - (a >> 63 << 64), min(own)) == min(own)


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 200)] + [(500, 400), (400, 500), (7, 7)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(1, 201)} | {(500, 400)}


def test_odd_documents_are_grouped(documents, no_documents):
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(documents).collect()}
    assert found[0] == found[1] == found[2] == found[5] == (0, 0)
    assert found[3] == found[4] and found[3][1] == 3
    assert found[50][1] == 50 and found[None][1] is None
    assert near_duplicates(documents).count() == documents.count()
    assert near_duplicates(no_documents).count() == 0
