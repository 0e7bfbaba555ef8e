"""Cut points, range labels, samplers and chunk numbering on small built tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from seriesmend.operators import ranges, sampling
from seriesmend.operators.chunks import number_chunks
from seriesmend.operators.ranks import positions


def test_range_boundaries_ten_keys(spark):
    df = spark.createDataFrame([(k,) for k in "abcdefghij"], "k string")
    cuts = ranges.range_boundaries(df, "k", 4).orderBy("range_no").collect()
    assert [(r.cut, r.range_no) for r in cuts] == [("d", 1), ("f", 2), ("i", 3)]


def test_heavy_key_repeats_are_dropped(spark):
    df = spark.createDataFrame([("a",)] * 8 + [("b",), ("c",)], "k string")
    # Indexes 3, 5 and 8 of a x8, b, c: a twice, then b.
    cuts = [r.cut for r in ranges.range_boundaries(df, "k", 4).collect()]
    assert sorted(cuts) == ["a", "b"]


def test_assign_ranges_goes_right(spark):
    cuts = spark.createDataFrame([("d",), ("f",), ("i",)], "cut string")
    df = spark.createDataFrame([(k,) for k in ["a", "d", "e", "f", "i", "z"]], "k string")
    got = {r.k: r.range_id for r in ranges.assign_ranges(df, "k", cuts).collect()}
    assert [got[k] for k in ["a", "d", "e", "f", "i", "z"]] == [0, 1, 1, 2, 3, 3]


def test_byte_order_of_devices(spark):
    # U+3000 sorts after ASCII by UTF-8 bytes; lower case after upper case.
    keys = ["　x", "ab", "AB", "a"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.k for r in positions(df, ["k"]).orderBy("pos").collect()]
    assert got == sorted(keys, key=lambda s: s.encode("utf-8"))


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("a"), F.col("id").alias("b"))
    got = positions(df, ["a", F.col("b").desc()], partitions=5).collect()
    assert sorted(r.pos for r in got) == list(range(5000))
    want = sorted(((r.a, -r.b) for r in got))
    assert [p for p, _ in sorted(((r.pos, (r.a, -r.b)) for r in got))] == list(range(5000))
    assert [k for _, k in sorted(((r.pos, (r.a, -r.b)) for r in got))] == want


def test_sample_head_quota_and_shortfall(spark):
    rows = [("g0", 0)] + [("g1", i) for i in range(5)] + [("g2", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, o int")
    taken = sampling.sample_head(df, "g", "o", 6, 3).groupBy("g").count().collect()
    assert {r.g: r["count"] for r in taken} == {"g0": 1, "g1": 3, "g2": 2}


def test_sample_random_hash(spark):
    df = spark.createDataFrame([(7,)], "id long")
    h = sampling.sample_random(df, "id", 1.0, 10, 42).collect()[0].h
    digest = hashlib.md5(b"42:7").hexdigest()
    assert int(digest[:8], 16) == 1409445407
    assert h == 1409445407 / 2**32


def test_sample_random_cap_is_smallest(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "seq")
    got = sampling.sample_random(df, "seq", 0.5, 50, 42).collect()
    allh = sorted((r.h, r.seq) for r in df.withColumn("h", sampling.md5_unit(42, "seq")).filter("h <= 0.5").collect())
    assert sorted((r.h, r.seq) for r in got) == allh[:50]


def test_sample_interval_fractions(spark):
    df = spark.createDataFrame([("g", i) for i in range(1, 13)], "g string, o int")
    kept = lambda f: sorted(r.r for r in sampling.sample_interval(df, "g", "o", f, 10).collect())
    assert kept("0.25") == [1, 5, 9]
    assert kept("0.4") == [1, 3, 6, 8, 11]
    assert kept("0.1") == [1, 11]


def test_number_chunks_reverse_order(spark):
    rows = [(i, "x") for i in range(2500)] + [(i, "y") for i in range(2500, 2503)]
    df = spark.createDataFrame(rows, "id long, attr string")
    got = number_chunks(df, "attr", ["id"], 1000).collect()
    chunks = {}
    for r in got:
        chunks.setdefault((r.attr, r.chunk), []).append((r.pos, r.id))
    ids = {k: [i for _, i in sorted(v)] for k, v in chunks.items()}
    assert ids[("x", 0)] == list(range(2499, 1499, -1))
    assert ids[("x", 1)] == list(range(1499, 499, -1))
    assert ids[("x", 2)] == list(range(499, -1, -1))
    assert ids[("y", 0)] == [2502, 2501, 2500]


def test_approx_cuts_within_rank_error(spark):
    # A heavy key holding a third of all rows, plus many light keys.
    rows = [("k%05d" % (i % 3000),) for i in range(60000)] + [("k01500",)] * 30000
    df = spark.createDataFrame(rows, "device_id string").withColumn("seq", F.monotonically_increasing_id())
    n = df.count()
    cuts = [r.cut for r in ranges.approx_range_boundaries(df, "device_id", 16, "seq", sample_rows=20000).collect()]
    keys = sorted(r.device_id for r in df.select("device_id").collect())
    import bisect

    def ok(c, i):
        below = bisect.bisect_left(keys, c)
        upto = bisect.bisect_right(keys, c)
        return below <= i * n / 16 + 0.01 * n and upto >= i * n / 16 - 0.01 * n

    assert len(cuts) <= 15
    for i in range(1, 16):
        assert any(ok(c, i) for c in cuts), i
    for c in cuts:
        assert any(ok(c, i) for i in range(1, 16)), c
