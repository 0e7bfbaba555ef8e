"""Curation against a brute-force walk of each series, on random small tables.

The walk follows the fill rules literally: deduplicate by lowest seq, keep
valid rows, and add rows for interior, leading, trailing and all-invalid gaps.
"""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seriesmend.operators.dedup import clean_readings
from seriesmend.operators.gaps import fill_gaps
from seriesmend.plans.curate import curate

STEP = 1000
C = 1.0


def f32(x):
    return np.float32(x)


def brute(rows, method):
    first = {}
    for dev, sen, ts, raw, seq in rows:
        k = (dev, sen, ts)
        if k not in first or seq < first[k][1]:
            first[k] = (raw, seq)
    series = {}
    for (dev, sen, ts), (raw, _) in first.items():
        series.setdefault((dev, sen), []).append((ts, None if raw is None else f32(float(raw))))
    out = {}
    for (dev, sen), pts in series.items():
        pts.sort()
        valid = [(t, v) for t, v in pts if v is not None]
        for t, v in valid:
            out[(dev, sen, t)] = (float(v), "observed")

        def add(t, v, kind):
            out[(dev, sen, t)] = (float(v), kind)

        for (t0, v0), (t1, v1) in zip(valid, valid[1:]):
            n = (t1 - t0) // STEP - 1
            for k in range(1, n + 1):
                if method == "linear":
                    val = f32(v0 + f32(f32(f32(v1 - v0) / f32(n + 1)) * f32(k)))
                else:
                    val = v0 if method == "previous" else C
                add(t0 + k * STEP, val, "interior")
        t_first, t_last = pts[0][0], pts[-1][0]
        if valid and pts[0][1] is None:
            t1, v1 = valid[0]
            for k in range((t1 - t_first) // STEP):
                add(t_first + k * STEP, v1 if method != "constant" else C, "leading")
        if valid and pts[-1][1] is None:
            t0, v0 = valid[-1]
            for k in range(1, (t_last - t0) // STEP + 1):
                add(t0 + k * STEP, v0 if method != "constant" else C, "trailing")
        if not valid and len(pts) >= 2:
            for k in range((t_last - t_first) // STEP + 1):
                add(t_first + k * STEP, C, "all_invalid")
    return out


point = st.tuples(
    st.sampled_from(["a", "b"]),
    st.sampled_from([1, 2]),
    st.integers(0, 40) .map(lambda x: x * 250),
    st.one_of(st.none(), st.sampled_from(["1", "2.5", "-3", "100", "0.1"])),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(point, min_size=1, max_size=25), method=st.sampled_from(["constant", "previous", "linear"]))
def test_curate_equals_brute_force(spark, points, method):
    rows = [(d, s, t, ("x" if v is None else v), i) for i, (d, s, t, v) in enumerate(points)]
    df = spark.createDataFrame(rows, "device_id string, sensor_id int, ts_ms long, raw_value string, seq long")
    got = {(r.device_id, r.sensor_id, r.ts_ms): (r.value, r.origin) for r in curate(df, STEP, method, C).collect()}
    want = brute([(d, s, t, None if v == "x" else v, q) for d, s, t, v, q in rows], method)
    assert got.keys() == want.keys()
    for k, (v, o) in want.items():
        assert got[k][1] == o, k
        assert np.float32(got[k][0]) == np.float32(v), (k, got[k][0], v)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(point, min_size=1, max_size=30))
def test_result_does_not_depend_on_buckets_or_partitions(spark, points):
    rows = [(d, s, t, ("x" if v is None else v), i) for i, (d, s, t, v) in enumerate(points)]
    df = spark.createDataFrame(rows, "device_id string, sensor_id int, ts_ms long, raw_value string, seq long")
    clean = clean_readings(df)
    base = sorted(fill_gaps(clean, STEP, "linear").collect())
    assert sorted(fill_gaps(clean.repartition(3), STEP, "linear", bucket_ms=1500).collect()) == base
    assert sorted(fill_gaps(clean.repartition(1), STEP, "linear", bucket_ms=STEP).collect()) == base


def test_filling_twice_changes_nothing(spark):
    rows = [("a", 1, 0, "1", 0), ("a", 1, 5000, "6", 1), ("a", 1, 9000, "x", 2), ("b", 1, 0, "x", 3), ("b", 1, 3000, "x", 4)]
    df = spark.createDataFrame(rows, "device_id string, sensor_id int, ts_ms long, raw_value string, seq long")
    once = fill_gaps(clean_readings(df), STEP, "linear")
    twice = fill_gaps(once.select("device_id", "sensor_id", "ts_ms", "value"), STEP, "linear")
    assert sorted((r.device_id, r.ts_ms, r.value) for r in once.collect()) == sorted(
        (r.device_id, r.ts_ms, r.value) for r in twice.collect()
    )


def test_huge_gap_is_generated_in_blocks(spark):
    rows = [("a", 1, 0, "0", 0), ("a", 1, 10_001 * STEP, "10001", 1)]
    df = spark.createDataFrame(rows, "device_id string, sensor_id int, ts_ms long, raw_value string, seq long")
    out = curate(df, STEP, "linear", C)
    assert out.count() == 10_002
    assert out.filter("origin = 'interior'").agg({"ts_ms": "max"}).collect()[0][0] == 10_000 * STEP
