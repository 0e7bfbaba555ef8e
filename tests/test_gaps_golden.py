"""Hand-traced fill cases: one device per case, sensor 1, step 1000 ms, constant 99."""

from __future__ import annotations

import math

import pytest

from seriesmend.operators.gaps import fill_gaps
from seriesmend.plans.curate import curate

STEP = 1000
C = 99.0
# (device, [(timestamp, raw value or None for invalid), ...] in arrival order)
CASES = {
    "A": [(0, "10"), (4000, "18")],
    "B": [(0, "10"), (1500, "x"), (3000, "16")],
    "C": [(0, "10"), (2500, "20")],
    "D": [(0, "10"), (1000, "x"), (1500, "20")],
    "E": [(0, "x"), (1000, "x"), (3000, "7")],
    "F": [(0, "5"), (1000, "x"), (3500, "x")],
    "G": [(0, "x"), (2000, "x")],
    "H": [(0, "x")],
    "I": [(0, "1"), (0, "2"), (1000, "x"), (1000, "9"), (2000, "3")],
    "J": [(0, "1"), (400, "2"), (900, "3")],
    "K": [(200, "x"), (2500, "4")],
}
# Added rows per device: (timestamp, previous value, linear value)
ADDED = {
    "A": [(1000, 10, 12), (2000, 10, 14), (3000, 10, 16)],
    "B": [(1000, 10, 12), (2000, 10, 14)],
    "C": [(1000, 10, 15)],
    "D": [],
    "E": [(0, 7, 7), (1000, 7, 7), (2000, 7, 7)],
    "F": [(1000, 5, 5), (2000, 5, 5), (3000, 5, 5)],
    "G": [(0, C, C), (1000, C, C), (2000, C, C)],
    "H": [],
    "I": [(1000, 1, 2)],
    "J": [],
    "K": [(200, 4, 4), (1200, 4, 4)],
}


def _readings(spark):
    rows = []
    seq = 0
    for dev, points in CASES.items():
        for ts, raw in points:
            rows.append((dev, 1, ts, raw, seq))
            seq += 1
    return spark.createDataFrame(rows, "device_id string, sensor_id int, ts_ms long, raw_value string, seq long")


@pytest.mark.parametrize("method", ["constant", "previous", "linear"])
def test_golden_cases(spark, method):
    out = curate(_readings(spark), STEP, method, C).collect()
    assert len(out) == 34
    observed = [r for r in out if r.origin == "observed"]
    assert len(observed) == 16
    added = {}
    for r in out:
        if r.origin != "observed":
            added.setdefault(r.device_id, []).append((r.ts_ms, r.value))
    for dev, expect in ADDED.items():
        got = sorted(added.get(dev, []))
        want = [(ts, C if method == "constant" else (prev if method == "previous" else lin)) for ts, prev, lin in expect]
        assert [t for t, _ in got] == [t for t, _ in want], dev
        for (_, g), (_, w) in zip(got, want):
            assert math.isclose(g, w, rel_tol=1e-6), (dev, method, g, w)


def test_origins(spark):
    out = curate(_readings(spark), STEP, "previous", C).collect()
    kinds = {(r.device_id, r.ts_ms): r.origin for r in out}
    assert kinds[("A", 2000)] == "interior"
    assert kinds[("E", 0)] == "leading"
    assert kinds[("F", 3000)] == "trailing"
    assert kinds[("G", 1000)] == "all_invalid"
    assert kinds[("I", 0)] == "observed"


def test_duplicate_first_copy_wins(spark):
    out = {(r.device_id, r.ts_ms): r.value for r in curate(_readings(spark), STEP, "previous", C).collect()}
    # I: the first copy at 0 is 1, and the invalid first copy at 1000 hides the 9.
    assert out[("I", 0)] == 1.0
    assert out[("I", 1000)] == 1.0


def test_buckets_do_not_change_the_answer(spark):
    from seriesmend.operators.dedup import clean_readings

    clean = clean_readings(_readings(spark))
    whole = sorted(fill_gaps(clean, STEP, "linear", C, carry=["seq"]).collect())
    tiny = sorted(fill_gaps(clean, STEP, "linear", C, carry=["seq"], bucket_ms=700).collect())
    assert whole == tiny


def test_carry_comes_from_closing_row(spark):
    df = spark.createDataFrame(
        [("d", 1, 0, "10", 0, "a"), ("d", 1, 2000, "30", 1, "b")],
        "device_id string, sensor_id int, ts_ms long, raw_value string, seq long, tag string",
    )
    out = {r.ts_ms: (r.value, r.tag) for r in curate(df, STEP, "previous", C, carry=["tag"]).collect()}
    assert out[1000] == (10.0, "b")
    assert out[0] == (10.0, "a")


def test_sensor_is_part_of_series(spark):
    df = spark.createDataFrame(
        [("d", 1, 0, "10", 0), ("d", 1, 1000, "x", 1), ("d", 2, 4000, "50", 2)],
        "device_id string, sensor_id int, ts_ms long, raw_value string, seq long",
    )
    out = sorted((r.sensor_id, r.ts_ms, r.value, r.origin) for r in curate(df, STEP, "linear", C).collect())
    assert out == [(1, 0, 10.0, "observed"), (1, 1000, 10.0, "trailing"), (2, 4000, 50.0, "observed")]


def test_unknown_method_is_refused(spark):
    with pytest.raises(ValueError):
        curate(_readings(spark), STEP, "cubic", C)
    with pytest.raises(ValueError):
        curate(_readings(spark), 0, "linear", C)
