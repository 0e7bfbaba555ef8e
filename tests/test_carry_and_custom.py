"""Carried columns and caller-given fill rules against a walk of each series.

The named jobs run over whole small tables (the odd set carries nulls,
repeated rows and repeated keys); the walk below deduplicates, finds the four
kinds of gap and builds every added row in plain Python. Values are parsed by
Spark on the raw rows, so the walk checks dedup, gap finding, filling and
carrying, not the float parser.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from seriesmend.catalog import readings
from seriesmend.functions.values import parse_float32

STEP = 900_000
C = 1.0


def _walk(rows, interior, leading, trailing, all_invalid):
    """key -> (value, origin, unit, seq) for observed and added rows."""
    first = {}
    for dev, sen, ts, seq, unit, value in rows:
        k = (dev, sen, ts)
        if k not in first or seq < first[k][0]:
            first[k] = (seq, unit, value)
    series = {}
    for (dev, sen, ts), (seq, unit, value) in first.items():
        series.setdefault((dev, sen), []).append((ts, value, unit, seq))
    out = {}
    for (dev, sen), pts in series.items():
        pts.sort(key=lambda p: p[0])
        valid = [p for p in pts if p[1] is not None]
        for t, v, unit, seq in valid:
            out[(dev, sen, t)] = (v, "observed", unit, seq)
        for (t0, v0, _, _), (t1, v1, unit, seq) in zip(valid, valid[1:]):
            n = (t1 - t0) // STEP - 1
            for k in range(1, n + 1):
                out[(dev, sen, t0 + k * STEP)] = (interior(v0, v1, k, n), "interior", unit, seq)
        t_first = pts[0][0]
        last_t, last_v, last_unit, last_seq = pts[-1]
        if valid and pts[0][1] is None:
            t1, v1, unit, seq = valid[0]
            for k in range((t1 - t_first) // STEP):
                out[(dev, sen, t_first + k * STEP)] = (leading(v1), "leading", unit, seq)
        if valid and last_v is None:
            t0, v0 = valid[-1][0], valid[-1][1]
            for k in range(1, (last_t - t0) // STEP + 1):
                out[(dev, sen, t0 + k * STEP)] = (trailing(v0), "trailing", last_unit, last_seq)
        if not valid and len(pts) >= 2:
            for k in range((last_t - t_first) // STEP + 1):
                out[(dev, sen, t_first + k * STEP)] = (all_invalid(), "all_invalid", last_unit, last_seq)
    return out


def _raw(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/readings.parquet")
    parsed = df.select("device_id", "sensor_id", "ts_ms", "seq", "unit", parse_float32("raw_value").alias("v"))
    return [tuple(r) for r in parsed.collect()]


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return np.float32(a) == np.float32(b)


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_carried_columns_come_from_the_closing_row(spark, data_dir):
    want = _walk(
        _raw(spark, data_dir),
        interior=lambda v0, v1, k, n: v0,
        leading=lambda v1: v1,
        trailing=lambda v0: v0,
        all_invalid=lambda: C,
    )
    got = {
        (r.device_id, r.sensor_id, r.ts_ms): (r.value, r.origin, r.unit, r.src_seq)
        for r in readings.fill_carry_columns(spark, data_dir).collect()
    }
    # the tables hold every kind of gap, so every branch of the walk is compared
    assert {origin for _, origin, _, _ in want.values()} == {"observed", "interior", "leading", "trailing", "all_invalid"}
    assert got.keys() == want.keys()
    for k, (v, origin, unit, seq) in want.items():
        gv, gorigin, gunit, gseq = got[k]
        assert _same(gv, v) and (gorigin, gunit, gseq) == (origin, unit, seq), k


def test_nearest_neighbour_rule(spark, data_dir):
    want = _walk(
        _raw(spark, data_dir),
        interior=lambda v0, v1, k, n: v0 if 2 * k <= n + 1 else v1,
        leading=lambda v1: v1,
        trailing=lambda v0: v0,
        all_invalid=lambda: float("nan"),
    )
    got = {(r.device_id, r.sensor_id, r.ts_ms): (r.value, r.origin) for r in readings.fill_custom(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k, (v, origin, _, _) in want.items():
        assert _same(got[k][0], v) and got[k][1] == origin, k
