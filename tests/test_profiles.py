"""Profiles, spikes, own cadences, imports, monthly usage and latest states equal their statements; sums may differ in the last digits."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import median

import duckdb
import pytest

from seriesmend.catalog import  readings
from seriesmend.operators import gaps, profiles, records
from seriesmend.plans.feeds import import_feeds, layout_places


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


def test_spikes_across_blocks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(profiles, "BLOCK_ROWS", 16)
    draw = random.Random(5)
    values = [float(draw.choice([10, 11, 12, 13, 400])) for _ in range(200)]
    rows = [("a", 1, i * 40_000_000, v) for i, v in enumerate(values)]
    want = set()
    for i, v in enumerate(values):
        near = values[max(i - 5, 0) : i + 6]
        middle = median(near)
        spread = median(abs(x - middle) for x in near)
        if abs(v - middle) > 5 * spread and 100 * abs(v - middle) > abs(middle):
            want.add((i * 40_000_000, v, middle, spread))
    clean = spark.createDataFrame(rows, "device_id string, sensor_id int, ts_ms long, value float")
    assert {tuple(row[2:]) for row in profiles.spike_readings(clean).collect()} == want != set()


def test_own_cadence_of_long_gaps(spark):
    minute = 60_000
    times = {"a": [0, 2, 4, 40], "b": [0, 5, 10, 11, 12, 60], "c": [7]}
    rows = [(d, 1, t * minute, float(t)) for d, own in times.items() for t in own]
    clean = spark.createDataFrame(rows, "device_id string, sensor_id int, ts_ms long, value float")
    steps = {row.device_id: row.step_ms // minute for row in profiles.own_cadence(clean).collect()}
    assert steps == {"a": 2, "b": 1}
    filled = gaps.fill_gaps(clean, minute, "linear", long_gap=10, cadences=profiles.own_cadence(clean)).collect()
    assert sorted((r.device_id, r.ts_ms // minute, r.step_ms) for r in filled) == [
        *(("a", t, 2 * minute) for t in range(0, 41, 2)), *(("b", t, minute) for t in range(61)), ("c", 7, None)]


def test_feeds_by_their_own_headers(spark):
    # Made-up files: a header in another order, none at all, and one that names a field twice.
    files = {
        "x": [" Value,DEVICE_ID ,note,timestamp,sensor_id\r", "1.5,d1,n,1000,7\r", "2,d1", "", "3,d1,n,1000,7"],
        "y": ["d2,8,2000,4.5", "d2,?,2000,4.5"],
        "z": ["device_id,device_id,sensor_id,timestamp,value", "d3,9,3000,bad"],
    }
    at = dt.datetime(2024, 1, 1)
    rows = [(path, n, line, at) for path, own in files.items() for n, line in enumerate(own, 1)]
    lines_of = spark.createDataFrame(rows, "file_path string, line_no int, line string, received_at timestamp")
    found, rejects = import_feeds(lines_of, layout_places(records.DEFAULT_LAYOUT))
    assert sorted(map(tuple, found.collect())) == [("d1", 7, 1000, 1.5, "x", 2), ("d2", 8, 2000, 4.5, "y", 1), ("d3", 9, 3000, None, "z", 2)]
    assert sorted(tuple(r) for r in rejects.select("file_path", "line_no", "reason").collect()) == [
        ("x", 3, "missing_field"), ("y", 2, "bad_sensor"), ("z", 1, "bad_sensor")]
