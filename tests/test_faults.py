"""Averages, stuck sensors, outages and backtests against plain walks over each series."""

from __future__ import annotations

import math
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmend.operators import faults, gaps

HOUR, WEEK = 3_600_000, 7 * 86_400_000


@pytest.fixture(scope="module")
def series():
    """Made-up readings around week borders, before 1970 too: {(device, sensor): [(time, value)]}."""
    draw, found = random.Random(3), {}
    for device in range(12):
        for sensor in range(draw.randint(1, 5)):
            at, rows, value = WEEK * draw.randint(-2, 2) - draw.randint(0, 20 * HOUR), [], 1.0
            for _ in range(draw.randint(1, 150)):
                if draw.random() < 0.08:
                    value = draw.choice([0.0, -0.0, 1.5, math.nan, math.inf, None, np.float32(draw.random()).item()])
                rows.append((at, value if draw.random() < 0.95 else None))
                at += draw.choice([1, 60_000, 1_200_000, HOUR, HOUR, 2 * HOUR, 9_000_000, 9_000_001, 60 * HOUR])
            found[f"d{device}", sensor] = rows
    return found


@pytest.fixture(scope="module")
def clean(spark, series):
    rows = [(*key, t, v) for key, own in series.items() for t, v in own]
    return spark.createDataFrame(rows, "device_id string, sensor_id int, ts_ms long, value float").repartition(5)


def finite_rows(rows):
    return [(t, v) for t, v in rows if v is not None and math.isfinite(v)]


def test_hourly_averages(clean, series):
    want = {}
    for key, rows in series.items():
        rows = finite_rows(rows)
        for (t, v), after in zip(rows, [*rows[1:], (math.inf, None)]):
            end = min(t + HOUR, after[0])
            while t < end:
                hour = t // HOUR * HOUR
                upto = min(end, hour + HOUR)
                want.setdefault((*key, hour), []).append((upto - t, v))
                t = upto
    found = faults.hourly_averages(clean).collect()
    assert len(found) == len(want)
    for row in found:
        held = want[tuple(row[:3])]
        assert row.covered_ms == sum(ms for ms, _ in held)
        assert row.mean_value == pytest.approx(sum(ms * v for ms, v in held) / row.covered_ms)
        assert (row.min_value, row.max_value) == (min(v for _, v in held), max(v for _, v in held))


@pytest.mark.parametrize("bucket_ms", [HOUR, 7 * HOUR, WEEK])
def test_stuck_sensors(clean, series, bucket_ms):
    want = set()
    for key, rows in series.items():
        for _, run in groupby([r for r in rows if r[1] is not None], key=lambda r: "nan" if math.isnan(r[1]) else r[1]):
            run = list(run)
            if run[-1][0] - run[0][0] >= 6 * HOUR and len(run) >= 6:
                want.add((*key, run[0][0], run[-1][0], repr(run[0][1] + 0.0), len(run)))
    found = faults.stuck_sensors(clean, bucket_ms=bucket_ms).collect()
    assert len(found) == len(want) > 10
    assert {(*row[:4], repr(row.value + 0.0), row.readings) for row in found} == want


def test_device_outages(clean, series):
    want = set()
    for device, keys in groupby(sorted(series), key=lambda key: key[0]):
        own = [[t for t, _ in series[key]] for key in keys]
        times = sorted({t for sensor in own for t in sensor})
        for a, b in zip(times, times[1:]):
            both = sum(min(sensor) <= a and max(sensor) >= b for sensor in own)
            if b - a > 9_000_000 and both:
                want.add((device, a, b, both))
    found = [tuple(row) for row in faults.device_outages(clean.union(clean)).collect()]
    assert len(found) == len(want) > 10 and set(found) == want


def test_backtest_equals_hiding_rows_and_filling(clean, series):
    step, rules = 1_200_000, {name: gaps.fill_rule(name) for name in ("constant", "previous", "linear")}
    spark = clean.sparkSession
    # Each hidden reading leaves its two neighbours as a series of their own.
    hidden, pairs = {}, []
    for key, own in series.items():
        own = finite_rows(own)
        for i in range(1, len(own) - 1):
            name = f"{key[0]}/{key[1]}/{i}"
            hidden[name] = (key, *own[i])
            pairs += [(name, 0, *own[i - 1]), (name, 0, *own[i + 1])]
    table = spark.createDataFrame(pairs, "device_id string, sensor_id int, ts_ms long, value float")
    want = {}
    for name, rule in rules.items():
        added = {}
        for row in gaps.fill_gaps(table, step, rule).where(F.col("origin") == "interior").collect():
            added.setdefault(row.device_id, []).append((row.ts_ms, row.value))
        for place, (key, t, v) in hidden.items():
            estimate = min(added.get(place, []), key=lambda r: (abs(r[0] - t), r[0]), default=None)
            want.setdefault((*key, name), []).append(None if estimate is None else abs(estimate[1] - v))
    found = faults.backtest_fill(clean, step, rules).collect()
    assert len(found) == len(want)
    for row in found:
        errors = want[tuple(row[:3])]
        known = [e for e in errors if e is not None]
        assert (row.hidden, row.restored) == (len(errors), len(known))
        assert row.max_abs_error == (max(known) if known else None)
        assert row.mean_abs_error == (pytest.approx(sum(known) / len(known)) if known else None)


def test_no_readings(clean):
    none = clean.limit(0)
    for job in (faults.hourly_averages, faults.stuck_sensors, faults.device_outages, lambda df: faults.backtest_fill(df, 1000, {"linear": gaps.linear_rule()})):
        assert job(none).count() == 0


def test_stuck_sensors_need_no_table_of_all_runs(spark):
    clean = spark.createDataFrame([("d", 1, t * faults.HOUR_MS, 2.0) for t in range(8)], "device_id string, sensor_id int, ts_ms long, value float")
    found = faults.stuck_sensors(clean)
    # Only the runs at the ends of time buckets are grouped.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
    assert [tuple(r) for r in found.collect()] == [("d", 1, 0, 7 * faults.HOUR_MS, 2.0, 8)]
