"""Gaps of many rows are generated by several tasks, with the same rows as before."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from seriesmend.operators.gaps import annotate_gaps, expand_gaps, fill_gaps, linear_rule


@pytest.fixture(scope="module")
def readings(spark):
    """Series with invalid rows anywhere and gaps of up to some thousand steps."""
    draw, rows = random.Random(1), []
    for series in range(60):
        at = draw.randint(-9000, 0)
        for _ in range(draw.randint(1, 25)):
            rows.append((f"d{series}", 1, at, None if draw.random() < (1 if series % 7 == 0 else 0.4) else draw.random(), draw.randint(0, 99)))
            at += draw.choice([1, 2, 3, 10, 500, 3000, 6000])
    return spark.createDataFrame(rows, "device_id string, sensor_id int, ts_ms long, value float, note int")


@pytest.mark.parametrize("long_gap", [1, 3, 100, 4096])
def test_same_rows_whatever_counts_as_long(readings, long_gap):
    plain = expand_gaps(annotate_gaps(readings, 1, carry=["note"]), 1, linear_rule(), carry=["note"])
    dealt = fill_gaps(readings, 1, "linear", carry=["note"], long_gap=long_gap)
    assert dealt.count() == plain.count() > 100_000
    assert dealt.exceptAll(plain).count() == 0


def test_long_gap_uses_many_tasks(spark):
    rows = spark.createDataFrame([("d", 1, 0, 1.0), ("d", 1, 6_000_000, 2.0)], "device_id string, sensor_id int, ts_ms long, value float")
    filled = fill_gaps(rows, 1, "previous")
    per_task = [row["count"] for row in filled.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 6_000_001
    assert sum(n > 1_000_000 for n in per_task) >= 3
