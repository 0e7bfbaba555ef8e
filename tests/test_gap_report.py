"""The fill-sizing report counts exactly the rows curation would add."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seriesmend.catalog import readings
from seriesmend.operators.dedup import clean_readings
from seriesmend.operators.gaps import KINDS, gap_counts_by_day
from seriesmend.plans.curate import curate

HOUR = 3_600_000
DAY = 24 * HOUR
CLEAN = "device_id string, sensor_id int, ts_ms long, value float"


def _report(df):
    return {
        (r.device_id, r.day.isoformat(), r.cadence_ms): (r.observed, r.interior, r.leading, r.trailing, r.all_invalid)
        for r in df.collect()
    }


def test_gap_rows_count_on_the_closing_day(spark):
    rows = [
        # a gap across midnight, then an invalid last row
        ("d", 1, 22 * HOUR, 1.0),
        ("d", 1, DAY + 2 * HOUR, 5.0),
        ("d", 1, DAY + 4 * HOUR, None),
        # a series with no valid value
        ("e", 1, 0, None),
        ("e", 1, 5 * HOUR, None),
        # one valid row a millisecond before 1970
        ("f", 2, -1, 3.0),
        # a row without a sensor is not a reading
        ("d", None, 23 * HOUR, 9.0),
    ]
    got = _report(gap_counts_by_day(spark.createDataFrame(rows, CLEAN), [HOUR, 2 * HOUR]))
    assert got == {
        ("d", "1970-01-01", HOUR): (1, 0, 0, 0, 0),
        ("d", "1970-01-02", HOUR): (1, 3, 0, 2, 0),
        ("e", "1970-01-01", HOUR): (0, 0, 0, 0, 6),
        ("f", "1969-12-31", HOUR): (1, 0, 0, 0, 0),
        ("d", "1970-01-01", 2 * HOUR): (1, 0, 0, 0, 0),
        ("d", "1970-01-02", 2 * HOUR): (1, 1, 0, 1, 0),
        ("e", "1970-01-01", 2 * HOUR): (0, 0, 0, 0, 3),
        ("f", "1969-12-31", 2 * HOUR): (1, 0, 0, 0, 0),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_totals_equal_generated_rows(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    report = readings.reading_gaps_report(spark, data_dir)
    totals = report.groupBy("device_id", "cadence_ms").agg(
        *[F.sum(c).alias(c) for c in ("observed", *KINDS)]
    )
    got = {(r.device_id, r.cadence_ms): tuple(r[c] for c in ("observed", *KINDS)) for r in totals.collect()}
    raw = spark.read.parquet(f"{data_dir}/readings.parquet")
    want = {}
    for step in readings.REPORT_CADENCES_MS:
        made = curate(raw, step, "constant").groupBy("device_id").pivot("origin", ["observed", *KINDS]).count()
        for r in made.collect():
            want[(r.device_id, step)] = tuple(r[c] or 0 for c in ("observed", *KINDS))
    # a device whose rows are all invalid singletons is reported with zeros and generates nothing
    assert {k: v for k, v in got.items() if any(v)} == want
    # every device with a full reading key shows up at every cadence
    keyed = clean_readings(raw).filter(F.col("sensor_id").isNotNull() & F.col("ts_ms").isNotNull() & F.col("device_id").isNotNull())
    devices = {r.device_id for r in keyed.select("device_id").distinct().collect()}
    assert {d for d, _ in got} == devices
