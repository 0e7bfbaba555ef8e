"""Output folders that are replaced whole, and jobs that fail or are stopped halfway."""

from __future__ import annotations

import datetime as dt
import glob
import os
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seriesmend.operators.gaps import linear_rule
from seriesmend.plans.job import run_job
from seriesmend.sources.csv import read_readings_csv, replace_readings_csv
from seriesmend.sources.folders import whole_folder


@pytest.fixture()
def lines(spark):
    rows = [("f", i + 2, f"d{i % 3},1,{i * 5000},{i}", dt.datetime(2024, 1, 1)) for i in range(30)]
    return spark.createDataFrame([*rows, ("f", 99, "broken", rows[0][3])], "file_path string, line_no int, line string, received_at timestamp")


def content(folder: str) -> dict[str, bytes]:
    return {os.path.relpath(f, folder): open(f, "rb").read() for f in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(f)}


def test_failed_job_leaves_old_output_and_can_run_again(spark, lines, tmp_dir):
    out, options = f"{tmp_dir}/out", {"lines": lines, "step_ms": 1000, "partitions": 2}
    run_job(spark, output_path=out, method="constant", **options)
    before = content(out), content(f"{out}-rejects")
    # Fails in one of its tasks, when the rejects are written already.
    failing = replace(linear_rule(), interior=lambda gap: F.when(gap.t0 > 100_000, F.raise_error(F.lit("stopped"))).otherwise(gap.v0))
    with pytest.raises(PySparkException):
        run_job(spark, output_path=out, method=failing, replace=True, **options)
    assert (content(out), content(f"{out}-rejects")) == before
    assert sorted(os.listdir(tmp_dir)) == ["out", "out-rejects"]

    result = run_job(spark, output_path=out, method="linear", replace=True, **options)
    fresh = run_job(spark, output_path=f"{tmp_dir}/fresh", method="linear", **options)
    assert sorted(result.read(spark).collect()) == sorted(fresh.read(spark).collect())
    (kept,) = glob.glob(f"{out}-replaced-*")
    assert content(kept) == before[0]


def test_stopped_job_does_not_block_the_next(spark, lines, tmp_dir):
    out = f"{tmp_dir}/out"
    # What a process leaves that ends while it writes.
    with open(os.path.join(tmp_dir, ".out-123"), "w") as file:
        file.write("half")
    run_job(spark, lines=lines, output_path=out, fill=False)
    assert spark.read.text(out).count() > 0
    with pytest.raises(FileExistsError):
        run_job(spark, lines=lines, output_path=out, fill=False)


def test_csv_folder_is_replaced(spark, tmp_dir):
    path = f"{tmp_dir}/csv"
    for value in (1.0, 2.0):
        replace_readings_csv(spark.createDataFrame([("d", 1, 5, value)], "device_id string, sensor_id int, timestamp long, value float"), path)
        assert [row.value for row in read_readings_csv(spark, path).collect()] == [value]


def test_folder_that_appears_meanwhile_is_kept(spark, tmp_dir):
    with pytest.raises(FileExistsError), whole_folder(spark, f"{tmp_dir}/a") as written:
        os.makedirs(written)
        os.makedirs(f"{tmp_dir}/a/other")
    assert os.listdir(f"{tmp_dir}/a") == ["other"]
