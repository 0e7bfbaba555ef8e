"""Tables of several files as streams, guarded job paths, and how ordered results are parted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seriesmend.catalog import lines, planning, readings
from seriesmend.operators.ranks import positions
from seriesmend.plans import splitter
from seriesmend.plans.job import run_job


@pytest.fixture(scope="module")
def parted_tables(spark, sf001, tmp_path_factory):
    """The reading tables as folders of six files, which arrive out of order."""
    folder = str(tmp_path_factory.mktemp("parted"))
    for name, key in (("readings", "seq"), ("reading_lines", "line_id")):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(6, F.xxhash64(key) % 97).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _same(a, b):
    a = a.select(b.columns)
    return a.count() == b.count() > 0 and a.exceptAll(b).count() == 0


def test_job_refuses_outputs_that_touch_inputs(spark, tmp_dir):
    source = f"{tmp_dir}/x/in"
    os.makedirs(source)
    with open(f"{source}/a.csv", "w") as file:
        file.write("device_id,sensor_id,timestamp,value\nd,1,0,1\n")
    table = f"{tmp_dir}/table/part"
    spark.createDataFrame([("f", 1, "h")], "file_path string, line_no int, line string").write.parquet(table)
    for output in (source, f"file://{source}", f"{tmp_dir}//x/in", f"{tmp_dir}/x/y/../in", f"{source}/deeper", f"{tmp_dir}/x"):
        with pytest.raises(ValueError, match="overlap"):
            run_job(spark, input_path=source, output_path=output)
    with pytest.raises(ValueError, match="overlap"):
        run_job(spark, input_path=f"{tmp_dir}/out-rejects", output_path=f"{tmp_dir}/out")
    with pytest.raises(ValueError, match="overlap"):
        run_job(spark, lines=spark.read.parquet(table), output_path=f"{tmp_dir}/table")
    assert os.listdir(source) == ["a.csv"] and os.path.exists(f"{table}/_SUCCESS")
    with pytest.raises(Exception, match="already exists"):
        os.makedirs(f"{tmp_dir}/kept")
        run_job(spark, input_path=source, output_path=f"{tmp_dir}/kept")


def _parts(df):
    return [rows for rows in df.rdd.glom().collect() if rows]


def test_ordered_results_are_parted_by_device(spark, sf001):
    by_device = _parts(planning.sort_by_device(spark, sf001))
    assert len(by_device) > 1
    assert [r["pos"] for rows in by_device for r in rows] == list(range(sum(map(len, by_device))))
    by_sensor = _parts(planning.sort_by_sensor(spark, sf001))
    assert all([r["pos"] for r in rows] == sorted(r["pos"] for r in rows) for rows in by_sensor)
    for parts in (by_device, by_sensor):
        devices = [{r["device_id"] for r in rows} for rows in parts]
        assert sum(map(len, devices)) == len(set().union(*devices))


def test_positions_of_few_rows(spark):
    rows = spark.createDataFrame([(3,), (1,), (2,)], "n int")
    assert {tuple(r) for r in positions(rows, [F.col("n").desc()]).collect()} == {(3, 0), (2, 1), (1, 2)}
    assert positions(rows.limit(0), ["n"]).count() == 0


def test_routed_lines_come_back_exactly(spark, tmp_dir):
    lines = ["1,a ", "2,", "2,", "3,a\rb", "4,a  ", "short"]
    kept, short = splitter.route_rows(spark.createDataFrame([(line,) for line in lines], "line string"), 1)
    splitter.write_by_attribute(kept, f"{tmp_dir}/routed")
    back = sorted(tuple(r) for r in splitter.read_by_attribute(spark, f"{tmp_dir}/routed").collect())
    assert back == sorted((line.split(",")[1], line) for line in lines[:-1])
    assert [r["line"] for r in short.collect()] == ["short"]
