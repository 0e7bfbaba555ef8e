"""CSV sink round trips, the files-to-files job and its option checks."""

from __future__ import annotations

import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from seriesmend.catalog import exports
from seriesmend.plans import splitter
from seriesmend.plans.job import run_job
from seriesmend.sources.csv import read_readings_csv, write_readings_csv
from seriesmend.sources.lines import read_landed_files
import datetime as dt


def test_csv_round_trip_keeps_odd_devices(spark, tmp_dir):
    # Made-up device ids with separators, quotes, line breaks and padding.
    rows = [
        ("a,b", 1, 0, 1.5),
        ('q"x', 1, 1, None),
        ("line\nbreak", 2, 2, float("nan")),
        ("", 3, 3, float("inf")),
        (" pad ", 4, 4, 1.2345678e7),
        ("　u", 5, 5, -0.1),
    ]
    df = spark.createDataFrame(rows, "device_id string, sensor_id int, timestamp long, value float")
    path = f"{tmp_dir}/csv"
    write_readings_csv(df.repartition(3), path)
    back = {(r.device_id, r.sensor_id, r.timestamp): r.value for r in read_readings_csv(spark, path).collect()}
    assert set(back) == {(d, s, t) for d, s, t, _ in rows}
    assert back[("a,b", 1, 0)] == 1.5
    assert back[('q"x', 1, 1)] is None
    assert math.isnan(back[("line\nbreak", 2, 2)])
    assert back[("", 3, 3)] == float("inf")
    for part in glob.glob(f"{path}/part-*"):
        with open(part, encoding="utf-8") as fh:
            assert fh.readline() == "device_id,sensor_id,timestamp,value\n"


def _landing(tmp_dir):
    root = f"{tmp_dir}/landing"
    os.makedirs(f"{root}/a")
    files = {
        "a/upload-1.csv": "device_id,sensor_id,timestamp,value\nd2,1,0,5\nd1,1,0,1\nd1,1,3000,4\nbad,line\n",
        "a/upload-2.csv": "device_id,sensor_id,timestamp,value\r\nd1,1,1000,x\r\nd1,2,0,7\r\nd1,1,0,99\r\n",
    }
    for i, (name, text) in enumerate(files.items()):
        p = f"{root}/{name}"
        with open(p, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
    return root


def test_landed_files_to_lines(spark, tmp_dir):
    lines = read_landed_files(spark, _landing(tmp_dir)).collect()
    by = {(os.path.basename(r.file_path), r.line_no): r.line for r in lines}
    assert by[("upload-1.csv", 5)] == "bad,line"
    assert ("upload-1.csv", 6) not in by
    assert by[("upload-2.csv", 2)] == "d1,1,1000,x\r"


def test_job_from_files(spark, tmp_dir):
    root = _landing(tmp_dir)
    out = f"{tmp_dir}/out"
    res = run_job(spark, input_path=root, output_path=out, step_ms=1000, method="linear", partitions=2)
    rows = [(r.device_id, r.sensor_id, r.timestamp, r.value) for r in res.read(spark).collect()]
    # d1,1: 0 -> 1 (the later 99 is a repeat), 1000 invalid, 3000 -> 4: linear 2 and 3 added.
    assert sorted(rows) == [("d1", 1, 0, 1.0), ("d1", 1, 1000, 2.0), ("d1", 1, 2000, 3.0), ("d1", 1, 3000, 4.0),
                            ("d1", 2, 0, 7.0), ("d2", 1, 0, 5.0)]
    rejects = spark.read.parquet(res.rejects_path).collect()
    assert [(r.line, r.reason) for r in rejects] == [("bad,line", "missing_field")]
    seen = {}
    order = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().strip() == "device_id,sensor_id,timestamp,value"
            for line in fh:
                d, s, t, _ = line.strip().split(",")
                assert seen.setdefault(d, part) == part
                order.append((d.encode(), int(s), int(t)))
    assert order == sorted(order)


def test_options_are_checked_before_output_is_touched(spark, tmp_dir):
    out = f"{tmp_dir}/keep"
    os.makedirs(out)
    open(f"{out}/marker", "w").close()
    lines = spark.createDataFrame([("f", 1, "h", dt.datetime(2024, 1, 1))], "file_path string, line_no int, line string, received_at timestamp")
    with pytest.raises(ValueError):
        run_job(spark, lines=lines, output_path=out, method="cubic")
    with pytest.raises(ValueError):
        run_job(spark, lines=lines, output_path=out, step_ms=0)
    with pytest.raises(ValueError):
        run_job(spark, input_path=f"{out}/in", output_path=out)
    assert os.path.exists(f"{out}/marker")


def test_job_splits_on_white_space(spark, tmp_dir):
    folder, out = os.path.join(tmp_dir, "spaced"), os.path.join(tmp_dir, "spaced-out")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as file:
        file.write("device sensor time value\nd1  1\t1000 2.5\n")
    result = run_job(spark, input_path=folder, output_path=out, sep=r"\s+", sep_regex=True, fill=False)
    assert [tuple(row)[:3] for row in result.read(spark).collect()] == [("d1", 1, 1000)]


def test_sensor_first_order_within_parts(spark, tmp_dir):
    rows = [("f", i + 2, f"{d},{s},{t},1", dt.datetime(2024, 1, 1)) for i, (d, s, t) in enumerate([("b", 1, 0), ("a", 10, 0), ("a", 2, 0)])]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string, received_at timestamp")
    out = f"{tmp_dir}/o"
    run_job(spark, lines=lines, output_path=out, fill=False, order="sensor", partitions=1)
    body = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part) as fh:
            body += [tuple(l.strip().split(",")[:2]) for l in fh.readlines()[1:]]
    assert body == [("b", "1"), ("a", "2"), ("a", "10")]


def test_chunk_files_have_header_and_bound(spark, tmp_dir):
    rows = [(f"f{i // 700}", i, f"{i},x") for i in range(2500)] + [("g", i, f"{i},y") for i in range(3)]
    df = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    kept, short = splitter.split_rows(df, 1, ["file_path", "line_no"], 1000)
    path = f"{tmp_dir}/chunks"
    splitter.write_chunks(kept, path, "no,attr")
    files = glob.glob(f"{path}/**/*.txt", recursive=True)
    assert len(files) == 4
    for f in files:
        with open(f, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "no,attr" and 1 <= len(lines) - 1 <= 1000
    back = splitter.read_chunks(spark, path)
    assert back.count() == 2503


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chunk_files_read_back_as_the_split(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    split = exports.split_outlet_export(spark, data_dir)
    back = exports.sink_chunked(spark, data_dir)
    want = split.select("attribute", "chunk", (F.col("pos") - F.col("chunk") * 1000 + 1).cast("int").alias("row_in_file"), "line")
    assert back.count() == split.count() > 0
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert back.groupBy("attribute", "chunk").agg(F.max("row_in_file").alias("m")).filter("m > 1000").count() == 0
