"""Dirty lines, long lines, field rewrites, GBK text and local AM/PM times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seriesmend.functions.text import is_blank, strip_blank
from seriesmend.functions.timestamps import parse_local_ampm_ms
from seriesmend.functions.values import float32_valid, parse_float32
from seriesmend.operators import records
from seriesmend.operators.dedup import first_arrival
from seriesmend.sources.lines import decode_lines, scan_lines

RECEIVED = dt.datetime(2024, 3, 1)


def _lines(spark, texts, path="f.csv"):
    rows = [(i, path, i + 1, t, RECEIVED) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_path string, line_no int, line string, received_at timestamp")


def test_dirty_lines(spark):
    texts = [
        "device_id,sensor_id,timestamp,value",
        "d1 ,1,0, 1.5",
        "d1,1,1000,N/A",
        "d1,1,1001,",
        "d1,1,1002",
        "d1,1,1003,inf",
        "d1,+1,2000,1e3,extra",
        "d1,1,3000,NaN",
        "",
        "   ",
        "d1, 1,4000,2",
        "d1,1,4000.0,2",
        "d1,1",
        "d1,1,5000,7\r",
    ]
    parsed = records.parse_records(scan_lines(_lines(spark, texts)))
    out = parsed.withColumn("value", parse_float32("value_text")).collect()
    by_line = {r.line_no: r for r in out}
    assert 1 not in by_line and 9 not in by_line and 10 not in by_line
    assert (by_line[2].device_id, by_line[2].sensor_id, by_line[2].ts_ms, by_line[2].value) == ("d1", 1, 0, 1.5)
    for n in (3, 4, 5, 6):
        assert by_line[n].reason is None and by_line[n].value is None
    assert (by_line[7].sensor_id, by_line[7].ts_ms, by_line[7].value) == (1, 2000, 1000.0)
    assert by_line[8].value != by_line[8].value  # NaN is a valid value
    assert by_line[11].reason == "bad_sensor"
    assert by_line[12].reason == "bad_timestamp"
    assert by_line[13].reason == "missing_field"
    assert by_line[14].line == "d1,1,5000,7" and by_line[14].value == 7.0


def test_value_spellings(spark):
    cases = {
        " 5 ": 5.0, "+.5": 0.5, "5.": 5.0, "-1.5E2": -150.0, "Infinity": float("inf"), "-Infinity": float("-inf"),
        "+Infinity": float("inf"), "1,5": None, "0x10": None, "1f": None, "nan": None, "inf": None, "--": None,
        "ERR": None, "null": None, "": None, None: None, "\t7　": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: (r.v, r.ok) for r in df.select("raw", parse_float32("raw").alias("v"), float32_valid("raw").alias("ok")).collect()}
    for raw, want in cases.items():
        v, ok = got[raw]
        assert v == want, raw
        assert ok == (want is not None), raw


def test_float32_rounding(spark):
    df = spark.createDataFrame([("0.1",), ("16777217",)], "raw string")
    got = [r.v for r in df.select(parse_float32("raw").alias("v")).collect()]
    assert got[1] == 16777216.0


def test_long_lines(spark):
    df = _lines(spark, ["h", "d,1,0,1", "d,1,0,10", "d,1,0,é"])
    kept = records.drop_long_lines(scan_lines(df), 8).collect()
    assert sorted(r.line for r in kept) == ["d,1,0,1"]


def test_rewrite_fields(spark):
    df = _lines(spark, ["d,1,2000,30,kPa"])
    out = records.rewrite_fields(df, {2: F.lit("1000"), 3: F.lit("10.0")}).collect()[0].line
    assert out == "d,1,1000,10.0,kPa"


def test_gbk_decoding(spark):
    rows = [("e.csv", 1, "编号,污染物".encode("gbk")), ("e.csv", 2, "1,二氧化硫".encode("gbk")), ("e.csv", 3, "2,烟尘".encode("gbk"))]
    df = spark.createDataFrame(rows, "file_path string, line_no int, raw binary")
    out = scan_lines(decode_lines(df, encoding="GBK"), strip_cr=False)
    got = sorted((r.line_no, r.line, bytes(r.back)) for r in out.withColumn("back", F.encode("line", "GBK")).collect())
    assert got == [(2, "1,二氧化硫", "1,二氧化硫".encode("gbk")), (3, "2,烟尘", "2,烟尘".encode("gbk"))]


def test_local_ampm_times(spark):
    cases = {
        "2015-2-27 上午12:00:00": 1424966400000,
        "2014-12-21 上午12:00:00": 1419091200000,
        " 2024-3-1 下午03:30:00": 1709278200000,
        "2024-3-1 下午12:00:00": 1709265600000,
        "2024-2-30 上午12:00:00": None,
        "2024-03-01 00:00:00": None,
        "2024/3/1 上午12:00:00": None,
        "2024-3-1 上午13:00:00": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ms for r in df.select("t", parse_local_ampm_ms("t", "Asia/Shanghai").alias("ms")).collect()}
    assert got == cases


def test_separator_as_text_or_regular_expression(spark):
    expected = ("d1", 1, 1000, "2.5", None)
    for text, sep, regex in (("d1  1\t1000 2.5", r"\s+", True), ("d1|1|1000|2.5", "|", False), ("d1|1;1000|2.5", "[|;]", True)):
        row = records.parse_records(_lines(spark, [text]), sep=sep, regex=regex).first()
        assert (row.device_id, row.sensor_id, row.ts_ms, row.value_text, row.reason) == expected


def test_copies_of_lines_are_sorted_in_parts_of_even_size(spark):
    rows = [("d", 1, k % 3, t, f"f{k % 2}", k, float(k)) for k in range(12) for t in (5, 6)]
    lines = spark.createDataFrame(rows, "device_id string, sensor_id int, ts_ms long, received_at long, file_path string, line_no int, value float")
    first = first_arrival(lines.coalesce(1), ["device_id", "sensor_id", "ts_ms"], ["received_at", "file_path", "line_no"], ["value"])
    assert "REBALANCE_PARTITIONS_BY_COL" in first._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.ts_ms, r.received_at, r.file_path, r.line_no, r.value) for r in first.collect()) == [(0, 5, "f0", 0, 0.0), (1, 5, "f0", 4, 4.0), (2, 5, "f0", 2, 2.0)]


def test_only_texts_with_blank_ends_are_trimmed(spark):
    texts = ["", " ", "\x00\t", "a", " a", "a\n", "a b", "\u00a0a", "\u3000", "é ", "\x1f\U0001f600", "\U0001f600", "a\x7f", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_blank("t"), is_blank("t")).collect()
    blanks = "".join(map(chr, range(0x21)))
    assert [tuple(r) for r in rows] == [(t, t and t.strip(blanks), None if t is None else not t.strip(blanks)) for t in texts]
    for column in (strip_blank("t"), is_blank("t")):
        assert str(column).startswith("Column<'CASE WHEN")
