"""The monthly discharge report on a few made-up export lines."""

from __future__ import annotations

import datetime as dt

from seriesmend.plans.outlets import outlet_report

LINES = [
    "1,E1,O1,2023-1-5,1.5,SO2,mg,正常",
    "2,E1,O1,2023-01-05,9.5,SO2,mg,超标",  # the same day again
    "3, E1\t,O1,2023-1-31, 2.5 ,SO2 ,mg,超标,2 times",
    "4,E1,O2,2023-1-5,--,SO2,mg,超标",
    "5,E1,O1,2023-2-1,Infinity,SO2,mg,正常",
    "6,E1,O1,2023-2-30,1,SO2,mg,正常",
    "7,E1,O1,2023-2-3 ,1,,mg,",
    "8,E1,O1,2023/2/3,1,SO2,mg,正常",
    "9,E1,O1,2023-2-3",
]


def test_months_and_lines_set_aside(spark):
    table = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(LINES)], "file_path string, line_no int, line string")
    report = outlet_report(table.repartition(3))
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert {tuple(row) for row in report.months.collect()} == {
        ("E1", "SO2", "mg", january, 3, 2, 2.0, 2.5, 2),
        ("E1", "SO2", "mg", february, 1, 0, None, None, 0),
        ("E1", "", "mg", february, 1, 1, 1.0, 1.0, 0),
    }
    assert {row.line_no for row in report.set_aside.collect()} == {7, 9, 10}
    assert outlet_report(table.limit(0)).months.count() == 0
