"""Large files read in splits: exact line numbers, every line once, rejects with their place."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from seriesmend.plans.archive import import_archive
from seriesmend.sources.lines import read_landed_files, scan_splits


@pytest.fixture()
def small_splits(spark):
    """Cut files every 500 bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "500b")
    spark.conf.set(names[1], "1b")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_line_numbers_across_splits(spark, tmp_dir, small_splits):
    draw = random.Random(1)
    files = {f"{name}.txt": ["é" * draw.choice([0, 0, 1, 5, 40, 900]) + str(i) * draw.randint(0, 1) for i in range(n)] for name, n in (("a", 400), ("b", 1), ("c d", 60))}
    files["b.txt"] = ["only\r"]
    for name, lines in files.items():
        with open(f"{tmp_dir}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + ("\n" if name == "a.txt" or not lines[-1] else ""))
    assert scan_splits(spark, tmp_dir).select(F.spark_partition_id().alias("p")).distinct().count() > 10
    found = read_landed_files(spark, tmp_dir).collect()
    by_place = {(row.file_path.rsplit("/", 1)[1].replace("%20", " "), row.line_no): row.line for row in found}
    assert len(found) == len(by_place)
    assert by_place == {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}


def test_lines_in_another_charset(spark, tmp_dir, small_splits):
    lines = [f"{i},二氧化硫" for i in range(200)]
    with open(f"{tmp_dir}/a.txt", "w", encoding="gbk") as file:
        file.write("\n".join(lines))
    found = read_landed_files(spark, tmp_dir, encoding="GBK").orderBy("line_no").collect()
    assert [row.line for row in found] == lines
    with pytest.raises(ValueError):
        read_landed_files(spark, tmp_dir, encoding="UTF-16")


def test_import_keeps_first_lines_and_rejects(spark, tmp_dir, small_splits):
    # Made-up readings: repeated keys, broken keys, blank lines.
    first = ["device | sensor", "d | 3 | 1000 | 1.5", "", "d|x|1|2", "d | 3", "d | 3 | 2000 |", *(f"e | 1 | {i} | {i}" for i in range(100))]
    second = ["d | 3 | 7 | 7", "d\t|3 |1000| 9", "d | 4 | 1000 | N/A", "e | 1 | 5 | 77"]
    for name, lines in (("1.txt", first), ("2.txt", second)):
        with open(f"{tmp_dir}/{name}", "w") as file:
            file.write("\n".join(lines))
    archive = import_archive(spark, tmp_dir, sep="[ \t]*[|][ \t]*", sep_regex=True)
    want = {("d", 3, 1000, 1.5, "1.txt", 2), ("d", 3, 2000, None, "1.txt", 6), ("d", 4, 1000, None, "2.txt", 3)}
    want |= {("e", 1, i, float(i), "1.txt", 7 + i) for i in range(100)}
    found = [tuple(row) for row in archive.readings.collect()]
    assert len(found) == len(want) and set(found) == want
    assert {tuple(row) for row in archive.rejects.collect()} == {("1.txt", 4, "d|x|1|2", "bad_sensor"), ("1.txt", 5, "d | 3", "missing_field")}
    headless = import_archive(spark, f"{tmp_dir}/2.txt", sep="[ \t]*[|][ \t]*", sep_regex=True, header=False)
    assert ("d", 3, 7, 7.0, "2.txt", 1) in {tuple(row) for row in headless.readings.collect()}
