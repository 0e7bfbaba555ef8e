"""Common lines against a plain count in Python, and the levelled index itself."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from seriesmend.llm.lines import LineIndex, drop_common_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def expected(rows, least):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    common = {k for k, ids in holders.items() if k and len(ids) >= least}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in common]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_common_lines_match_a_plain_count(spark):
    shared = ["  Éa RIGHTS Reserved\t", "éa rights reserved", " wide", "Kelvin K", "Kelvin k"]
    rows = [(i, "\n".join([shared[i % 2], f"own {i}", shared[2 + i % 3], "", "twice", "twice"][: 2 + i % 5])) for i in range(40)]
    rows += [(100, "\n"), (101, "TWICE"), (102, "twice\r\n"), (103, None)]
    found = drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=10, batches=5)
    assert Counter(map(tuple, found.collect())) == Counter(expected(rows, 10))


def test_odd_rows_keep_their_columns(documents, no_documents):
    found = drop_common_lines(documents, min_documents=2)
    assert found.columns == ["doc_id", "score", "text", "n_lines", "n_dropped"]
    assert found.count() == documents.count()
    one = found.where(F.col("doc_id").isin(3, 4)).select("text", "n_lines", "n_dropped").collect()
    assert [tuple(r) for r in one] == [("", 1, 1)] * 2
    assert found.where("doc_id = 50").first()["n_dropped"] == 0
    assert drop_common_lines(no_documents).count() == 0


def test_columns_named_like_helpers_come_back(spark):
    names = ["common", "left", "document", "line", "part", "own", "_common"]
    rows = [(i, f"shared\nown {i}", *names) for i in range(3)]
    found = drop_common_lines(spark.createDataFrame(rows, ["doc_id", "text", *names]), min_documents=3)
    assert sorted(map(tuple, found.collect())) == [(i, *names, f"own {i}", 2, 1) for i in range(3)]


def test_runs_are_merged_to_higher_levels(spark):
    index = LineIndex(spark, fan_out=2)
    for batch in range(5):
        index.add(spark.createDataFrame([(1, 1), (10 + batch, 1)], "line long, line_check int"))
    assert [len(level) for level in index.levels] == [1, 0, 1]
    counts = {r["line"]: r["documents"] for r in index.counts().collect()}
    assert counts == {1: 5} | {10 + batch: 1 for batch in range(5)}
