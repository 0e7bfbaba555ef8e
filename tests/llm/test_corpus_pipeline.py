"""One document of each group of near copies stays."""

from corpus_pipeline import drop_near_copies
from tests.llm.conftest import made_up_text


def test_repeated_rows_and_null_ids_leave_one_document_a_group(spark):
    texts = [made_up_text(i, 200) for i in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (4, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (7, texts[2]), (7, texts[3])]
    documents = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, row_number string").repartition(3)
    found = drop_near_copies(spark, documents, "").collect()
    assert {row["row_number"] for row in found} == {"own"}
    kept = [(row["doc_id"], row["text"]) for row in found]
    assert sorted(kept, key=lambda row: texts.index(row[1])) == [(1, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])]
