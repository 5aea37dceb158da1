import pytest

from tidemark.llm.text import those_of


@pytest.mark.parametrize("most_sent", [100, 0])
def test_documents_are_found_by_their_ids(spark, most_sent):
    rows = [(None, "no id"), (0, "zero"), (1, "a"), (1, "b"), (1 << 60, "large"), ((1 << 60) + 1, "next")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for ids, want in (([], []), ([None, 9], []), ([1, 1, 1 << 60, None], ["a", "b", "large"]), ([0], ["zero"])):
        found = those_of(documents, spark.createDataFrame([(i,) for i in ids], "doc_id long"), most_sent)
        assert found.columns == documents.columns and sorted(r["text"] for r in found.collect()) == want
