import corpus_pipeline
from tidemark.llm.text import stored
from tidemark.sources.tables import load


def test_each_stage_takes_effect_and_keeps_the_columns(spark, sf_small):
    docs = load(spark, sf_small, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_small), "test")
        assert docs.columns == columns
        assert docs.count() != before, name
        before = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert pieces.count() == before and pieces.where("NOT lossless").count() == 0


def test_odd_and_empty_tables(spark, sf_odd):
    assert corpus_pipeline.run(spark, sf_odd).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, load(spark, sf_odd, "documents").limit(0), sf_odd).count() == 0


def test_one_of_each_group_stays_and_ids_may_be_shared_or_missing(spark):
    text = "the tide came in over the sand and went out again before noon"
    rows = [(1, text), (2, text), (1, "another text under the first id"), (None, text), (None, text), (3, "x"), (3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[2:6]], key=str)
