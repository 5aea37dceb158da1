import os

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.languages import document_languages, fit, predict

ODD = [(1, None), (2, ""), (3, "12 !? 7"), (4, "a"), (5, "Σ"), (6, "el mar y la arena " * 20_000), (6, "the sea")]


def test_held_out_accuracy(spark, data_root):
    for folder, least in (("sf0.01", 0.97), ("odd", 0.9)):
        found = document_languages(spark, os.path.join(data_root, folder))
        documents = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
        assert found.count() == documents.count()
        checked = found.join(documents.where("lang IS NOT NULL").select("doc_id", "lang"), "doc_id").where("held_out AND lang_pred <> 'und'")
        assert checked.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= least
        assert found.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_odd_texts_and_far_ones(spark):
    draw = np.random.default_rng(2)
    texts = {"en": "the of and sea wind with ship harbour".split(), "es": "el de y mar viento con barco puerto".split()}
    rows = [(" ".join(draw.choice(words, 30)), lang) for lang, words in texts.items() for _ in range(60)] + [(None, "en"), ("x", None)]
    model = fit(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.languages) == {"en", "es"} and len(model.languages) > 2
    documents = spark.createDataFrame(ODD + [(7, "qqq zzz xxx " * 9), (8, "The ship AND the wind of the harbour with sea and wind")], "doc_id long, text string")
    found = [(r["doc_id"], r["lang_pred"], r["rejected"]) for r in predict(documents, model).orderBy("doc_id", "lang_pred").collect()]
    assert [x for x in found if x[1] == "und"] == [(1, "und", True), (2, "und", True), (3, "und", True)]
    assert {x[:2] for x in found} >= {(6, "es"), (6, "en"), (8, "en")}
    assert {x[0]: x[2] for x in found}[7] and not {x[0]: x[2] for x in found}[8]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit(empty)
    assert predict(empty, model).count() == 0
    assert {r["lang_pred"] for r in predict(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()} == {"und"}
