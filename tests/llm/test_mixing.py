import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.mixing import TARGETS, document_rates, fit_rates, group_members, label_domains, mix, with_rates

WORDS = {"sea": "ship wind harbour tide mast", "land": "field cow barn road hedge", "air": "cloud wing kite lift drag"}


def sample(spark):
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choice(WORDS[d].split() + ["the", "of"]) for _ in range(draw.randint(20, 90))), d, 0) for i in range(300) for d in [draw.choice(["sea"] * 7 + ["land"] * 2 + ["air"])]]
    documents = spark.createDataFrame([*rows, (900, None, "", 0), (901, "", "", 0), (902, "tide " * 50_000, "", 0)], "doc_id long, text string, own string, rate int")
    labelled = spark.createDataFrame([(i, d) for i, _, d, _ in rows if i % 2] + [(1, "sea"), (2, None), (None, "sea")], "doc_id long, domain string")
    return documents, labelled


def test_domains_reach_their_targets(spark):
    documents, labelled = sample(spark)
    found = mix(documents.where("doc_id <> 902"), labelled, {"air": 1.0, "land": 1.0, "sea": 2.0}, max_rate=20.0).cache()
    assert found.count() == 302 and found.where("rate < 0 OR rate IS NULL OR copies < floor(rate) OR copies > ceil(rate)").count() == 0
    total = np.array(found.select(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col("shares")[i]) for i in range(3)]).first())
    assert np.allclose(total / total.sum(), [0.25, 0.25, 0.5], atol=2e-3)
    right = found.join(documents.select("doc_id", "own"), "doc_id").where("own <> ''")
    assert right.where("own = domain").count() > 0.97 * right.count()
    assert mix(documents, labelled).count() == 303  # no target names a domain
    assert mix(documents.limit(0), labelled.limit(0)).count() == 0


@pytest.mark.parametrize("targets", [[0.2, 0.8], [1.0, 0.0], [0.5, 0.5]])
def test_rates_are_the_best_that_are_not_negative(spark, targets):
    parts = [[90, 10], [60, 40], [20, 80], [50, 50]]
    tokens = np.array([700.0, 100.0, 50.0, 10.0])
    rows = [(i, int(n), [x / 100 for x in p]) for i, (n, p) in enumerate(zip(tokens, parts))]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, shares array<double>")
    groups = group_members(members, 2)
    steps = fit_rates(groups, np.array(targets), 900.0, 99.0, 1e-9, 100)
    rate = np.array([r["rate"] for r in with_rates(members, ["a", "b"], steps, groups, 99.0).orderBy("doc_id").collect()])
    shares = np.array(parts) / 100
    error = lambda r: ((((r * tokens) @ shares - 900 * np.array(targets)) ** 2) / (tokens @ shares)).sum()
    assert (rate >= 0).all()
    draw = np.random.default_rng(1)
    assert all(error(np.maximum(0, rate + draw.normal(0, s, 4))) >= error(rate) * (1 - 1e-3) - 1e-2 for s in (0.001, 0.1, 3) for _ in range(300))


def test_a_rare_domain_is_not_repeated_without_end(spark):
    members = spark.createDataFrame([(i, 500, [0.99, 0.01, 0.0] if i > 2 else [0.04, 0.95, 0.01]) for i in range(1000)], "doc_id long, n_tokens long, shares array<double>")
    groups = group_members(members, 3)
    steps = fit_rates(groups, np.array([0.9, 0.08, 0.02]))
    rates = {r["doc_id"]: r["rate"] for r in with_rates(members, ["a", "b", "c"], steps, groups).collect()}
    assert rates[0] == 4 and 0.5 < rates[9] < 4 and len(steps) < 60


def test_stored_documents_mostly_stay_and_labelled_ones_come_close_to_the_targets(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rates = document_rates(spark, folder).select("doc_id", "domain", "rate", "copies", "n_tokens")
    found = rates.join(label_domains(spark.read.parquet(f"{folder}/labels.parquet")).withColumnRenamed("domain", "own"), "doc_id", "left").cache()
    good = found.where("own = 'good'").agg(F.avg((F.col("copies") > 0).cast("int")), F.avg("rate")).first()
    assert good[0] > 0.9 and 0.9 < good[1] < 1.2
    taken = {r["own"]: float(r["n"]) for r in found.where("own IS NOT NULL").groupBy("own").agg(F.sum(F.col("copies") * F.col("n_tokens")).alias("n")).collect()}
    total = sum(taken.values())
    assert all(abs(taken[d] / total - share) < 0.03 for d, share in TARGETS.items()), taken
