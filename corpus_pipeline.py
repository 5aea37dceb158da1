"""Turn stored documents into token sequences for training a language model.

Each stage works on all documents that the stage before it kept, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, near_duplicates, perplexity, quality_rules, segmentation
from tidemark.llm.text import stored
from tidemark.sources.tables import load


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with each whole row in the column ``row``, which operators carry along."""
    return docs.withColumn("row", F.struct(*docs.columns))


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or are worded unlike trusted ones."""
    trusted = quality_rules.trusted_documents(load(spark, sf_dir, "labels"))
    return quality_rules.judge(_with_row(docs), trusted, carried=("row",)).where("kept").select("row.*")


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted ones finds unlikely."""
    trusted = quality_rules.trusted_documents(load(spark, sf_dir, "labels"))
    return perplexity.classify(_with_row(docs), trusted, carried=("row",)).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Where several texts share that id, each stays, once.  Documents without an id stay as they
    are, as nothing tells which of a group to keep.
    """
    named = docs.where("doc_id IS NOT NULL")
    groups = near_duplicates.group_documents(named, size=3, max_bits=2)
    chosen = named.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    single = chosen.withColumn("_digest", F.sha2("text", 256)).dropDuplicates(["doc_id", "_digest"]).drop("_digest")
    return single.unionByName(docs.where("doc_id IS NULL"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that domains reach their target weights."""
    mixed = mixing.mix(_with_row(docs), mixing.label_domains(load(spark, sf_dir, "labels")), carried=("row",))
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def cut_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a segmentation of each document into subword pieces."""
    return segmentation.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_fluent),
    ("near duplicates", keep_one_of_each_group),
    ("domain mixing", mix_domains),
    ("subword pieces", cut_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
