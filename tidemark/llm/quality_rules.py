"""Rules that keep or reject documents, as DataFrame expressions alone.

Two plain rules come first: a text needs enough words, and not too many of them may lie
in passages that the text repeats.  The others are judged by their wording: words and
pairs of neighbouring words are hashed into buckets, and each bucket has the logarithm
of how much more often it occurs in trusted documents than in the whole corpus.  A
document's score is the mean of these over its text, so long and short texts compare;
every document whose score reaches the threshold is kept.

Texts are read once.  What the later steps need of them, their measures and bucket
numbers, is stored in the shared checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import stored
from tidemark.sources.tables import load

BUCKETS = 1 << 13
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Texts whose words and pairs are on average this much rarer in trusted texts are rejected.
MIN_SCORE = -0.06
#: At most so many trusted documents are used: their ids are sent to every task.
TRUSTED_DOCUMENTS = 20_000

#: The white space that separates words, besides the blank.
OTHER_SPACE = "\t\n\x0b\x0c\r"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def _joined(hashes: str, distance: int) -> Column:
    """Hash each element with the one ``distance`` further on; the result is so much shorter."""
    rest = F.slice(hashes, distance + 1, F.greatest(F.size(hashes) - distance, F.lit(0)))
    return F.zip_with(F.slice(hashes, 1, F.size(rest)), rest, lambda a, b: F.xxhash64(a, b))


def _places(windows: str) -> Column:
    """Each window's hash with its place, equal hashes side by side."""
    return F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def _words_in_repeats(places: str) -> Column:
    """How many words lie in windows that occur twice or more."""
    same = lambda x, i: F.coalesce(F.get(places, i)["h"] == x["h"], F.lit(False))
    starts = F.transform(F.filter(places, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])
    # Windows overlap: each adds the words that the one before it doesn't reach.
    return F.aggregate(
        F.array_sort(starts),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )


def measures(documents: DataFrame, id_column: str = "doc_id", text: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """Figures of each text, and its ``buckets``: those of its words, then those of its pairs.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters that
    prose rarely has; ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``,
    words in windows of eight words that the text has twice or more.  A null text has no
    words.  The columns in ``carried`` come along as they are.
    """
    spaced = F.col("text")
    for c in OTHER_SPACE:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(NOT_SPACE))
    bucket = lambda h: h.bitwiseAND(BUCKETS - 1).cast("int")
    return (
        documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), *carried)
        .select(
            *carried,
            "doc_id",
            spaced.alias("_spaced"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            lines.alias("_lines"),
        )
        .select(
            *carried,
            "doc_id",
            "n_symbols",
            F.length(F.replace("_spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.transform(F.array_remove(F.split("_spaced", " "), ""), lambda w: F.xxhash64(w)).alias("_words"),
        )
        .withColumn("_pairs", _joined("_words", 1))
        .withColumn("_fours", _joined("_pairs", 2))
        # A repeated window holds repeated runs of four words, which most texts don't have.
        .withColumn("_eights", F.when(F.size(F.array_distinct("_fours")) < F.size("_fours"), _joined("_fours", 4)))
        .withColumn("_places", _places("_eights"))
        .select(
            *carried,
            "doc_id",
            F.size("_words").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            F.coalesce(_words_in_repeats("_places"), F.lit(0)).cast("long").alias("n_repeat_words"),
            F.concat(F.transform("_words", bucket), F.transform("_pairs", bucket)).alias("buckets"),
        )
    )


def log_ratios(measured: DataFrame, trusted: DataFrame) -> list[float]:
    """Of each bucket, the log of its count in ``trusted`` documents over that expected from all documents."""
    marked = measured.join(F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left")
    counts = (
        marked.select(F.explode("buckets").alias("bucket"), "trusted")
        .groupBy("bucket")
        .agg(F.count("*").alias("all"), F.count("trusted").alias("own"))
        .collect()
    )
    own, all_ = (sum(r[k] for r in counts) for k in ("own", "all"))
    ratios = [0.0] * BUCKETS
    if own:
        # The word being scored is itself in the corpus: without it, words of one text only say nothing
        # against that text. One is added to both counts, so that rare buckets say little.
        for r in counts:
            ratios[r["bucket"]] = math.log((r["own"] + 1) / ((r["all"] - 1) * own / all_ + 1))
    return ratios


def judge(
    documents: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE, trusted_documents: int = TRUSTED_DOCUMENTS, carried: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``score`` and ``kept``.

    ``trusted`` names good documents by ``doc_id``; the ``trusted_documents`` with the
    smallest hashes of their ids are used.  Without any, scores are 0 and only the plain
    rules reject.  Repeated rows stay repeated.  The columns in ``carried`` come along, so
    that whole documents can be filtered without a join.
    """
    ids = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_documents)
    measured = stored(measures(documents, carried=carried), "text-measures")
    ratios = log_ratios(measured, ids)
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate("buckets", F.lit(0.0), lambda s, b: s + F.get(table, b))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("score", total / F.greatest(F.size("buckets"), F.lit(1))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("score") >= min_score)).alias("kept"), "score", *carried,
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents that are labelled as good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Judge all stored documents against those labelled as good."""
    return judge(load(spark, tables, "documents"), trusted_documents(load(spark, tables, "labels")))
