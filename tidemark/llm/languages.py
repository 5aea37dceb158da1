"""The language of each text, by the nearest of several centroids per language.

A text is a vector of TF-IDF weights over hashed runs of three bytes, case folded, with
everything but letters taken as blanks.  Labelled texts of each language are clustered,
so a language with several kinds of text has a centroid for each.  A text gets the
language of the centroid with the highest cosine; it is marked as rejected if it lies
farther from it than nearly all texts that the centroid was made from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import LOWER, Block, blocks, mix
from tidemark.sources.tables import load

SIZE = 1 << 12
CENTROIDS = 4
#: Texts per language that centroids are made from, about. Weights of runs come from all labelled texts.
SAMPLE = 800
#: A text is rejected beyond this multiple of the distance within which 99 % of a centroid's texts lie.
SLACK = 1.25

LETTER = LOWER.copy()
LETTER[:65] = LETTER[91:97] = LETTER[123:128] = 32


def term_counts(block: Block) -> np.ndarray:
    """How often each hashed run of three bytes occurs in each text; runs of blanks count as one blank."""
    folded = LETTER[block.data]
    blank = folded == 32
    again = np.zeros(len(folded), bool)
    again[1:] = blank[1:] & blank[:-1]
    keep = ~again
    offsets = np.concatenate([[0], np.cumsum(keep)])[block.offsets]
    folded = folded[keep].astype(np.uint64)
    runs = (folded[:-2] << np.uint64(16)) | (folded[1:-1] << np.uint64(8)) | folded[2:]
    row = np.repeat(np.arange(len(block)), np.diff(offsets))
    inside = row[:-2] == row[2:]
    slot = (mix(runs) >> np.uint64(52)).astype(np.int64)
    return np.bincount(row[:-2][inside] * SIZE + slot[inside], minlength=len(block) * SIZE).reshape(-1, SIZE)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 (or 0 for a text without a known run)."""
    found = np.log1p(counts).astype(np.float32) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    weights: np.ndarray
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    reach: np.ndarray  # cosine distance beyond which a text is rejected


def _cluster(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of ``vectors`` by cosine, and how far 99 % of each one's vectors lie from it."""
    centres = vectors.mean(axis=0, keepdims=True)
    for _ in range(k - 1):  # begin with vectors far from each other
        centres = np.concatenate([centres, vectors[[np.argmin((vectors @ centres.T).max(axis=1))]]])
    for _ in range(12):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([vectors[own == i].sum(axis=0) for i in np.unique(own)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    cosine = vectors @ centres.T
    own = cosine.argmax(axis=1)
    used = np.unique(own)
    return centres[used], np.array([np.quantile(1 - cosine[own == i, i], 0.99) for i in used])


def fit(labelled: DataFrame, centroids: int = CENTROIDS, sample: int = SAMPLE) -> LanguageModel:
    """Learn from rows of ``text`` and ``lang``; rows without either are left out.

    The weight of each run comes from all rows, the centroids from about ``sample`` texts
    per language, picked by a hash of the text.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(SIZE, np.int64), 0
        for block in blocks(batches):
            total += (term_counts(block) > 0).sum(axis=0)
            texts += len(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE + 1)), pa.array(np.append(total, texts))], ["slot", "n"])

    found = np.zeros(SIZE + 1)
    for r in rows.select("text").mapInArrow(occurrences, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        found[r["slot"]] = r["n"]
    weights = np.log((1 + found[-1]) / (1 + found[:-1])).astype(np.float32) + np.float32(1)

    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(weights, [], np.zeros((0, SIZE), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    spread = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_003)) / 1_000_003

    def centres(table: pa.Table) -> pa.Table:
        counts = np.concatenate([term_counts(b) for b in blocks(table.select(["text"]).to_batches())])
        made, reach = _cluster(_vectors(counts, weights), min(centroids, len(counts)))
        lang = [table.column("lang")[0].as_py()] * len(made)
        return pa.table({"lang": lang, "centroid": list(made.astype(np.float32)), "reach": reach.astype(float)})

    made = (
        rows.where(spread < share[F.col("lang")]).groupBy("lang").applyInArrow(centres, "lang string, centroid array<float>, reach double").collect()
    )
    made.sort(key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel(weights, [r["lang"] for r in made], np.array([r["centroid"] for r in made], np.float32).reshape(-1, SIZE), np.array([r["reach"] for r in made]))


def predict(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` (the cosine) and ``rejected``.

    A null text, or one without a letter, is ``und`` with score 0 and rejected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, "und"], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block in blocks(batches):
            letters = np.asarray(block.rows.column("letters").to_numpy(zero_copy_only=False), bool) & (len(known.languages) > 0)
            best, score = np.full(len(block), len(known.languages)), np.zeros(len(block))
            rejected = np.ones(len(block), bool)
            if letters.any():
                cosine = _vectors(term_counts(block), known.weights) @ known.centroids.T
                best = np.where(letters, cosine.argmax(axis=1), best)
                score = np.where(letters, np.clip(cosine.max(axis=1), 0, 1), 0).astype(float)
                rejected[letters] = 1 - score[letters] > SLACK * known.reach[best[letters]]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"]
            )

    own = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return own.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of all stored documents, learning from those that aren't held out."""
    documents = load(spark, tables, "documents")
    found = predict(documents, fit(documents.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
