"""Rates at which to repeat or leave out documents, so that domains reach target weights.

Documents rarely belong to one domain alone.  A classifier, trained on a table of labelled
documents, gives each document a probability for every domain.  Its tokens then count
towards each domain in that proportion, and rates are sought for which the expected tokens
of each domain match its target.

The classifier is a logistic regression on which words a text has, not how often.  A few
telling words then count as much in a long text as in a short one, and its penalty leaves
weights to such words alone.

With domain tokens ``A r`` of rates ``r`` and targets ``T``, projected gradient descent
minimises the squared error of ``A r - T``, each domain's error taken relative to its tokens
in the corpus, over all rates from 0 to a largest one.  In these units, the largest step that
surely converges is 1.  It begins with rates of 1 and changes them no more than it has to.
A rate depends only on the document's probabilities, rounded to hundredths.  So documents
that agree in these are added up first, with their exact tokens by domain, and a rate is
worked out again from the few numbers that each step gave, not stored between steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import stored
from tidemark.sources.tables import load

SLOTS = 1 << 15
#: At most about so many labelled documents are learnt from; their ids are sent to every task.
LABELLED = 20_000
PENALTY = 2e-3
PARTS = 100  # probabilities are rounded to this part of 1
#: No document is taken more often, on average: many repeats teach a model little but the text itself.
MAX_RATE = 4.0
#: Up to so many different rates are sent to all tasks; with more, documents are joined to them.
MOST_SENT_RATES = 500_000
#: Tokens are estimated from bytes, which does for texts with and without blanks between words.
BYTES_PER_TOKEN = 4

#: Shares of the stored documents' domains in a training set.
TARGETS = {"good": 0.90, "rough": 0.08, "toxic": 0.02}


@dataclass
class DomainModel:
    domains: list[str]
    classifier: LogisticRegressionModel | None  # none is needed for a single domain


def _with_words(documents: DataFrame) -> DataFrame:
    """Add ``_words``, the hashed words that a text has: letters in lower case, and marks that set lists and shouting apart."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"[^\p{L}|!]+", " ")), " ")
    hashed = HashingTF(numFeatures=SLOTS, binary=True, inputCol="_split", outputCol="_words")
    return hashed.transform(documents.withColumn("_split", words)).drop("_split")


def fit_domains(documents: DataFrame, labelled: DataFrame, most: int = LABELLED) -> DomainModel:
    """A classifier of the domains in ``labelled`` (``doc_id``, ``domain``).

    Without labelled documents, all belong to one domain without a name.
    """
    named = labelled.where("doc_id IS NOT NULL AND domain IS NOT NULL").dropDuplicates(["doc_id"])
    chosen = named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = stored(_with_words(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).select("domain", "_words"), "labelled-words")
    domains = sorted(r["domain"] for r in rows.select("domain").distinct().collect()) or [""]
    if len(domains) == 1:
        return DomainModel(domains, None)
    number = (F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1).cast("double")
    learner = LogisticRegression(
        featuresCol="_words", labelCol="_number", regParam=PENALTY, elasticNetParam=1.0, maxIter=40, family="multinomial"
    )
    return DomainModel(domains, learner.fit(rows.withColumn("_number", number)))


def memberships(documents: DataFrame, model: DomainModel, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_tokens`` (estimated), ``shares`` (the document's probability of each domain) and the columns in ``carried``."""
    # Other columns wait in a struct, where their names can't clash with the classifier's.
    own = documents.select(F.struct("doc_id", *carried).alias("_kept"), "text")
    shares = F.array(F.lit(1.0))
    size = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / BYTES_PER_TOKEN).alias("n_tokens")
    if model.classifier:
        own = model.classifier.transform(_with_words(own))
        shares = vector_to_array("probability")
    return own.select(F.col("_kept.doc_id").cast("long").alias("doc_id"), size, shares.alias("shares"), *(f"_kept.{x}" for x in carried))


def _rates(shares: np.ndarray, steps: list[np.ndarray], max_rate: float) -> tuple[np.ndarray, np.ndarray]:
    """The rates that rounded shares lead to after all steps, and the rates to step from next.

    Each step begins a little ahead, in the direction of the last one, which takes far
    fewer steps where domains overlap.
    """
    shares = np.rint(shares * PARTS) / PARTS
    rates = ahead = np.ones(len(shares))
    pace = 1.0
    for step in steps:
        before, rates = rates, np.clip(ahead + shares @ step, 0, max_rate)
        last, pace = pace, (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = rates + (last - 1) / pace * (rates - before)
    return rates, ahead


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def group_members(members: DataFrame, width: int) -> DataFrame:
    """``parts``, the rounded probabilities of documents, and the exact ``tokens`` of these documents in each domain."""
    own = [F.sum(F.col("n_tokens") * F.col("shares")[i]) for i in range(width)]
    return stored(members.groupBy(_parts().alias("parts")).agg(F.array(*own).alias("tokens")).coalesce(8), "memberships")


def fit_rates(
    grouped: DataFrame, targets: np.ndarray, tokens: float | None = None, max_rate: float = MAX_RATE, tolerance: float = 1e-3, most_steps: int = 60
) -> list[np.ndarray]:
    """The steps of the descent, from which :func:`with_rates` works out each rate.

    ``grouped`` comes from :func:`group_members`; ``targets`` are the weights of the domains.
    ``tokens`` is the size of the mixture; by default it is such that the domain with most
    tokens keeps them all.
    """
    width = len(targets)

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, ahead = _rates(_matrix(batch.column("parts"), width) / PARTS, steps, max_rate)
                own = ahead @ _matrix(batch.column("tokens"), width)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(own)], ["domain", "tokens"])

        found = np.zeros(width)
        for r in grouped.mapInArrow(run, "domain long, tokens double").groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect():
            found[r["domain"]] = r["tokens"]
        return found

    there = totals([])
    if not there.any() or not targets.any():
        return []
    weights = targets / targets.sum()
    largest = int(there.argmax())
    wanted = weights * (tokens or (there[largest] / weights[largest] if weights[largest] else there.sum()))
    steps: list[np.ndarray] = []
    now = there
    while len(steps) < most_steps and abs(now - wanted).max() > tolerance * wanted.sum():
        steps.append(np.where(there > 0, (wanted - now) / np.maximum(there, 1), 0))
        before, now = now, totals(steps)
        if abs(now - before).max() <= 0.01 * tolerance * wanted.sum():
            break  # the targets can't be met more closely
    return steps


def _parts(shares: str = "shares") -> Column:
    """A document's probabilities, rounded to hundredths."""
    return F.transform(shares, lambda x: F.rint(x * PARTS).cast("int"))


def with_rates(members: DataFrame, domains: list[str], steps: list[np.ndarray], groups: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``domain`` (the likeliest) and ``rate`` to :func:`memberships`.

    Rates are worked out once for each of the rounded probabilities in ``groups`` (``parts``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = _matrix(batch.column("parts"), len(domains)) / PARTS
            yield pa.RecordBatch.from_arrays([batch.column("parts"), pa.array(_rates(shares, steps, max_rate)[0])], ["parts", "rate"])

    rates = stored(groups.select("parts").mapInArrow(run, "parts array<int>, rate double"), "domain-rates")
    side = F.broadcast(rates) if rates.count() <= MOST_SENT_RATES else rates
    likeliest = F.element_at(F.array(*map(F.lit, domains)), F.array_position("shares", F.array_max("shares")).cast("int"))
    return members.withColumn("domain", likeliest).withColumn("parts", _parts()).join(side, "parts", "left").drop("parts")


def mix(
    documents: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float] = TARGETS,
    tokens: float | None = None,
    max_rate: float = MAX_RATE,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document with its ``rate``, and ``copies``: how often to take it.

    ``copies`` is the rate rounded up or down at random, by a hash of ``doc_id``, so that it is
    the rate on average.  A domain with too few documents for its target stays below it,
    as no rate exceeds ``max_rate``.  A domain that ``targets`` doesn't name has weight 0; if it names none,
    all rates are 1.  Texts without words, and null ones, get the rate of such texts' domains.  Repeated rows stay repeated.

    The columns in ``carried`` come along.  The texts are then classified once more, which
    costs less than a join of whole documents with their rates.
    """
    model = fit_domains(documents, labelled)
    members = stored(memberships(documents, model), "document-domains")
    groups = group_members(members, len(model.domains))
    steps = fit_rates(groups, np.array([float(targets.get(d, 0)) for d in model.domains]), tokens, max_rate)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_003)) / 1_000_003
    if carried:
        members = memberships(documents, model, carried)
    return with_rates(members, model.domains, steps, groups, max_rate).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` of documents that are labelled by quality and toxicity."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "rough")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Rates that bring all stored documents to :data:`TARGETS`."""
    return mix(load(spark, tables, "documents"), label_domains(load(spark, tables, "labels")))
