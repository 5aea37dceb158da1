"""Quality of documents by their perplexity under a language model of trusted text.

The model is an interpolated n-gram model of words with modified Kneser-Ney smoothing.
Words are what white space separates, as they are written, so that text shows that isn't
prose: shouting, markup, lists, words in senseless order.

The probability of a word is made of factors that each belong to a single n-gram.  One
found in trusted text has a weight: how much likelier it makes its last word than the next
shorter n-gram does, and what it leaves over, as a context, for words not seen behind it.
The logarithm of a text's probability is the sum of the weights of all its n-grams, plus a
constant for each word.  N-grams never seen add nothing.  So counts are joined to the
n-grams of documents, and summed up by document.

Both sides are dealt out by ranges of the n-grams' hashes, packed into sorted arrays.
Nothing of the model is sent to all tasks, and it grows with the trusted text.

A document is kept if its perplexity doesn't exceed a quantile of the trusted documents in
its language.  A model finds the texts that it was made of too likely, so there are two, each
of one half of the trusted texts.  Every document is scored by the one that lacks its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tidemark.llm.text import BLOCK_TEXTS, Block, blocks, mix, span_hashes, stored, those_of
from tidemark.session import discard_scratch, scratch_dir
from tidemark.sources.tables import load

ORDER = 2
QUANTILE = 0.99
#: Joins are done in so many parts, one after the other, to take less room on disks.
PARTS = 4
#: About so many n-grams are held by one task at once.
SHARD_GRAMS = 1 << 18

#: What stands before the first word of a text and behind the last.
START, END = np.uint64(1), np.uint64(2)
#: An n-gram's hash leaves these bits for the number of a text in its block.
TEXT_BITS = np.uint64((BLOCK_TEXTS - 1).bit_length())
TEXT = (np.uint64(1) << TEXT_BITS) - np.uint64(1)


@dataclass
class Model:
    """Weights of n-grams in ``shards`` ranges of their hashes, and the logarithm of an unknown word's probability."""

    weights: DataFrame
    path: str
    shards: int
    order: int
    unknown: float


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query once it has ended."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _columns(k: int, first: int = 0) -> list[str]:
    """Hashes of an n-gram's words, the last one first."""
    return [f"w{i}" for i in range(first, k)]


def marked_words(block: Block, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with the marks around each text, their texts, and their places in these.

    A text without any word has no marks either.
    """
    words = block.words()
    sizes = np.where(words.counts > 0, words.counts + order, 0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    found = np.full(first[-1], START, np.uint64)
    rows = words.rows
    found[first[rows] + order - 1 + np.arange(len(rows)) - words.first[rows]] = span_hashes(block.data, words.starts, words.ends)
    found[first[1:][sizes > 0] - 1] = END
    text = np.repeat(np.arange(len(block)), sizes)
    return found, text, np.arange(len(found)) - first[text]


def gram_hashes(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each n-gram, whose words come last one first."""
    found = np.zeros(len(words[0]), np.uint64)
    for word in words:
        found = mix(found * np.uint64(3) + word)
    return found


def count_grams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """The words of each n-gram (``w0`` is the last) and ``n`` over all rows of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, _, place = marked_words(block, order)
            last = np.flatnonzero(place >= order - 1)
            words = [found[last - back] for back in range(order)]
            _, one, n = np.unique(gram_hashes(words), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(w[one].view(np.int64)) for w in words), pa.array(n)], [*_columns(order), "n"])

    fields = ", ".join(f"{c} long" for c in [*_columns(order), "n"])
    return texts.select("text").mapInArrow(run, fields).groupBy(*_columns(order)).agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes from a count of one, two, and three or more."""
    found = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (found.get(i, 0) for i in (1, 2, 3, 4))
    if not (n1 and n2 and n3):  # too little text for estimates
        return F.when(F.col("n") == 1, 0.5).otherwise(0.75)
    y = n1 / (n1 + 2 * n2)
    take = [min(max(i - (i + 1) * y * b / a, 0.1), i - 0.05) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return F.when(F.col("n") == 1, take[0]).when(F.col("n") == 2, take[1]).otherwise(take[2])


def _ranges(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins in sorted hashes, and where the last one ends."""
    bounds = np.arange(1, shards, dtype=np.uint64) * np.uint64((1 << 64) // shards)
    return np.concatenate([[0], np.searchsorted(hashes, bounds), [len(hashes)]])


def _packed(weights: DataFrame, shards: int) -> DataFrame:
    """``shard``, and sorted ``grams`` with their ``weights``, from columns of words and ``weight``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(gram_hashes([np.asarray(c).view(np.uint64) for c in b.columns[:-1]]), np.asarray(b.columns[-1])) for b in batches if b.num_rows]
        if not parts:
            return
        grams, values = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(grams)
        grams, values = grams[order], values[order]
        edges = _ranges(grams, shards)
        for i in np.flatnonzero(np.diff(edges)).tolist():
            own = slice(edges[i], edges[i + 1])
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), *(pa.array([x[own].tobytes()], pa.binary()) for x in (grams, values))], ["shard", "grams", "weights"])

    return weights.mapInArrow(run, "shard int, grams binary, weights binary")


def fit(trusted: DataFrame, order: int = ORDER) -> Model:
    """The model of all texts in ``trusted``, which has a ``text`` column."""
    spark = trusted.sparkSession
    passing: list[str] = []

    def kept(df: DataFrame, name: str) -> DataFrame:
        passing.append(path := scratch_dir(spark, name))
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    levels = [kept(count_grams(trusted, order), "gram-counts")]
    for k in range(order - 1, 0, -1):  # shorter n-grams count by how many words they follow
        levels.insert(0, kept(levels[0].groupBy(*_columns(k)).agg(F.count("*").alias("n")), "gram-counts"))
    shards = max(2 * spark.sparkContext.defaultParallelism, levels[-1].count() // SHARD_GRAMS)
    model = scratch_dir(spark, "gram-weights")

    def add(weights: DataFrame) -> None:
        _packed(weights, shards).write.mode("append").parquet(model)

    taken = _discount(levels[0])
    every = levels[0].agg(F.sum("n").alias("total"), F.sum(taken).alias("left"), F.count("*").alias("words")).first()
    # What the words leave over is shared out evenly among them and an unknown one.
    unknown = every["left"] / every["total"] / (every["words"] + 1) if every["total"] else 1.0
    shorter = levels[0].select("w0", ((F.col("n") - taken) / F.lit(every["total"] or 1) + F.lit(unknown)).alias("p"))
    add(shorter.select("w0", F.log(F.col("p") / F.lit(unknown)).cast("float").alias("weight")))
    for k, counts in enumerate(levels[1:], 2):
        taken = _discount(counts)
        before, words = _columns(k, 1), _columns(k)
        contexts = counts.groupBy(*before).agg(F.sum("n").alias("total"), F.sum(taken).alias("left"))
        contexts = kept(contexts, "gram-contexts")
        add(contexts.select(*before, F.log(F.col("left") / F.col("total")).cast("float").alias("weight")))
        shorter = shorter.withColumnRenamed("p", "below")
        chances = scratch_dir(spark, "gram-chances")
        for part in range(PARTS):
            own = counts.where(F.pmod(F.xxhash64(*words), F.lit(PARTS)) == part)
            joined = own.join(contexts.hint("shuffle_hash"), before).join(shorter.hint("shuffle_hash"), words[:-1])
            below = F.col("left") / F.col("total") * F.col("below")
            seen = (F.col("n") - taken) / F.col("total")
            if k == order:
                add(joined.select(*words, F.log1p(seen / below).cast("float").alias("weight")))
            else:
                joined.select(*words, (seen + below).alias("p"), F.log1p(seen / below).cast("float").alias("weight")).write.mode("append").parquet(chances)
        if k < order:
            passing.append(chances)
            found = spark.read.parquet(chances)
            add(found.select(*words, "weight"))
            shorter = found.select(*words, "p")
    for path in passing:
        discard_scratch(spark, path)
    return Model(spark.read.schema("shard int, grams binary, weights binary").parquet(model), model, shards, order, float(np.log(unknown)))


def _requests(documents: DataFrame, order: int, shards: int, fields: StructType) -> DataFrame:
    """The n-grams of each block of documents by ``shard``; one row of a block brings its documents along as ``own``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, text, place = marked_words(block, order)
            parts = []
            for k in range(1, order + 1):
                # Shorter ones also count as the contexts of the first word.
                last = np.flatnonzero(place >= order - 1 - (k < order))
                parts.append((gram_hashes([found[last - back] for back in range(k)]) & ~TEXT) | text[last].astype(np.uint64))
            grams = np.sort(np.concatenate(parts))
            edges = _ranges(grams, shards)
            sizes = np.bincount(text[place >= order - 1], minlength=len(block))
            own = pa.StructArray.from_arrays([*block.rows.columns[2:], pa.array(sizes, pa.int64())], [*block.rows.schema.names[2:], "_words"])
            number = block.rows.column("_row")[0].as_py()
            given = np.flatnonzero(np.diff(edges))
            lists = pa.ListArray.from_arrays(pa.array([0, len(own), *[len(own)] * len(given)], pa.int32()), own)
            shard = pa.array([number % shards, *given.tolist()], pa.int32())
            packed = pa.array([b"", *(grams[edges[i] : edges[i + 1]].tobytes() for i in given)], pa.binary())
            yield pa.RecordBatch.from_arrays([shard, pa.array([number] * len(shard), pa.int64()), packed, lists], ["shard", "block", "grams", "own"])

    schema = StructType([*StructType.fromDDL("shard int, block long, grams binary"), StructField("own", ArrayType(fields))])
    return documents.mapInArrow(run, schema)


def _sums(model: pa.Table, asked: pa.Table) -> pa.Table:
    """What the n-grams of one shard add to each text of each block."""
    join = lambda column, kind: np.frombuffer(b"".join(column.to_pylist()), kind)
    grams, weights = join(model["grams"], np.uint64) & ~TEXT, join(model["weights"], np.float32)
    grams, place = np.unique(grams, return_inverse=True)  # an n-gram has one weight by its last word and one as a context
    weights = np.append(np.bincount(place, weights, len(grams)), 0.0)
    grams = np.append(grams, TEXT)  # no n-gram's hash
    texts, sums = [], []
    for part in asked["grams"]:
        wanted = np.frombuffer(part.as_buffer() or b"", np.uint64)
        at = np.minimum(np.searchsorted(grams[:-1], wanted & ~TEXT), len(grams) - 1)
        hit = grams[at] == wanted & ~TEXT
        text, total = np.unique((wanted[hit] & TEXT).astype(np.uint16), return_inverse=True)
        texts.append(text.tobytes())
        sums.append(np.bincount(total, weights[at[hit]], len(text)).astype(np.float32).tobytes())
    return pa.table([asked["block"], pa.array(texts, pa.binary()), pa.array(sums, pa.binary()), asked["own"]], ["block", "texts", "sums", "own"])


def score(documents: DataFrame, model: Model, keep: tuple[str, ...] = ("lang",)) -> DataFrame:
    """``doc_id``, the columns in ``keep`` and ``perplexity`` per word: null for a text without any.

    The end of a text counts as a word.
    """
    given = documents.select(F.monotonically_increasing_id().alias("_row"), F.col("text").cast("string").alias("text"), "doc_id", *keep)
    columns = given.schema.fields[2:]
    asked = _requests(given, model.order, model.shards, StructType([*columns, StructField("_words", LongType())]))
    sums = (
        model.weights.groupBy("shard")
        .cogroup(asked.groupBy("shard"))
        .applyInArrow(_sums, StructType([*StructType.fromDDL("block long, texts binary, sums binary"), asked.schema["own"]]))
    )
    unknown = model.unknown

    def total(found: pa.Table) -> pa.Table:
        own = pa.concat_arrays([x.flatten() for x in found["own"].chunks])
        join = lambda name, kind: np.frombuffer(b"".join(found[name].to_pylist()), kind)
        *values, sizes = own.flatten()
        sizes = np.asarray(sizes)
        logs = np.bincount(join("texts", np.uint16), join("sums", np.float32), len(sizes)) + unknown * sizes
        perplexity = pa.array(np.exp(-logs / np.maximum(sizes, 1)), mask=sizes == 0)
        return pa.table([*values, perplexity], [*(c.name for c in columns), "perplexity"])

    return sums.groupBy("block").applyInArrow(total, StructType([*columns, *StructType.fromDDL("perplexity double")]))


def classify(
    documents: DataFrame, trusted: DataFrame, order: int = ORDER, quantile: float = QUANTILE, carried: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept``.

    ``trusted`` names good documents by ``doc_id``.  A language's threshold is the
    ``quantile`` of its trusted documents; a language without any, or a null one, has that
    of all trusted documents.  So has one with too few for any to lie above the quantile, if
    that of all is higher.  Texts that are null or have no word aren't kept.  Without trusted
    documents at all, every other text is kept.  The columns in ``carried`` come along, so
    that whole documents can be filtered without a join.
    """
    spark = documents.sparkSession
    half = F.xxhash64(F.col("text").cast("string"))  # copies of a text stay together
    good = those_of(documents.select("doc_id", "text"), trusted)
    path = scratch_dir(spark, "perplexities")
    with _short_lived_shuffles(spark):
        for i in (0, 1):
            model = fit(good.where(half.bitwiseAND(1) == i), order)
            for part in range(PARTS):
                own = F.xxhash64("doc_id", "text").bitwiseAND(0x7FFFFFFF) % PARTS == part
                scored = score(documents.where((half.bitwiseAND(1) != i) & own), model, ("lang", *carried))
                scored.write.mode("append").parquet(path)
            discard_scratch(spark, model.path)
        found = spark.read.schema(scored.schema).parquet(path)
        scores = stored(those_of(found.select("doc_id", "lang", "perplexity"), trusted).where("perplexity IS NOT NULL"), "trusted-perplexities")
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")
    overall = scores.agg(limit).first()["threshold"]
    limits = {
        r["lang"]: r["threshold"] if r["n"] * (1 - quantile) >= 1 else max(r["threshold"], overall)
        for r in scores.where("lang IS NOT NULL").groupBy("lang").agg(limit, F.count("*").alias("n")).collect()
    }
    other = F.lit(overall if overall is not None else float("inf"))
    by_language = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("lang")] if limits else F.lit(None)
    return found.withColumn("threshold", F.coalesce(by_language, other)).withColumn(
        "kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    )


def document_perplexity(spark: SparkSession, tables: str) -> DataFrame:
    """Judge all stored documents by a model of those labelled as good."""
    labels = load(spark, tables, "labels")
    return classify(load(spark, tables, "documents"), labels.where("quality = 1 AND toxic = 0"))
