"""Token counts of documents, kept in a cache of content digests.

Encoding is the dear part, so a text is encoded once for each tokenizer: counts are
stored under the digest of the text and the digest of the tokenizer's file.  A run
joins its documents to the cache, encodes each missing text once, however many
documents share it, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import blocks, stored
from tidemark.session import scratch_dir
from tidemark.sources.tables import load

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"
TOKEN_LIMIT = 4096


@lru_cache(maxsize=4)
def _counter(content: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, without any added special tokens."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    if kind == ".json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    raise ValueError(f"a tokenizer file ends in .model or .json, not in {kind!r}")


def count_tokens(
    documents: DataFrame, tokenizer_file: str, cache: str, limit: int = TOKEN_LIMIT, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``cache`` is a folder that all executors reach; it is made if it isn't there and
    is appended to.  A null text counts as empty, which is the only change made to texts
    before they are compared: any other could change their counts.  Repeated rows stay
    repeated.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    kind = os.path.splitext(tokenizer_file)[1]
    version = hashlib.sha256(content).hexdigest()

    own = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    keyed = own.withColumn("digest", F.sha2("text", 256))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        # Two runs at once may both append a text's count; the counts are the same.
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(content, kind)
        for block in blocks(batches):
            tokens = pa.array(np.array(count(block.rows.column("text").to_pylist()), np.int64))
            yield pa.RecordBatch.from_arrays([block.rows.column("digest"), tokens], ["digest", "n_tokens"])

    # One document stands for all with its text. Only these rows are sent on with their texts.
    missing = (
        keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(known(), "digest", "left_anti")
    )
    counted = keyed.join(missing, keyed["doc_id"].eqNullSafe(missing["doc_id"]) & (keyed["digest"] == missing["digest"]), "left_semi")
    (
        counted.select("digest", "text")
        .mapInArrow(encode, "digest string, n_tokens long")
        .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
        .write.mode("append")
        .parquet(cache)
    )
    # Spark can spread the copies of a common text over tasks only where it joins rows as they were read.
    counts = stored(known(), "known-counts")
    return keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, tables: str, tokenizer_file: str | None = None, cache: str | None = None) -> DataFrame:
    """Token counts of all stored documents; without a ``cache`` folder, in a new one of this run."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(load(spark, tables, "documents"), tokenizer_file, cache or scratch_dir(spark, "token-counts"))
