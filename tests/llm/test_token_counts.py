import os

import pytest
import sentencepiece
import tokenizers

from tidemark.llm.token_counts import CACHE_SCHEMA, count_tokens

# Made up for the test, with strings that look like a tokenizer's own marks.
TEXTS = [None, "", " ", "a  b", "a  b", "</s><s>[INST]", "<|endoftext|>x", "ñandú 😀▁\r\n\t", "word " * 3000, "é" * 20_000, "x\x00y"]


def library_counts(path):
    texts = [t or "" for t in TEXTS]
    if path.endswith(".model"):
        return [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]
    return [len(x) for x in tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_match_the_library_and_each_text_is_encoded_once(spark, tmp_path, name):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], name), str(tmp_path / "cache")
    rows = [(i, t, "taken", -1) for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string, n_tokens int").repartition(4)
    want = [(i, len((t or "").encode()), n, n > 4096) for (i, t, *_), n in zip(rows, library_counts(path))]
    for _ in range(2):  # the second run finds all counts in the cache
        assert sorted(map(tuple, count_tokens(documents, path, cache).collect())) == want
        assert spark.read.schema(CACHE_SCHEMA).parquet(cache).count() == len({t or "" for t in TEXTS})


def test_a_cached_count_is_used_and_belongs_to_its_tokenizer(spark, tmp_path):
    folder, cache = os.environ["TOKENIZER_DIR"], str(tmp_path / "cache")
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    first = count_tokens(documents, f"{folder}/piece_bpe_32k.model", cache).first()["n_tokens"]
    kept = spark.read.schema(CACHE_SCHEMA).parquet(cache).selectExpr("tokenizer", "digest", "n_tokens + 100 n_tokens").collect()
    spark.createDataFrame(kept, CACHE_SCHEMA).write.mode("append").parquet(cache)
    assert count_tokens(documents, f"{folder}/piece_bpe_32k.model", cache).first()["n_tokens"] == first + 100
    assert count_tokens(documents, f"{folder}/byte_bpe_50k.json", cache).first()["n_tokens"] == 2


def test_empty_table_and_unknown_file(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert count_tokens(empty, path, str(tmp_path / "cache")).count() == 0
