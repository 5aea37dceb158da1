import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tidemark.llm.segmentation import decode, encode, load_pieces, sample_pieces
from tidemark.llm.text import blocks

TEXTS = [None, "", " ", "  two  blanks ", "\n\t\r\n", "▁ stays ▁▁", "😀 ñandú 中文没有空格的很长的一句话需要切开才行因为太长了", "x" * 500, "word " * 9000, "\x00</s><unk><0x41>", "a"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_texts_come_back_and_samples_are_reproducible(spark, model_file):
    rows = [(i, t, "taken") for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    found = encode(documents.repartition(5), model_file)
    assert found.where("NOT lossless").count() == 0
    assert {r["doc_id"]: r["text"] for r in decode(found, model_file).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    own = {r["doc_id"]: r["pieces"] for r in found.collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert all(library.decode(own[i]) == (t or "") for i, t in enumerate(TEXTS))
    assert own == {r["doc_id"]: r["pieces"] for r in encode(documents.coalesce(1), model_file).collect()}
    assert own != {r["doc_id"]: r["pieces"] for r in encode(documents, model_file, seed=1).collect()}
    assert encode(documents.limit(0), model_file).count() == 0


def test_segmentations_are_drawn_by_their_weights(model_file):
    with open(model_file, "rb") as file:
        pieces = load_pieces(file.read())
    known = {pieces.data[s : s + n].tobytes(): i for i, (s, n) in enumerate(zip(pieces.starts, pieces.sizes)) if n and not pieces.bytes_at <= i < pieces.bytes_at + 256}

    def ways(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in known:
                for tail, weight in ways(rest[n:]):
                    yield (known[rest[:n]], *tail), weight * pieces.weights[known[rest[:n]]]

    want = dict(ways(b" tides"))
    n = 40_000
    block = next(blocks([pa.record_batch({"text": ["tides"] * 1000})]))
    drawn = Counter()
    for k in range(n // 1000):
        ids, first = sample_pieces(block, np.arange(k * 1000, k * 1000 + 1000).astype(np.uint64) * np.uint64(977), pieces)
        drawn.update(tuple(ids[a:b].tolist()) for a, b in zip(first, first[1:]))
    assert set(drawn) <= set(want) and len(drawn) > 3
    for way, weight in want.items():
        chance = weight / sum(want.values())
        assert abs(drawn[way] / n - chance) < 5 * math.sqrt(chance / n) + 1e-3


def test_pieces_reach_over_any_place_of_a_long_run(model_file):
    with open(model_file, "rb") as file:
        pieces = load_pieces(file.read())
    texts = ["information" * 40, "short words, then " + "中文没有空格" * 50, "é\n" * 300, "", "\x01" * 900]
    block = next(blocks([pa.record_batch({"text": texts})]))
    crossed = np.zeros(440)
    for k in range(60):
        seeds = np.arange(len(texts)).astype(np.uint64) + np.uint64(1000 * k)
        ids, first = sample_pieces(block, seeds, pieces)
        ends = np.cumsum(pieces.sizes[ids[: first[1]]]) - 1  # less the blank before the text
        assert ends[-1] == 440
        whole = np.ones(440, bool)
        whole[ends[:-1]] = False
        crossed += whole
        if k < 3:  # windows change nothing
            for window in (1, 100):
                again = sample_pieces(block, seeds, pieces, window)
                assert np.array_equal(ids, again[0]) and np.array_equal(first, again[1])
    # What is often one piece in a word's other copies is so in each copy.
    copies = crossed.reshape(40, 11)
    often = copies.mean(axis=0) > 15
    assert often.sum() > 5 and (copies[1:-1, often] > 0).all()
