import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm.repeated_passages import bundle_widths, document_repeats, first_bundles, remove_repeats
from tidemark.llm.text import Block

SCHEMA = "doc_id long, text string, id int, bundles string"


def plain_repeats(texts, length):
    """The bytes left of each text, and the removed runs, by counting all windows."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(x[p : p + length] for x in raw for p in range(len(x) - length + 1))
    result = []
    for x in raw:
        gone = np.zeros(len(x) + 2, bool)
        for p in range(len(x) - length + 1):
            gone[p + 1 : p + 1 + length] |= seen[x[p : p + length]] > 1
        edges = np.flatnonzero(np.diff(gone)).tolist()
        kept = bytes(b for b, g in zip(x, gone[1:-1]) if not g)
        result.append((len(x), kept, list(zip(edges[::2], edges[1::2]))))
    return result


def sample_texts(length):
    """Made-up texts of random letters with shared passages, changed copies and repeated patterns."""
    draw = random.Random(length)
    fresh = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    shared = [fresh(draw.randint(length // 2, 3 * length)) for _ in range(4)]
    texts = [None, "", "x", "a" * (length - 1), "a" * length, "b" * (3 * length), "ab" * length, shared[0], shared[0]]
    for _ in range(40):
        parts = [draw.choice([fresh(draw.randint(0, length)), draw.choice(shared)]) for _ in range(draw.randint(1, 5))]
        text = "".join(parts)
        if draw.random() < 0.5:
            at = draw.randrange(len(text) + 1)
            text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    return texts


@pytest.mark.parametrize("length", [1, 5, 12, 40, 400])
def test_removed_bytes_match_a_count_of_all_windows(spark, length):
    texts = sample_texts(length)
    rows = [(i, t, 1, "taken") for i, t in enumerate(texts)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), length).collect()
    want = [(i, *x) for i, x in enumerate(plain_repeats(texts, length))]
    assert sorted((r["doc_id"], r["n_bytes"], bytes(r["kept"]), [tuple(x) for x in r["removed"]]) for r in found) == want


def test_repeated_rows_shared_ids_and_empty_tables(spark):
    text = "made up for this test " * 3
    rows = [(None, text, 1, ""), (None, text, 1, ""), (7, "short", 1, ""), (7, "other", 1, "")]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), 20).collect()
    assert sorted((str(r["doc_id"]), bytes(r["kept"])) for r in found) == [("7", b"other"), ("7", b"short"), ("None", b""), ("None", b"")]
    assert remove_repeats(spark.createDataFrame([], SCHEMA), 20).count() == 0


def test_bundles_hold_every_window_once():
    data = np.frombuffer(random.Random(2).randbytes(3000), np.uint8) % 3
    offsets = np.array([0, 0, 700, 750, 750, 3000])
    block = Block(pa.RecordBatch.from_arrays([pa.array(range(5))], ["id"]), data, offsets)
    length = 60
    _, first, last = first_bundles(block, length, bundle_widths(length)[0]).T
    windows = [p for a, b in zip(first, last) for p in range(a, b + 1)]
    assert windows == [*range(700 - length + 1), *range(750, 3000 - length + 1)]


def plain_shared(texts, size):
    """The runs of words of each text in windows that another text has too, by comparing all windows."""
    words = [(t or "").split() for t in texts]
    holders = defaultdict(set)
    for i, x in enumerate(words):
        for p in range(len(x) - size + 1):
            holders[tuple(x[p : p + size])].add(i)
    result = []
    for x in words:
        held = np.zeros(len(x) + 2, bool)
        for p in range(len(x) - size + 1):
            held[p + 1 : p + 1 + size] |= len(holders[tuple(x[p : p + size])]) > 1
        edges = np.flatnonzero(np.diff(held)).tolist()
        result.append(list(zip(edges[::2], edges[1::2])))
    return result


@pytest.mark.parametrize("size", [1, 2, 7, 50])
def test_shared_words_match_a_comparison_of_all_windows(spark, size):
    draw = random.Random(size)  # made-up texts with shared passages, changed copies and repeated words
    fresh = lambda n: [draw.choice("abcdefghij") + draw.choice("klmnopqrst") * draw.randint(0, 3) for _ in range(n)]
    passages = [fresh(draw.randint(size, 3 * size)) for _ in range(4)]
    texts = [None, "", " ", "own", "yes " * (4 * size), "yes " * (2 * size), " ".join(passages[0]), "\n".join(passages[0]), " ".join(2 * fresh(2 * size))]
    for _ in range(40):
        parts = [draw.choice([fresh(draw.randint(0, size)), draw.choice(passages)]) for _ in range(draw.randint(1, 5))]
        words = [w for part in parts for w in part]
        if words and draw.random() < 0.5:
            words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = [(i, t, 1, "taken") for i, t in enumerate(texts)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), shared_words=size).collect()
    assert [[tuple(x) for x in r["shared"]] for r in sorted(found)] == plain_shared(texts, size)


def test_stored_documents_report_shared_passages_of_few_bytes(spark, tmp_path):
    draw = random.Random(3)  # made-up words of three letters
    fresh = lambda n: " ".join("".join(draw.choices("abcdefghijklmnop", k=3)) for _ in range(n))
    passage = fresh(60)
    rows = [(1, f"{fresh(30)} {passage} {fresh(20)}"), (2, f"{passage}\n{fresh(70)}"), (3, fresh(200))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_repeats(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["n_removed"], r["n_shared_words"]) for r in found) == [(1, 0, 60), (2, 0, 60), (3, 0, 0)]
