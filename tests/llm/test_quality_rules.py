import random
import re

from tidemark.llm.quality_rules import judge, measures

SPACE = "\x20\x09-\x0D"


def plain(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACE}]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def sample_texts():
    draw = random.Random(2)
    texts = [None, "", " \n\t", "😀 é\x0bx y\r\nz", "same line\nsame line\nsame line \n\n\n", "a b c d e f g h " * 2, "x " * 9, "w " * 7]
    for _ in range(60):
        words = [draw.choice("abcd#é") for _ in range(draw.randint(1, 70))]
        cut = draw.randrange(len(words))
        texts.append(draw.choice([" ", "\n", "  "]).join(words + words[cut : cut + 12]))
    return texts + ["passage of eight or nine words in row " * 400]


def test_measures_match_a_plain_count(spark):
    texts = sample_texts()
    rows = [(i, t, 5, "x") for i, t in enumerate(texts)]
    found = {r["doc_id"]: tuple(r)[1:6] for r in measures(spark.createDataFrame(rows, "doc_id long, text string, n_words int, buckets string")).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_odd_wording_is_rejected_and_prose_is_kept(spark):
    draw = random.Random(4)
    prose = lambda: " ".join(draw.choice(["the", "of", "and", "sea", "wind", f"w{draw.randrange(500)}"]) for _ in range(80))
    rows = [(i, prose()) for i in range(90)] + [(i, re.sub(r"(\w+)", r"\1&&&", prose()).upper()) for i in range(90, 100)]
    rows += [(100, "too short"), (101, prose()[:60] * 20), (102, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in (*range(0, 60), 3, 999)], "doc_id long")
    kept = {r["doc_id"] for r in judge(documents, trusted).where("kept").collect()}
    assert kept == set(range(90))
    assert judge(documents, trusted.limit(0)).where("kept").count() == 100  # only the plain rules
    assert judge(documents.limit(0), trusted).count() == 0
