import random
import re
from collections import Counter

import pytest

from tidemark.llm.spelling import count_words, usual_spellings


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_spellings(counts, least, ratio):
    """The same by comparing all pairs of words."""
    words = {w: n for w, n in counts.items() if n >= least}
    others = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(found, key=lambda v: (-words[v], v)) for w, found in others.items() if found}
    forms = {w: v for w, v in best.items() if words[v] >= ratio * words[w]}
    result = []
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        result.append((word, form, root, n, len(others[word]), words.get(form)))
    return sorted(result, key=str)


def sample_counts():
    """Made-up words, many of them close to each other, with ties and chains of forms."""
    draw = random.Random(9)
    counts = {"aaa": 5, "aa": 25, "a": 125, "b": 125, "": 9, "zz一": 30, "zz\U0001f600": 6, "y" * 70: 7, "y" * 71: 70, "y" * 69 + "z": 70}
    for _ in range(500):
        counts["".join(draw.choice("abcé") for _ in range(draw.randint(2, 6)))] = int(5 ** draw.uniform(0, 6))
    return counts


@pytest.mark.parametrize("slice_bytes", [64 << 20, 100])
def test_spellings_match_a_comparison_of_all_pairs(spark, slice_bytes):
    counts = sample_counts()
    rows = [(w, n, "taken") for w, n in counts.items()] + [(None, 50, "taken")]
    words = spark.createDataFrame(rows, "word string, n long, form string").repartition(3)
    found = usual_spellings(words, 5, 5, slice_bytes).collect()
    assert sorted(map(tuple, found), key=str) == plain_spellings(counts, 5, 5)


def test_words_are_runs_of_letters_in_lower_case(spark):
    texts = [None, "", "Strand strand-STRAND2strand strandé ÉTÉété ab", "éa\nstrand", "word " * 3000]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    found = count_words(spark.createDataFrame(rows, "doc_id long, text string, n int"), least_letters=4).collect()
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)) if len(w) >= 4)
    assert dict(map(tuple, found)) == want


def test_no_words(spark):
    assert usual_spellings(count_words(spark.createDataFrame([], "text string"))).count() == 0
    assert usual_spellings(spark.createDataFrame([("single", 9)], "word string, n long")).collect()[0]["root"] == "single"
