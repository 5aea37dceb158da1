import random
import re

import numpy as np
import xxhash

from tidemark.llm.near_duplicates import Forest, components, fingerprints, group_documents, linked

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, bits):
    """The smallest id reachable over links, by comparing all pairs."""
    low = {i: i for i, _ in marks}
    changed = True
    while changed:
        changed = False
        for a, x in marks:
            for b, y in marks:
                if (x ^ y).bit_count() <= bits and low[a] > low[b]:
                    low[a], changed = low[b], True
    return low


def sample_texts():
    draw = random.Random(5)
    words = ["tide", "Mark", "élan", "río", "a", "of", "sand bar", "x" * 300, "7"]
    texts = [None, "", " \t\n", "one", "one two", "ONE\ttwo", "one two three", "\x0bone  two\r\nTHREE ", "one two three"]
    for _ in range(40):
        base = [draw.choice(words) for _ in range(draw.randint(1, 60))]
        texts.append(" ".join(base))
        base[draw.randrange(len(base))] = "changed"
        texts.append("  ".join(base))
    return texts


def test_fingerprints_and_groups_match_a_plain_comparison_of_all_pairs(spark):
    texts = sample_texts()
    rows = [(i * 7 + 3, t, "taken", 1) for i, t in enumerate(texts)]
    marks = [(i, plain_fingerprint(t)) for i, t, *_ in rows]
    for tree_size in (50_000, 3):
        for bits in (0, 2, 6):
            found = group_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), 3, bits, tree_size).collect()
            low = plain_groups(marks, bits)
            assert sorted(map(tuple, found)) == sorted((i, f"{x:016x}", low[i]) for i, x in marks)


def test_crowded_fingerprints_lose_no_link(spark):
    draw = np.random.default_rng(3)
    centre = int(draw.integers(0, 1 << 62))
    values = {centre ^ sum(1 << int(b) for b in draw.integers(0, 60, draw.integers(0, 7))) for _ in range(400)}
    marks = [(v, v) for v in sorted(values)]
    edges = linked(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2, 37)
    low = {r["node"]: r["root"] for r in components(edges).collect()}
    assert {v: low.get(v, v) for v in values} == plain_groups(marks, 2)


def test_tree_search_finds_what_a_full_comparison_finds():
    draw = np.random.default_rng(1)
    values = np.unique(draw.integers(0, 1 << 12, 900).astype(np.uint64))
    group = np.sort(draw.integers(0, 5, len(values)))
    query, node = Forest(group, values, 5).within(group, values, 2)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 2
    assert set(zip(query.tolist(), node.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near & (group[:, None] == group)))))


def test_long_chains_and_empty_tables(spark):
    chain = spark.range(300).selectExpr("id a", "id + 1 b")
    assert {r["root"] for r in components(chain).collect()} == {0}
    assert group_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
