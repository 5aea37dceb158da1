import math
import random

import pytest

from tidemark.llm.vector_search import top_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(rows, k):
    usable = {i: [math.floor(64 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in usable if i % 4 == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows, query_rows", [(10_000, 512), (40, 7)])
def test_finds_what_a_full_comparison_finds(spark, block_rows, query_rows):
    draw = random.Random(8)
    rows = [(i, [round(draw.uniform(-1, 1), 1) / 2 for _ in range(6)], "") for i in range(-3, 200)]
    rows += [(300 + i, [0.5] * 6, "") for i in range(70)] + [(400, None, ""), (404, [0.1, None], ""), (408, [math.nan], ""), (412, [math.inf, 1.0], "")]
    rows += [(416, [], ""), (420, [3.0, -2.0], ""), (424, [0.0] * 6, "")]
    found = top_products(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 4 = 0", 5, block_rows, query_rows)
    assert sorted(map(tuple, found.collect())) == plain(rows, 5)


def test_few_rows(spark):
    rows = [(0, [1.0], ""), (1, [-1.0], "")]
    assert [tuple(r) for r in top_products(spark.createDataFrame(rows, SCHEMA), "vec_id % 4 = 0").collect()] == [(0, 1, 1, -4096)]
    assert top_products(spark.createDataFrame([], SCHEMA), "vec_id % 4 = 0").count() == 0
