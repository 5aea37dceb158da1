import random

from tidemark.operators.scan import Agg, number_rows, running


def _brute(rows, part_idx, order_idx, val_idx):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[part_idx] if part_idx is not None else None, []).append(r)
    for key, grp in groups.items():
        grp.sort(key=lambda r: tuple(r[i] for i in order_idx))
        cnt, total, best = 0, 0, None
        for r in grp:
            prev_best = best
            cnt += 1
            total += r[val_idx] or 0
            if r[val_idx] is not None:
                best = r[val_idx] if best is None else max(best, r[val_idx])
            out[r[0]] = (cnt, total, best, prev_best)
    return out


def test_running_matches_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # one key holds about a third of the rows, some keys and values are null
        key = "hot" if rng.random() < 0.35 else (None if rng.random() < 0.05 else f"k{rng.randint(0, 40)}")
        val = None if rng.random() < 0.1 else rng.randint(-50, 500)
        rows.append((i, key, rng.randint(0, 200), val))
    df = spark.createDataFrame(rows, "id long, key string, t long, v long")
    got = running(
        df,
        ["t", "id"],
        {
            "n": Agg("count"),
            "s": Agg("sum", "v"),
            "m": Agg("max", "v"),
            "mx": Agg("max", "v", inclusive=False),
        },
        partition_by=["key"],
        num_ranges=7,
    ).collect()
    want = _brute(rows, 1, (2, 0), 3)
    assert len(got) == len(rows)
    for r in got:
        assert (r["n"], r["s"], r["m"], r["mx"]) == want[r["id"]], r


def test_global_numbering_is_gap_free(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, t long")
    got = number_rows(df, ["t", "id"], num_ranges=5).collect()
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    want = {r[0]: i + 1 for i, r in enumerate(order)}
    assert {r["id"]: r["row_no"] for r in got} == want


def test_global_numbering_with_text_and_time_keys(spark):
    import datetime as dt

    rng = random.Random(9)
    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [(i, f"p{rng.randint(0, 30):03d}", base + dt.timedelta(seconds=rng.randint(0, 99))) for i in range(700)]
    df = spark.createDataFrame(rows, "id long, path string, t timestamp")
    for order in (["path", "id"], ["t", "id"]):
        got = {r["id"]: r["row_no"] for r in number_rows(df, order, num_ranges=6).collect()}
        key = (lambda r: (r[1], r[0])) if order[0] == "path" else (lambda r: (r[2], r[0]))
        want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
        assert got == want


def test_running_sum_property(spark):
    from hypothesis import given, settings, strategies as st

    @settings(max_examples=6, deadline=None)
    @given(
        st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 20), st.integers(-5, 5)), min_size=1, max_size=60),
        st.integers(1, 9),
    )
    def check(rows, ranges):
        data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
        df = spark.createDataFrame(data, "id long, key string, t long, v long")
        got = {r["id"]: r["s"] for r in running(df, ["t", "id"], {"s": Agg("sum", "v")}, ["key"], ranges).collect()}
        want = {}
        for key in {r[1] for r in data}:
            total = 0
            for r in sorted((r for r in data if r[1] == key), key=lambda r: (r[2], r[0])):
                total += r[3]
                want[r[0]] = total
        assert got == want

    check()


def test_running_on_empty_and_constant_inputs(spark):
    empty = spark.createDataFrame([], "id long, k string, t long")
    assert running(empty, ["t", "id"], {"n": Agg("count")}, ["k"], 4).count() == 0
    same = spark.createDataFrame([(i, "a", 7) for i in range(20)], "id long, k string, t long")
    got = sorted(r["n"] for r in running(same, ["t", "id"], {"n": Agg("count")}, ["k"], 4).collect())
    assert got == list(range(1, 21))
