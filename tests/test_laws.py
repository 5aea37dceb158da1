"""Brute-force and invariance checks for jobs whose logic is order dependent."""

import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidemark.operators.joins import band_join
from tidemark.operators.scan import Agg, running
from tidemark.operators.sessions import sessionize
from tidemark.operators.changelog import fold_changelog
from tidemark.plans import access, shop, twin
from tidemark.sources.tables import load


def simulate_right_join_changelog(rows):
    """Event-by-event model of the right-join changelog (independent of the Spark plan)."""
    rows = sorted(rows, key=lambda r: (r["ingest_time"], r["row_id"]))
    a_seen, b_seen, padded = defaultdict(list), defaultdict(list), set()
    out = []

    def pair(a, b):
        return (a["row_id"], a["order_no"], a["product"], a["amount"], b["row_id"], b["order_no"], b["product"], b["amount"])

    def pad(b):
        return (None, None, None, None, b["row_id"], b["order_no"], b["product"], b["amount"])

    for r in rows:
        k = r["order_no"]
        if r["stream"] == "B":
            if k is not None and a_seen[k]:
                out += [(True, pair(a, r)) for a in a_seen[k]]
            else:
                out.append((True, pad(r)))
                padded.add(r["row_id"])
            if k is not None:
                b_seen[k].append(r)
        elif k is not None:
            retract = [(False, pad(b)) for b in b_seen[k] if b["row_id"] in padded]
            for b in b_seen[k]:
                padded.discard(b["row_id"])
            out += retract + [(True, pair(r, b)) for b in b_seen[k]]
            a_seen[k].append(r)
    return [(i + 1, add, *payload) for i, (add, payload) in enumerate(out)]


def test_outer_changelog_matches_event_model(spark, data_root):
    for tables in ("sf0.01", "odd"):
        base = os.path.join(data_root, tables)
        rows = [r.asDict() for r in load(spark, base, "twin_order").collect()]
        want = simulate_right_join_changelog(rows)
        got = [tuple(r) for r in twin.twin_order_outer_changelog(spark, base).collect()]
        assert sorted(got, key=lambda r: r[0]) == want


def test_folded_changelogs_equal_their_tables(spark, sf_small):
    folded = fold_changelog(twin.twin_order_outer_changelog(spark, sf_small), twin.PAYLOAD)
    right = twin.twin_order_right_join(spark, sf_small)
    assert Counter(map(tuple, folded.collect())) == Counter(map(tuple, right.collect()))
    counts = shop.customer_order_count_changelog(spark, sf_small)
    assert counts.where(~F.col("is_add")).count() > 0
    net = fold_changelog(counts, ["c_id", "o_count"])
    assert Counter(map(tuple, net.collect())) == Counter(
        map(tuple, shop.customer_order_counts(spark, sf_small).select("c_id", "o_count").collect())
    )


def test_running_does_not_depend_on_range_count(spark, sf_small):
    pa = load(spark, sf_small, "page_access").select("access_id", "access_time", "ingest_time", "region")
    results = []
    for n in (1, 3, 16):
        out = running(
            pa, ["ingest_time", "access_id"],
            {"n": Agg("count"), "m": Agg("max", "access_time", inclusive=False)},
            partition_by=["region"], num_ranges=n,
        )
        results.append(Counter(map(tuple, out.select("region", "n", "m").collect())))
    assert results[0] == results[1] == results[2]


def test_sessions_merge_across_small_chunks(spark):
    rng = random.Random(11)
    rows = [(f"u{rng.randint(0, 5)}", rng.randint(0, 400_000), f"/p{rng.randint(0, 9)}") for _ in range(600)]
    df = spark.createDataFrame(rows, "user string, t long, page string")
    gap = 7_000
    got = sessionize(df, "user", "t", gap, chunk_ms=5_000, distinct_of="page").collect()
    want = []
    by_user = defaultdict(list)
    for u, t, p in rows:
        by_user[u].append((t, p))
    for u, evs in by_user.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > gap:
                want.append((u, cur[0][0], cur[-1][0] + gap, len(cur), len({p for _, p in cur})))
                cur = [e]
            else:
                cur.append(e)
        want.append((u, cur[0][0], cur[-1][0] + gap, len(cur), len({p for _, p in cur})))
    got_t = sorted((r.user, int(r.session_start.timestamp() * 1000), int(r.session_end.timestamp() * 1000),
                    r.views, r.distinct) for r in got)
    assert got_t == sorted(want)


def test_band_join_bucket_width_and_widening(spark):
    rng = random.Random(5)
    left = spark.createDataFrame(
        [(rng.choice(["hot", "k1", None]), i, rng.randint(0, 50_000)) for i in range(400)], "key string, lid long, lt long"
    )
    right = spark.createDataFrame(
        [(rng.choice(["hot", "k2", "k1"]), i, rng.randint(0, 50_000)) for i in range(400)], "key string, rid long, rt long"
    )
    narrow = {(r.lid, r.rid) for r in band_join(left, right, "key", "lt", "rt", -3000, 3000).collect()}
    wide_buckets = {(r.lid, r.rid) for r in band_join(left, right, "key", "lt", "rt", -3000, 3000, 20_000).collect()}
    wider = {(r.lid, r.rid) for r in band_join(left, right, "key", "lt", "rt", -4000, 4000).collect()}
    lrows, rrows = left.collect(), right.collect()
    brute = {(a.lid, b.rid) for a in lrows for b in rrows
             if a.key is not None and a.key == b.key and b.rt - 3000 <= a.lt <= b.rt + 3000}
    assert narrow == brute == wide_buckets
    assert narrow <= wider


def test_approximate_visitors_within_tolerance(spark, sf_small):
    exact = {(r.region, r.win_start): r.uv for r in access.unique_visitors_per_region(spark, sf_small).collect()}
    approx = access.approx_unique_visitors(spark, sf_small).collect()
    assert len(approx) == len(exact)
    for r in approx:
        uv = exact[(r.region, r.win_start)]
        assert abs(r.uv_approx - uv) <= (1 if uv <= 10 else 0.15 * uv)


def test_left_join_changelog_folds_to_left_join(spark, data_root):
    from tidemark.plans import trade

    for tables in ("sf0.01", "odd"):
        base = os.path.join(data_root, tables)
        orders, pays = load(spark, base, "trade_order"), load(spark, base, "payment")
        log = trade.left_join_changelog(orders, pays)
        assert log.where(~F.col("is_add")).count() > 0
        seqs = [r.seq for r in log.select("seq").collect()]
        assert sorted(seqs) == list(range(1, len(seqs) + 1))
        folded = Counter(map(tuple, fold_changelog(log, trade.PAIR_COLUMNS).collect()))
        assert folded == Counter(map(tuple, trade.order_payment_left_join(spark, base).collect()))


def test_batched_window_function_equals_per_group_path(spark, data_root):
    from tidemark.operators.custom import apply_per_window
    from tidemark.plans import keyed

    # The per-group path calls pandas once per group, so compare on the smallest tables.
    tiny = os.path.join(data_root, "sf0.001")
    fast = keyed.per_window_custom_function(spark, tiny)
    slow = apply_per_window(
        keyed.window_groups(spark, tiny), ["source", "key"], "t", 10_000, keyed.summarize_groups,
        keyed.GROUP_SUMMARY_SCHEMA,
    )
    got = Counter(map(tuple, fast.collect()))
    assert got == Counter(map(tuple, slow.collect()))
    assert {r[0] for r in got} == {"keyed_event", "click_lines"}


def test_cell_centres_map_back_to_their_cells(spark, sf_small):
    from tidemark.functions.geo import GeoGrid
    from tidemark.plans import taxi

    grid = GeoGrid()
    centres = taxi.cell_centers(spark, sf_small)
    back = centres.select("cell", grid.cell_id(F.col("center_lon"), F.col("center_lat")).alias("again"))
    assert back.where(F.col("cell") != F.col("again")).count() == 0
    edge = spark.createDataFrame([(-73.7, 40.5), (-74.05, 41.0)], "lon double, lat double")
    ids = [r.c for r in edge.select(grid.cell_id(F.col("lon"), F.col("lat")).alias("c")).collect()]
    cells = spark.createDataFrame([(i,) for i in ids], "cell int")
    again = cells.select(grid.cell_id(grid.center_lon(F.col("cell")), grid.center_lat(F.col("cell"))).alias("a"))
    assert [r.a for r in again.collect()] == ids


def test_salted_window_self_join_gives_the_same_pairs(spark):
    from tidemark.operators.joins import window_self_join

    rng = random.Random(2)
    # One behaviour and window holds most rows, as a hot group would.
    rows = [(i, rng.choice([1000, 1000, 1000, 7000]), rng.choice(["hot", "hot", "cold"])) for i in range(120)]
    df = spark.createDataFrame(rows, "offset long, ts long, behavior string")
    plain = window_self_join(df, ["behavior"], "ts", 5_000, ["offset", "ts", "behavior"])
    salted = window_self_join(df, ["behavior"], "ts", 5_000, ["offset", "ts", "behavior"], salt=4, salt_by="offset")
    got = Counter(map(tuple, salted.collect()))
    assert got == Counter(map(tuple, plain.collect()))
    groups = Counter((ts - ts % 5000, b) for _, ts, b in rows)
    assert sum(got.values()) == sum(n * n for n in groups.values())


def test_batched_groups_stay_whole_across_small_arrow_batches(spark):
    import pandas as pd

    from tidemark.operators.custom import apply_per_window_batches

    rng = random.Random(4)
    rows = [("hot", 1_000 + i, i) for i in range(50)]  # one group of 50 rows
    rows += [(rng.choice(["a", "b", None]), rng.randint(0, 60_000), 100 + i) for i in range(80)]
    df = spark.createDataFrame(rows, "k string, t long, id long")

    def summarize(frame: pd.DataFrame) -> pd.DataFrame:
        g = frame.groupby(["k", "win_start_ms"], dropna=False)
        out = g.agg(n=("id", "size"), ids=("id", "sum")).reset_index()[["k", "win_start_ms", "n", "ids"]]
        # pandas labels the null-key group NaN; a string column needs None.
        out["k"] = out["k"].astype(object).where(out["k"].notna(), None)
        return out

    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = apply_per_window_batches(
            df, ["k"], "t", 10_000, summarize, "k string, win_start_ms long, n long, ids long", order_by=["t", "id"]
        ).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    want = Counter()
    for k, t, i in rows:
        want[(k, t - t % 10_000)] += 1
    assert Counter({(r.k, r.win_start_ms): r.n for r in got}) == want
    assert len(got) == len(want)
