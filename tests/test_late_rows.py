"""Jobs that store rows by time: rows in any order and any batches give the batch result."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.tables import ingest, ts_ms, write_tables
from tidemark.operators.joins import busy_join
from tidemark.plans import clicks, items, trade
from tidemark.sources.tables import TABLE_SCHEMAS
from tidemark.streaming import jobs, pairs
from tidemark.streaming.rolling import RollingMaxStream, neighbour_spans

SPAN = 1_000


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def in_batches(spark, job, name, rows, size):
    for i in range(0, len(rows), size):
        job.process(spark.createDataFrame(rows[i : i + size], TABLE_SCHEMAS[name]), i // size)


def test_pairs_within_the_bound_in_any_order(spark):
    draw = random.Random(5)
    # Made-up orders and payments around three days; some are exact copies, some lack a time or an order.
    orders = [(f"T{i % 9}", "kite", ts_ms(draw.randrange(3 * SPAN)), ingest(i)) for i in range(20)]
    pays = [(i, draw.choice(["T1", "T2", "T3", None]), "card", draw.choice([None, ts_ms(draw.randrange(6 * SPAN))]), ingest(i)) for i in range(40)]
    base = write_tables(spark, {"trade_order": orders + orders[:2], "payment": pays + pays[:5]})
    job = pairs.PaidOrderStream(spark, f"{base}/job", bound_ms=1_500, span_ms=SPAN)
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet").withColumn("_part", F.abs(F.hash("ingest_time")) % 3)
    both = [pairs.orders_with_payments(read("trade_order").where(F.col("_part") == i), read("payment").where(F.col("_part") == (i + 1) % 3)) for i in range(3)]
    for i, batch in enumerate([*both, both[2]]):
        job.process(batch, min(i, 2))  # the last batch runs twice, as after a failure
    want = rows_of(trade.paid_within(read("trade_order"), read("payment"), 1_500))
    assert want and rows_of(job.pairs()) == want


def test_click_pairs_of_busy_groups_across_restarts(spark, tmp_path):
    # Made-up lines: one busy window, others with few lines, and one invalid line.
    lines = [f"{1_000 if i % 3 else i * 700}\tweb\tu{i}\t{'BUY' if i % 5 else 'VIEW'}" for i in range(60)] + ["no click"]
    rows = [(i, x, ingest(i)) for i, x in enumerate(lines)]
    names = ["offset", "line", "ingest_time"]
    ordered = [tuple(dict(zip(names, r))[x] for x in TABLE_SCHEMAS["click_lines"].fieldNames()) for r in rows]
    job = pairs.ClickPairStream(spark, f"{tmp_path}/job", most=7)
    for part in (ordered[::2], ordered[1::2]):
        spark.createDataFrame(part, TABLE_SCHEMAS["click_lines"]).write.mode("append").parquet(f"{tmp_path}/lines")
        query = job.start(spark.readStream.schema(TABLE_SCHEMAS["click_lines"]).parquet(f"{tmp_path}/lines"), every="1 second")
        query.processAllAvailable()
        query.stop()
    want = rows_of(clicks.self_join_pairs(clicks.parse_lines(spark.createDataFrame(ordered, TABLE_SCHEMAS["click_lines"]))))
    assert rows_of(job.pairs()) == want
    assert [r.line for r in job.quarantined().collect()] == ["no click"]


def test_busy_groups_are_spread(spark):
    left = spark.range(100).select(F.when(F.col("id") < 90, 1).when(F.col("id") < 95, 2).alias("k"), F.col("id").alias("a"))
    right = spark.range(6).select((F.col("id") % 3).cast("int").alias("k"), F.col("id").alias("b"))
    assert rows_of(busy_join(left, right, ["k"], "a", 10)) == rows_of(left.join(right, "k"))


def test_rolling_maximum_reads_neighbours_only(spark, tmp_path):
    draw = random.Random(3)
    item = lambda i: (i, f"I{i}", draw.choice(["a", "a", "b", None]), draw.choice([None, draw.randrange(12 * SPAN)]), draw.choice([None, draw.randrange(99)]), None)
    fields = ["seq", "item_id", "item_type", "on_sell_time", "price", "watermark"]
    sales = [tuple(dict(zip(fields, item(i))).get(x) for x in TABLE_SCHEMAS["item_sale"].fieldNames()) for i in range(60)]
    sales = [tuple(ingest(i) if x == "ingest_time" else v for x, v in zip(TABLE_SCHEMAS["item_sale"].fieldNames(), r)) for i, r in enumerate(sales)]
    job = RollingMaxStream(spark, f"{tmp_path}/job", span_ms=SPAN)
    in_batches(spark, job, "item_sale", sales, 12)
    assert rows_of(job.current()) == rows_of(items.item_rolling_max_price(spark, write_tables(spark, {"item_sale": sales})))

    counts = [("a", day, n, day == 5) for day, n in enumerate([4, 4, 1, 0, 1, 3, 1, 5, 5])] + [("b", 5, 9, False)]
    near = neighbour_spans(spark.createDataFrame(counts, "item_type string, span long, n long, is_new boolean").where("n > 0"), 2)
    assert sorted(r.span for r in near.collect()) == [2, 4, 5, 6, 7]
