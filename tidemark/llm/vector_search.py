"""Exact search for the vectors with the highest inner products, on a bit-sliced index.

Vector components are rounded to whole numbers.  The index holds rows in blocks; in a
block, each bit of each component is a bitmap over the rows.  A query's scores for all
rows of a block are then sums of such bitmaps, each at the weight of its bits, and come
out as bitmaps themselves: one for each bit of the score.  Read from the highest bit
down, these split the rows into some that surely belong to the best k and some that may
still tie, until only rows of one score are left at the boundary; the smallest ids among
them fill up the k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import load

SCALE = 64
BLOCK_ROWS = 32_768
QUERY_ROWS = 512

FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


class SlicedBlock:
    """A bit-sliced index over the rows of ``values``, in the order of their ids."""

    def __init__(self, values: np.ndarray):
        self.values = values
        rows, width = values.shape
        shifted = (values - values.min(axis=0, initial=0)).astype(np.uint64)
        self.bits = max(1, int(shifted.max(initial=0)).bit_length())
        self.words = -(-rows // 64)
        self.rows = np.zeros(self.words * 64, np.uint8)
        self.rows[:rows] = 1
        slices = np.zeros((2, width, self.bits, self.words), np.uint64)
        for b in range(self.bits):
            ones = np.zeros((width, self.words * 64), np.uint8)
            ones[:, :rows] = ((shifted >> np.uint64(b)) & np.uint64(1)).T
            slices[0, :, b] = np.packbits(ones, axis=1, bitorder="little").view(np.uint64)
        slices[1] = slices[0] ^ FULL  # for negative weights: the largest number less the component
        self.slices = slices.reshape(-1, self.words)

    def score_bits(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the rows' scores from the lowest bit up, but for a constant that all rows share."""
        size = np.abs(query)
        at = np.arange(len(query)) + np.where(query < 0, len(query), 0)
        waiting: list[list[np.ndarray]] = [[] for _ in range(int(size.max(initial=0)).bit_length() + self.bits)]
        for a in range(int(size.max(initial=0)).bit_length()):
            own = at[(size >> a) & 1 == 1] * self.bits
            for b in range(self.bits):
                if len(own):
                    waiting[a + b].append(self.slices[own + b])
        sums, p = [], 0
        while p < len(waiting):
            rest = np.concatenate(waiting[p]) if waiting[p] else np.zeros((1, self.words), np.uint64)
            carry = []
            while len(rest) > 1:
                third = len(rest) // 3
                if third:  # three bitmaps of one weight make one of this weight and one of the next
                    x, y, z = rest[:third], rest[third : 2 * third], rest[2 * third : 3 * third]
                    either = x ^ y
                    carry.append((x & y) | (either & z))
                    rest = np.concatenate([either ^ z, rest[3 * third :]])
                else:
                    carry.append(rest[:1] & rest[1:])
                    rest = rest[:1] ^ rest[1:]
            if carry:
                if p + 1 == len(waiting):
                    waiting.append([])
                waiting[p + 1] += carry
            sums.append(rest[0])
            p += 1
        return sums

    def best(self, query: np.ndarray, k: int, own: int | None) -> np.ndarray:
        """Rows of the ``k`` highest scores, ties by row; ``own`` is the query's own row, left out."""
        allowed = self.rows
        if own is not None:
            allowed = allowed.copy()
            allowed[own] = 0
        maybe = np.packbits(allowed, bitorder="little").view(np.uint64)
        sure = np.zeros_like(maybe)
        missing = k
        for bits in reversed(self.score_bits(query)):
            high = maybe & bits
            n = int(np.bitwise_count(high).sum())
            if n > missing:
                maybe = high
            else:
                sure |= high
                missing -= n
                maybe = maybe & ~bits
                if not missing:
                    break
        places = lambda x: np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little"))
        return np.concatenate([places(sure), places(maybe)[:missing]])


def top_products(vectors: DataFrame, is_query: str, k: int = 20, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` best other rows for each row that satisfies the SQL condition ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``: the inner product of the components times 64, rounded down.
    Ties go to the smaller ``vec_id``.  Vectors that are null or hold a null, an infinity or
    NaN take no part; shorter vectors count as filled up with zeros.
    """
    component = lambda x: x.cast("double")
    fits = lambda x: x.isNotNull() & ~F.isnan(component(x)) & (F.abs(component(x)) < float("inf"))
    rows = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", fits)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(component(x) * SCALE).cast("long")).alias("v"),
        F.expr(is_query).alias("asks"),
    )
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = (max(1, -(-n // most)) for n, most in zip(counts, (block_rows, query_rows)))
    place = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Every block of the index meets every part of the queries in one task.
    index = rows.select("vec_id", "v", place(blocks, 1).alias("block"), every(parts).alias("part"))
    queries = rows.where("asks").select("vec_id", "v", place(parts, 2).alias("part"), every(blocks).alias("block"))

    def matrix(table: pa.Table, width: int) -> np.ndarray:
        column = table.column("v").combine_chunks()
        lengths = np.diff(np.asarray(column.offsets))
        out = np.zeros((len(column), width), np.int64)
        out[np.repeat(np.arange(len(column)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.asarray(column.flatten())
        return out

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(index) and len(queries):
            index = index.sort_by("vec_id")
            width = max(len(x) for t in (index, queries) for x in t.column("v"))
            block, asked = SlicedBlock(matrix(index, width)), matrix(queries, width)
            ids = np.asarray(index.column("vec_id"))
            for query_id, query in zip(np.asarray(queries.column("vec_id")).tolist(), asked):
                own = int(np.searchsorted(ids, query_id))
                rows = block.best(query, k, own if own < len(ids) and ids[own] == query_id else None)
                found.append((np.full(len(rows), query_id), ids[rows], block.values[rows] @ query))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    near = (
        index.groupBy("block", "part")
        .cogroup(queries.groupBy("block", "part"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best partners of every twentieth stored embedding."""
    return top_products(load(spark, tables, "embeddings"), "vec_id % 20 = 0")
