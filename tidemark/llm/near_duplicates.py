"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit for each of the 64 bits that more than half of a text's
shingle hashes have set.  Texts whose fingerprints differ in few bits are linked,
and linked texts form groups.

Finding the links:

* Each distinct fingerprint is searched for once, however many copies a text has.
* Fingerprints within ``max_bits`` of each other agree on at least two of
  ``max_bits + 2`` slices of their bits.  So only fingerprints that share two
  slices can be partners, and every pair of slices deals them into shards.
* A shard is held as BK-trees: a node's children are keyed by their Hamming
  distance to it, and a search follows only edges within the radius around its own
  distance.  A shard of more than ``tree_size`` fingerprints has several trees, and
  each of its trees is sent to each block of its fingerprints.  So a task never holds
  more than one tree and one block, and no link is lost.
* Tasks return one edge per linked fingerprint, not all pairs; connected groups are
  then found by alternating star contractions, in a logarithmic number of joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import LOWER, NOT_SPACE, Block, blocks, stored
from tidemark.sources.tables import load

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def text_fingerprints(block: Block, size: int) -> np.ndarray:
    """64-bit fingerprints of the texts of a block, as unsigned numbers."""
    inside = NOT_SPACE[block.data]
    behind_word = np.zeros(len(inside) + 1, bool)
    behind_word[1:] = inside
    behind_word[block.offsets] = False
    # Keep each word and one separator behind it, so that words stand a single blank apart.
    keep = inside | behind_word[:-1]
    folded = np.where(inside, LOWER[block.data], np.uint8(32))[keep]
    words = Block(block.rows, folded, np.concatenate([[0], np.cumsum(keep)])[block.offsets]).words()
    starts, ends, first, counts = words.starts, words.ends, words.first, words.counts

    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(shingles)])
    place = np.arange(begin[-1]) - np.repeat(begin[:-1], shingles) + np.repeat(first[:-1], shingles)
    last = np.minimum(place + size, np.repeat(first[1:], shingles)) - 1
    raw, digest = folded.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(raw[a:b], HASH_SEED) for a, b in zip(starts[place].tolist(), ends[last].tolist())),
        np.uint64,
        len(place),
    )

    result = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(shingles)
    votes = np.zeros((len(full), 64), np.int64)
    step = 1 << 16  # hashes are unpacked in parts, so a very long text needs no more memory
    owner = np.repeat(np.arange(len(full)), shingles[full])
    for at in range(0, len(hashes), step):
        part = np.unpackbits(hashes[at : at + step].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = owner[at : at + step]
        heads = np.flatnonzero(np.diff(own, prepend=-1))
        votes[own[heads]] += np.add.reduceat(part, heads, axis=0, dtype=np.int64)
    bits = 2 * votes > shingles[full][:, None]
    result[full] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return result


def fingerprints(documents: DataFrame, size: int = SHINGLE_WORDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the fingerprint (as a signed number) of every document.

    A text of fewer than ``size`` words counts as a single shingle; one without words,
    or a null text, has fingerprint 0.  Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = text_fingerprints(block, size).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    own = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return own.mapInArrow(run, "doc_id long, fingerprint long")


class Forest:
    """BK-trees over numbers, one tree for each group; searched for many numbers at once."""

    def __init__(self, group: np.ndarray, values: np.ndarray, groups: int):
        """``values`` are distinct within their group; ``group`` numbers begin at 0."""
        self.values = values
        self.root = np.full(groups, -1, np.int64)
        self.root[group[::-1]] = np.arange(len(group))[::-1]
        self.child = np.full(len(values) * 65, -1, np.int32)  # by node and distance
        waiting = np.flatnonzero(self.root[group] != np.arange(len(group)))
        at = self.root[group[waiting]]
        while len(waiting):
            edge = at * 65 + np.bitwise_count(values[waiting] ^ values[at])
            # The first to take an edge becomes the child there; the others go on below it.
            self.child[edge[::-1]] = waiting[::-1]
            at = self.child[edge].astype(np.int64)
            below = at != waiting
            waiting, at = waiting[below], at[below]

    def within(self, group: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (number of the query, node) that differ in at most ``radius`` bits."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for begin in range(0, len(values), 2048):
            query = np.arange(begin, min(begin + 2048, len(values)))
            at = self.root[group[query]]
            query, at = query[at >= 0], at[at >= 0]
            while len(query):
                distance = np.bitwise_count(values[query] ^ self.values[at]).astype(np.int64)
                near = distance <= radius
                found.append((query[near], at[near]))
                following = []
                for edge in range(-radius, radius + 1):
                    inside = (distance + edge >= 0) & (distance + edge <= 64)
                    below = self.child[at[inside] * 65 + distance[inside] + edge]
                    following.append((query[inside][below >= 0], below[below >= 0].astype(np.int64)))
                query, at = (np.concatenate(x) for x in zip(*following))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _lowest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The lowest number that each of 0..size-1 is linked to over the links a - b."""
    low = np.arange(size)
    while True:
        new = low.copy()
        np.minimum.at(new, low[a], low[b])
        np.minimum.at(new, low[b], low[a])
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = new[low]
        if np.array_equal(new, low):
            return low
        low = new


def linked(distinct: DataFrame, max_bits: int = MAX_BITS, tree_size: int = 50_000) -> DataFrame:
    """Edges (``a``, ``b``) that connect the distinct ``fingerprint`` values within ``max_bits`` of each other."""
    if not 0 <= max_bits <= 14:
        raise ValueError("max_bits must lie between 0 and 14")
    parts = max_bits + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    slices = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    masks = np.array([x | y for x, y in combinations(slices, 2)], np.uint64).view(np.int64)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(int(m))).alias("key")) for i, m in enumerate(masks)])
    )
    banded = distinct.select("fingerprint", pairs.alias("at")).select("fingerprint", "at.*")
    sizes = banded.groupBy("band", "key").count().where("count > 1")
    trees = F.ceil(F.col("count") / tree_size).cast("int")
    placed = (
        banded.join(sizes, ["band", "key"])
        .withColumn("trees", trees)
        .withColumn("home", F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        .select(
            "band", "key", F.least("home", "other").alias("tree"), F.greatest("home", "other").alias("block"), "home", "fingerprint"
        )
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([np.asarray(c) for c in batch.columns]).astype(np.int64))
            if sum(x.shape[1] for x in held) >= 4 * tree_size:
                rows = np.concatenate(held, axis=1)
                # Keep the last shard back: its other rows may be in the next batch.
                whole = int(np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(axis=0)).max(initial=-1)) + 1
                held = [rows[:, whole:]]
                yield from edges(rows[:, :whole])
        if held:
            yield from edges(np.concatenate(held, axis=1))

    def edges(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not rows.shape[1]:
            return
        group = np.concatenate([[0], np.cumsum((rows[:4, 1:] != rows[:4, :-1]).any(axis=0))])
        value, node, asks = rows[5].view(np.uint64), rows[4] == rows[2], rows[4] == rows[3]
        nodes, queries = np.flatnonzero(node), np.flatnonzero(asks)
        forest = Forest(group[nodes], value[nodes], int(group[-1]) + 1)
        query, hit = forest.within(group[queries], value[queries], max_bits)
        low = _lowest(queries[query], nodes[hit], rows.shape[1])
        other = np.flatnonzero(low != np.arange(len(low)))
        yield pa.RecordBatch.from_arrays([pa.array(rows[5][other]), pa.array(rows[5][low[other]])], ["a", "b"])

    keys = ["band", "key", "tree", "block"]
    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of an edge (``a``, ``b``): the smallest node it is connected to.

    Alternates two contractions until nothing changes: a node hands its larger neighbours
    to its smallest one, then its smaller neighbours.  Every round is stored in the shared
    checkpoint folder.
    """

    def lowest(both: DataFrame) -> DataFrame:
        return both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := digest(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        now = stored(small.where("a <> b").distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def group_documents(documents: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, tree_size: int = 50_000) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included.  Repeated rows stay repeated; an empty table gives an empty result.
    """
    marks = stored(fingerprints(documents, size), "fingerprints")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = components(linked(distinct.select("fingerprint"), max_bits, tree_size))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = rooted.join(named, "root").select("fingerprint", "component_id")
    return marks.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all stored documents: three-word shingles, at most two differing bits."""
    return group_documents(load(spark, tables, "documents"))
