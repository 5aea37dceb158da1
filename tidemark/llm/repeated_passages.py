"""Remove passages that occur more than once, found by a depth-limited radix sort of suffixes.

A passage counts as repeated if all of its ``length`` bytes also stand anywhere else.
Such a window is the beginning of a suffix, so suffixes are sorted by their first
``length`` bytes only, most significant digit first.  Each pass deals suffixes into
buckets by more of their bytes, and drops those that are alone in their bucket.  After
the last pass, the buckets of several suffixes are exactly the repeated windows.

Nearly all bytes of neighbouring suffixes are the same, so they are sorted in bundles:

* Every window has an anchor, the place in its first half or so where a hash of eight
  bytes is smallest.  Equal windows have it at the same distance.  A bundle holds the
  neighbouring windows with the same anchor.
* The digits of a bundle are the bytes that all windows at such distances have in common.
  If no other bundle has the same ones, none of its windows is repeated.
* If all bytes that any of these windows covers stand elsewhere too, all are repeated.
  One of such equal bundles stays in the sort, for others that share only some windows.
* Bundles for which neither holds are split, which adds bytes to their common part, down
  to single windows with all ``length`` bytes.

Buckets are told apart by hashes of 128 bits.  Counts are added up before they are
shuffled, so a passage found in very many texts is no burden on a single task.

Short words make passages of many words that have fewer bytes.  Those that several
documents share can be reported too, counted in words: neighbouring windows of words are
bundled by the smallest hash of a few words in them, and only bundles that differ between
documents are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.text import Block, Words, blocks, mix, span_hashes
from tidemark.session import discard_scratch, scratch_dir
from tidemark.sources.tables import load

LENGTH = 400
#: Words of the shortest passage that counts as shared between documents.
WORDS = 50
#: How many bundles one is split into.
SPLIT = 8
#: Places are packed beside hashes in 64 bits: 31 bits for a place in a block of texts.
PLACE = np.uint64((1 << 31) - 1)
STEP = 1 << 22


def bundle_widths(length: int) -> list[int]:
    """How many neighbouring windows the bundles of each pass hold."""
    width = 1
    while 2 * width <= min(2 * length // 3, length - 7):
        width *= 2
    widths = [width]
    while widths[-1] > 1:
        widths.append(max(widths[-1] // SPLIT, 1))
    return widths


def first_bundles(block: Block, length: int, width: int) -> np.ndarray:
    """Rows of (anchor, first window, last window) that cover all windows of the block's texts."""
    heads, anchors = [], []
    for at in range(0, len(block.data), STEP):  # in parts, so that a very long text needs no more memory
        own = min(STEP, len(block.data) - at)
        part = block.data[at : at + own + width + 7]
        grams = np.zeros(own + width + 8, np.uint64)
        grams[: len(part)] = part
        for size in (1, 2, 4):
            grams[:-size] |= grams[size:] << np.uint64(8 * size)
        low = (mix(grams) & ~PLACE) | np.arange(at, at + len(grams), dtype=np.uint64)
        size = 1
        while size < width:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        anchor = (low[:own] & PLACE).astype(np.int64)
        change = np.diff(anchor, prepend=-1) != 0
        texts = block.offsets[(block.offsets >= at) & (block.offsets < at + own)]
        change[texts - at] = True
        heads.append(np.flatnonzero(change) + at)
        anchors.append(anchor[change])
    if not heads:
        return np.zeros((0, 3), np.int64)
    first, anchor = np.concatenate(heads), np.concatenate(anchors)
    text = np.searchsorted(block.offsets, first, "right") - 1
    new = (np.diff(anchor, prepend=-1) != 0) | (first == block.offsets[text])
    first, anchor, text = first[new], anchor[new], text[new]
    last = np.minimum(np.append(first[1:], len(block.data)) - 1, block.offsets[text + 1] - length)
    return np.stack([anchor, first, last], axis=1)[last >= first]


def split_bundles(bundles: np.ndarray, width: int) -> np.ndarray:
    """Cut bundles where the windows' distance to their anchor is a multiple of ``width``."""
    anchor, first, last = bundles.T
    near, far = (anchor - last) // width, (anchor - first) // width
    parts = far - near + 1
    origin = np.repeat(np.arange(len(bundles)), parts)
    step = near[origin] + np.arange(len(origin)) - np.repeat(np.cumsum(parts) - parts, parts)
    anchor = anchor[origin]
    return np.stack([anchor, np.maximum(first[origin], anchor - (step + 1) * width + 1), np.minimum(last[origin], anchor - step * width)], axis=1)


def bundle_keys(block: Block, text: np.ndarray, bundles: np.ndarray, length: int, width: int, whole: bool) -> list[bytes | None]:
    """Hashes of the bytes that a bundle's windows have in common, or of all that they cover.

    The latter is null where windows at the bundle's distances would leave the text.
    """
    anchor, first = bundles[:, 0], bundles[:, 1]
    near = (anchor - first) // width * width
    far = near + width - 1
    start, end = (anchor - far, anchor - near + length) if whole else (anchor - near, anchor - far + length)
    inside = (start >= block.offsets[text]) & (end <= block.offsets[text + 1])
    raw, digest = block.data.tobytes(), xxhash.xxh3_128_digest
    return [digest(raw[a:b], n) if ok else None for a, b, n, ok in zip(start.tolist(), end.tolist(), near.tolist(), inside.tolist())]


def _with_keys(texts: DataFrame, length: int, width: int, whole: bool) -> DataFrame:
    """``id``, the bundles of this pass and their ``key``, from texts and the ``bundles`` left by the pass before."""
    given = "bundles" in texts.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            if given:
                lists = block.rows.column("bundles")
                text = np.repeat(np.arange(len(block)), np.asarray(pc.list_value_length(lists)))
                fields = lists.flatten().flatten()
                bundles = np.stack([np.asarray(x, np.int64) for x in fields], axis=1) + block.offsets[text][:, None]
                bundles = bundles if whole else split_bundles(bundles, width)
            else:
                bundles = first_bundles(block, length, width)
            # Empty texts begin where the next text does; the last of them is the one with bytes.
            text = np.searchsorted(block.offsets, bundles[:, 1], "right") - 1
            keys = pa.array(bundle_keys(block, text, bundles, length, width, whole), pa.binary())
            places = (bundles - block.offsets[text][:, None]).astype(np.int32)
            ids = block.rows.column("id").take(pa.array(text))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, places.T), keys], ["id", "anchor", "first", "last", "key"])

    return texts.mapInArrow(run, "id long, anchor int, first int, last int, key binary")


class _Scratch:
    """Tables of one run in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.passing: list[str] = []

    def write(self, df: DataFrame, name: str, passing: bool = True) -> DataFrame:
        path = scratch_dir(self.spark, name)
        df.write.parquet(path)
        if passing:
            self.passing.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def by_id(self, df: DataFrame, name: str) -> DataFrame:
        """Stored in buckets of ``id``, so that joins on it leave these rows where they are."""
        path = scratch_dir(self.spark, name)
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = path.rsplit("/", 1)[1].replace("-", "_")
        df.repartition(buckets, "id").write.bucketBy(buckets, "id").option("path", path).saveAsTable(table)
        found = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")  # the files stay
        return found

    def clear(self, keep: int = 0) -> None:
        """Delete all passing tables but the newest ``keep``."""
        gone = self.passing[: len(self.passing) - keep]
        self.passing = self.passing[len(gone) :]
        for path in gone:
            discard_scratch(self.spark, path)


def repeated_windows(texts: DataFrame, length: int, scratch: _Scratch) -> DataFrame:
    """``id`` and runs of windows (``first`` to ``last``) that also stand elsewhere in ``texts`` (``id``, ``text``)."""

    def keys(left: DataFrame | None, width: int, whole: bool) -> tuple[DataFrame, DataFrame]:
        """The bundles of a pass with their keys; and the keys that several bundles have, with one of these."""
        rows = texts
        if left is not None:
            lists = left.groupBy("id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("bundles"))
            rows = texts.join(lists.hint("shuffle_hash"), "id")
        keyed = scratch.write(_with_keys(rows, length, width, whole), "suffixes")
        one = [F.min(F.struct("id", "anchor")).alias("one")] if whole else []
        counted = keyed.where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("n"), *one)
        return keyed, scratch.write(counted.where("n > 1").drop("n"), "buckets")

    found, left = [], None
    for width in bundle_widths(length):
        keyed, shared = keys(left, width, whole=False)
        left = scratch.write(keyed.join(shared, "key", "left_semi").drop("key"), "suffixes-left", passing=width > 1)
        scratch.clear(keep=int(width > 1))
        if width == 1:
            found.append(left)
            break
        keyed, shared = keys(left, width, whole=True)
        marked = keyed.join(shared, "key", "left").select("id", "anchor", "first", "last", F.col("one").isNotNull().alias("again"), "one")
        marked = marked.withColumn("stays", F.coalesce(F.col("one") == F.struct("id", "anchor"), F.lit(True))).drop("one")
        marked = scratch.write(marked, "suffixes-marked", passing=False)
        scratch.clear()
        found.append(marked.where("again"))
        left = marked.where("stays").drop("again", "stays")
    return reduce(DataFrame.unionByName, [x.select("id", "first", "last") for x in found])


def word_bundles(block: Block, words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of ``size`` words: first and last window, and hashes of their anchor and of all their words."""
    hashes = span_hashes(block.data, words.starts, words.ends)
    if len(hashes) < size:
        return (np.zeros(0, np.int64),) * 4
    few = max(size // 3, 1)
    start = np.arange(len(hashes) - few + 1)
    low, seen = span_hashes(hashes, start, start + few), few
    while seen < size:
        step = min(seen - few + 1, size - seen)
        low = np.minimum(low[:-step], low[step:])
        seen += step
    text = words.rows
    window = np.flatnonzero(text[: len(low)] == text[size - 1 :])
    new = np.ones(len(window), bool)
    new[1:] = (np.diff(low[window]) != 0) | (np.diff(text[window]) != 0)
    first, last = window[new], window[np.append(new[1:], True)[: len(window)]]
    return first, last, low[first].view(np.int64), span_hashes(hashes, first, last + size).view(np.int64)


def shared_windows(texts: DataFrame, size: int, scratch: _Scratch) -> DataFrame:
    """``id`` and runs of windows of ``size`` words (``first`` to ``last``) that another of the ``texts`` has too."""

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = block.words()
            first, last, anchor, cover = word_bundles(block, words, size)
            text = words.rows[first]
            ids = block.rows.column("id").take(pa.array(text))
            places = [pa.array((x - words.first[text]).astype(np.int32)) for x in (first, last)]
            yield pa.RecordBatch.from_arrays([ids, *places, pa.array(anchor), pa.array(cover)], ["id", "first", "last", "anchor", "cover"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, lists = block.words(), block.rows.column("bundles")
            text = np.repeat(np.arange(len(block)), np.asarray(pc.list_value_length(lists)))
            first, last, again = (np.asarray(x.cast(pa.int64())) for x in lists.flatten().flatten())
            many = last - first + 1
            place = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            text = np.repeat(text, many)
            start = place + words.first[text]
            keys = span_hashes(span_hashes(block.data, words.starts, words.ends), start, start + size)
            ids = block.rows.column("id").take(pa.array(text))
            columns = [ids, place.astype(np.int32), keys.view(np.int64), np.repeat(again, many) > 0]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "first", "key", "again"])

    ends = [F.min("id").alias("one"), F.max("id").alias("other")]
    bundles = scratch.write(texts.mapInArrow(bundled, "id long, first int, last int, anchor long, cover long"), "passages")
    anchors = bundles.groupBy("anchor").agg(*ends, (F.min("cover") != F.max("cover")).alias("differ")).where("one < other")
    likely = scratch.write(bundles.join(anchors.select("anchor", "differ"), "anchor").drop("anchor"), "passages-likely")
    scratch.clear(keep=1)
    covers = likely.groupBy("cover").agg(*ends).where("one < other").drop("other")
    # Of equal bundles one is enough for others that share only some of its windows.
    stays = F.col("differ") & F.coalesce(F.col("one") == F.col("id"), F.lit(True))
    marked = likely.join(covers, "cover", "left").select("id", "first", "last", F.col("one").isNotNull().alias("again"), stays.alias("stays"))
    marked = scratch.write(marked, "passages-marked", passing=False)
    scratch.clear()
    lists = marked.where("stays").groupBy("id").agg(F.collect_list(F.struct("first", "last", "again")).alias("bundles"))
    windows = scratch.write(texts.join(lists.hint("shuffle_hash"), "id").mapInArrow(single, "id long, first int, key long, again boolean"), "passages-single")
    keys = windows.groupBy("key").agg(*ends).where("one < other")
    found = windows.where("NOT again").join(keys, "key", "left_semi").select("id", "first", F.col("first").alias("last"))
    found = scratch.write(found, "passages-shared", passing=False)
    scratch.clear()
    return marked.where("again").select("id", "first", "last").unionByName(found)


def covered(windows: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of the separate spans that each text's runs of windows of this length cover."""
    text = np.repeat(np.arange(len(windows)), np.asarray(pc.fill_null(pc.list_value_length(windows), 0)))
    first, last = (np.asarray(x, np.int64) for x in windows.flatten().flatten())
    order = np.lexsort((first, text))
    text, start, end = text[order], first[order], last[order] + length
    apart = text * (end.max(initial=0) + 1)  # one text after the other
    reach = np.maximum.accumulate(end + apart)
    new = np.ones(len(text), bool)
    new[1:] = (start + apart)[1:] > reach[:-1]
    final = np.append(new[1:], True)[: len(new)]
    return text[new], start[new], (reach - apart)[final]


def span_lists(text: np.ndarray, start: np.ndarray, end: np.ndarray, texts: int) -> pa.ListArray:
    """Spans, ordered by text, as one list for each of so many texts."""
    offsets = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"]))


def remove_repeats(
    documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text: str = "text", shared_words: int | None = None
) -> DataFrame:
    """One row per document without the bytes that any repeated passage of ``length`` bytes covers.

    Columns: ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes; a cut may fall inside a
    character) and ``removed`` (``start`` and ``end`` of each removed run, in bytes).  Every
    place of a passage goes, the first one included, and passages may overlap, also with
    themselves.  A null text is empty; repeated rows and ids are documents of their own, so
copies of at least ``length`` bytes lose everything.  An empty table gives an empty result.

    With ``shared_words``, the column ``shared`` gives the runs of words (``start`` and ``end``,
    words from 0, separated by white space) in passages of at least so many words that another
    document has too, however few bytes they take.  These are reported, not removed.
    """
    if length < 1 or (shared_words is not None and shared_words < 1):
        raise ValueError("length and shared_words must be at least 1")
    scratch = _Scratch(documents.sparkSession)
    own = documents.select(F.monotonically_increasing_id().alias("id"), F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"))
    texts = scratch.by_id(own, "texts")
    windows = repeated_windows(texts.select("id", "text"), length, scratch)
    by_text = lambda found, name: found.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias(name)).hint("shuffle_hash")
    rows = texts.join(by_text(windows, "windows"), "id", "left")
    if shared_words:
        rows = rows.join(by_text(shared_windows(texts.select("id", "text"), shared_words, scratch), "passages"), "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, start, end = covered(block.rows.column("windows"), length)
            steps = np.zeros(len(block.data) + 1, np.int8)
            steps[start + block.offsets[text]] += 1
            steps[end + block.offsets[text]] -= 1
            stays = np.cumsum(steps[:-1], dtype=np.int8) == 0
            offsets = np.append(0, np.cumsum(stays))[block.offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(offsets), pa.py_buffer(block.data[stays])])
            columns = [block.rows.column("doc_id"), pa.array(np.diff(block.offsets)), kept, span_lists(text, start, end, len(block))]
            if shared_words:
                columns.append(span_lists(*covered(block.rows.column("passages"), shared_words), len(block)))
            yield pa.RecordBatch.from_arrays(columns, fields.names)

    fields = StructType([own.schema["doc_id"], *StructType.fromDDL("n_bytes long, kept binary, removed array<struct<start:long,end:long>>")])
    if shared_words:
        fields.add("shared", fields["removed"].dataType)
    return rows.mapInArrow(cut, fields)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of all stored documents without passages of 400 bytes that occur more than once.

    ``n_shared_words`` counts the words in passages of 50 words or more that another document has too.
    """
    left = remove_repeats(load(spark, tables, "documents"), shared_words=WORDS)
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.expr("aggregate(shared, 0L, (n, x) -> n + x.end - x.start)").alias("n_shared_words"),
    )
