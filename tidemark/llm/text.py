"""Whole columns of text as byte arrays inside Python tasks, and tables that are stored between steps.

Python tasks here see their texts through :class:`Block`: the UTF-8 bytes of many
texts one after the other, with the places where each text and each of its words
begin and end.  Work on words is then a few numpy calls per block rather than a
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_dir

#: Text bytes and texts handled at once. A longer text makes a block of its own.
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1024

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))


def byte_table(chars: Iterable[int]) -> np.ndarray:
    """A table of 256 booleans that is true at the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


#: Bytes of words that white space (blank, tab to carriage return) separates.
NOT_SPACE = ~byte_table([0x20, *range(0x09, 0x0E)])

#: A to Z in lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a block: byte places, and the number of the first word of each text (with the total last)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


@dataclass
class Block:
    """Texts as bytes; text i is ``data[offsets[i]:offsets[i + 1]]``. ``rows`` holds their other columns."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, word_bytes: np.ndarray = NOT_SPACE) -> Words:
        """Longest runs of the given bytes; a word never reaches into the next text."""
        inside = word_bytes[self.data]
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        before[self.offsets] = False
        after[self.offsets] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", most_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of bounded size; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
            to = min(to, at + BLOCK_TEXTS)
            own = offsets[at : to + 1]
            yield Block(batch.slice(at, to - at), data[own[0] : own[-1]], own - own[0])
            at = to


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span stands."""
    powers = np.empty(len(data) + 1, np.uint64)
    powers[0] = 1
    powers[1:] = _PRIME
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    back = np.empty(len(data) + 1, np.uint64)
    back[0] = 1
    back[1:] = _INVERSE
    np.cumprod(back, out=back)
    return mix((sums[ends] - sums[starts]) * back[starts])


def hash_of(word: str) -> int:
    """:func:`span_hashes` of a single word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def per_text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the values of each text, given where its values begin."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[first])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from the files.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Up to so many ids (64 MB) are sent to all tasks; with more, the texts are joined to them.
MOST_SENT_IDS = 8 << 20


def those_of(documents: DataFrame, ids: DataFrame, most_sent: int = MOST_SENT_IDS) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id``, a whole number, is among ``ids``.

    Up to ``most_sent`` ids are looked up where the documents are read, so that no text is
    shuffled.  A null id is among none.
    """
    ids = ids.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    if ids.count() > most_sent:
        return documents.join(ids, "doc_id", "left_semi").select(*documents.columns)
    shared = documents.sparkSession.sparkContext.broadcast(np.sort(np.asarray(ids.toArrow()["doc_id"], np.int64)))

    @F.pandas_udf("boolean")
    def wanted(found: pd.Series) -> pd.Series:
        known, own = shared.value, found.to_numpy()
        at = np.searchsorted(known, own)
        return pd.Series(np.append(known, 0)[at] == own) & (at < len(known))

    own = F.col("doc_id").cast("long")
    return documents.where(own.isNotNull() & wanted(F.coalesce(own, F.lit(0))))
