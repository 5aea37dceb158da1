"""Move the middle of documents to their end, so that a model learns to fill gaps.

A document is held as a piece table: a list of descriptors (buffer, start, end) over two
buffers that never change, its text and the sentinels.  Cutting a document splits a
descriptor, an arrangement puts the descriptors in another order, and the inverse order
restores the text.  Only writing the result copies any text; digests are taken from one
descriptor after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.text import Block, blocks
from tidemark.sources.tables import load

SENTINELS = (b"<P>", b"<S>", b"<M>")
#: Orders of prefix, middle, suffix and the three sentinels.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}


@dataclass(frozen=True)
class PieceTable:
    """A sequence of bytes as descriptors (buffer, start, end) over ``buffers``."""

    buffers: tuple[memoryview, ...]
    pieces: tuple[tuple[int, int, int], ...]

    def cut(self, places: Sequence[int]) -> PieceTable:
        """Split the only descriptor at ``places``, given in order; equal places make empty pieces."""
        ((buffer, start, end),) = self.pieces
        edges = [start, *(start + x for x in places), end]
        return PieceTable(self.buffers, tuple((buffer, a, b) for a, b in zip(edges, edges[1:])))

    def arranged(self, order: Sequence[int]) -> PieceTable:
        return PieceTable(self.buffers, tuple(self.pieces[i] for i in order))

    def restored(self, order: Sequence[int]) -> PieceTable:
        """Undo :meth:`arranged` with the same ``order``."""
        return self.arranged(sorted(range(len(order)), key=order.__getitem__))

    def views(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()

    def __bytes__(self) -> bytes:
        return b"".join(self.views())


_MARKS = memoryview(b"".join(SENTINELS))
_ENDS = list(accumulate(map(len, SENTINELS)))
_MARK_PIECES = tuple((1, end - len(mark), end) for mark, end in zip(SENTINELS, _ENDS))


def arrange(text: memoryview, form: str, start: int, end: int) -> PieceTable:
    """``text`` with its middle, from byte ``start`` to ``end``, behind the rest; unchanged if ``form`` is plain."""
    table = PieceTable((text, _MARKS), ((0, 0, len(text)),))
    if form == "plain":
        return table
    parts = table.cut((start, end))
    return PieceTable(parts.buffers, parts.pieces + _MARK_PIECES).arranged(ARRANGEMENTS[form])


def rebuild(output: memoryview, form: str) -> PieceTable:
    """The text that :func:`arrange` turned into ``output``, found by the sentinels in it."""
    table = PieceTable((output,), ((0, 0, len(output)),))
    if form == "plain":
        return table
    order, raw, places = ARRANGEMENTS[form], bytes(output), []
    for piece in order[::2]:  # every other piece is a sentinel
        at = raw.index(SENTINELS[piece - 3], places[-1] if places else 0)
        places += [at, at + len(SENTINELS[piece - 3])]
    parts = table.cut(places[1:]).restored(order)
    return PieceTable(parts.buffers, parts.pieces[:3])


def _draws(seed: int, doc_id: object) -> tuple[int, ...]:
    """Four numbers of 32 bits that depend on nothing but the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def transform(
    documents: DataFrame, seed: int = 7, moved_percent: int = 100, spm_percent: int = 50, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its ``output`` with a random run of lines moved to the end, and how it was cut.

    Columns: ``doc_id``, ``n`` (lines), ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and
    ``middle_chars`` (null if plain), ``output`` and ``output_sha256``.

    A line ends behind its line break.  Texts that are empty or hold a sentinel stay plain, and
    so do all but ``moved_percent`` of the others.  A null text is empty.  The cut depends on
    ``seed`` and the id alone, so repeated rows are cut alike, and a null id draws like an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield _transformed(block, seed, moved_percent, spm_percent)

    own = documents.select(F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"))
    fields = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return own.mapInArrow(run, StructType([own.schema["doc_id"], *StructType.fromDDL(fields)]))


def _transformed(block: Block, seed: int, moved_percent: int, spm_percent: int) -> pa.RecordBatch:
    data, offsets = memoryview(block.data.tobytes()), block.offsets.tolist()
    breaks = np.flatnonzero(block.data == 0x0A) + 1
    first = np.searchsorted(breaks, block.offsets, "right").tolist()
    chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    result = []
    for i, doc_id in enumerate(block.rows.column("doc_id").to_pylist()):
        begin, end = offsets[i], offsets[i + 1]
        ends = breaks[first[i] : first[i + 1]].tolist()
        if end > begin and (not ends or ends[-1] != end):
            ends.append(end)
        one, other, moved, kind = _draws(seed, doc_id)
        raw = bytes(data[begin:end])
        if not raw or any(mark in raw for mark in SENTINELS) or moved % 100 >= moved_percent:
            form, sizes, cuts = "plain", (None, None), (0, 0)
        else:
            form = "spm" if kind % 100 < spm_percent else "psm"
            low, high = ([begin, *ends][k] for k in sorted((one % (len(ends) + 1), other % (len(ends) + 1))))
            sizes, cuts = (int(chars[low] - chars[begin]), int(chars[high] - chars[low])), (low - begin, high - begin)
        table = arrange(data[begin:end], form, *cuts)
        result.append((len(ends), form, *sizes, bytes(table), table.sha256()))
    n, form, prefix, middle, output, digest = zip(*result)
    columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
    columns += [pa.array(output, pa.binary()).view(pa.string()), pa.array(digest)]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    return pa.RecordBatch.from_arrays([block.rows.column("doc_id"), *columns], names)


def restore(arranged: DataFrame, with_text: bool = True) -> DataFrame:
    """Add ``restored_sha256``, and by default the ``text`` itself, rebuilt from ``output`` and ``form`` alone."""
    added = ["text"] * with_text + ["restored_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "output"):
            data, offsets = memoryview(block.data.tobytes()), block.offsets.tolist()
            tables = [rebuild(data[a:b], form) for a, b, form in zip(offsets, offsets[1:], block.rows.column("form").to_pylist())]
            columns = [pa.array(map(bytes, tables), pa.binary()).view(pa.string())] * with_text + [pa.array([t.sha256() for t in tables])]
            kept = [name for name in block.rows.schema.names if with_text or name != "output"]
            yield pa.RecordBatch.from_arrays([*map(block.rows.column, kept), *columns], [*kept, *added])

    kept = [field for field in arranged.schema if with_text or field.name != "output"]
    return arranged.mapInArrow(run, StructType([*kept, *StructType.fromDDL(", ".join(f"{x} string" for x in added))]))


def document_middles(spark: SparkSession, tables: str) -> DataFrame:
    """Cuts of all stored documents, with digests of the outputs and of the texts restored from them."""
    return restore(transform(load(spark, tables, "documents")), with_text=False)
