"""Sampled subword segmentations with the pieces of a SentencePiece model, and their decoding.

A text can be cut into pieces of a vocabulary in many ways.  Models that see several of
them learn more from the same text, so segmentations are drawn at random, each with a
probability in proportion to the product of its pieces' weights.

All pieces that fit somewhere in a word form a lattice.  Forward filtering adds up, for
each place, the weights of all ways to reach it; backward sampling then draws pieces from
the end of the word to its begin.  Filtering is done once for each distinct word of a
block of texts, sampling for each occurrence.  Random numbers are hashes of the row's
key, so a text is cut the same way however the table is split over tasks.

Pieces hold a blank at most at their begin, so words can be cut one by one.  Very long runs
without a blank are filtered in windows, which pass on their last sums.  Characters
that no piece covers are written byte by byte, which makes decoding lossless.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import Block, blocks, mix, span_hashes
from tidemark.sources.tables import load

#: Weights are raised to this power: 1 samples by them, towards 0 all segmentations become equal.
SHARPNESS = 0.7
#: Longer runs without a blank are filtered in windows of so many bytes, to bound the memory of their lattice.
WINDOW_BYTES = 1 << 16
#: The logarithm of the weight of a single byte: bytes are a last resort.
BYTE_WEIGHT = -16.0
#: Text bytes segmented at once: where all words differ, the lattice takes a few hundred times as much memory.
LATTICE_BYTES = 1 << 17

_STEP = np.uint64(0x100000001B3)


@dataclass
class Pieces:
    """A vocabulary as arrays by piece id, and a hash table of all pieces and their beginnings."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray  # one more, for no piece: 0
    bytes_at: int  # id of the piece of byte 0; the others follow
    longest: int
    slots: np.ndarray  # the hash table: places in ``keys``, 0 where there is none
    keys: np.ndarray
    ids: np.ndarray  # -1 where the key is only the beginning of pieces

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key begins a piece, and the id of the piece that it is (or -1)."""
        slot = (keys >> np.uint64(64 - 21)).astype(np.int64)
        other = ((keys >> np.uint64(20)) & np.uint64((1 << 21) - 1)).astype(np.int64) + (1 << 21)
        at = self.slots[slot]
        first = self.keys[at] == keys
        at = np.where(first, at, self.slots[other])
        known = first | (self.keys[at] == keys)
        return known, np.where(known, self.ids[at], -1)


def _longer(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The keys of byte strings after another byte is added to each."""
    return mix(keys * _STEP + following.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=2)
def load_pieces(content: bytes, sharpness: float = SHARPNESS) -> Pieces:
    """Read the vocabulary of a model file; it must have byte pieces.

    Models that store merge ranks instead of probabilities get weights by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    size = model.vocab_size()
    normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    single = [i for i in range(size) if model.is_byte(i)]
    if len(single) != 256:
        raise ValueError("the model has no byte pieces, so some texts would not come back")
    texts = {i: model.id_to_piece(i).replace("▁", " ").encode() for i in normal}
    if any(b" " in x.lstrip(b" ") for x in texts.values()):
        raise ValueError("the model has pieces that reach over words")
    scores = np.array([model.get_score(i) for i in normal])
    logs = -np.log(np.arange(len(normal)) + 2.0) - np.log(np.log(len(normal) + 2.0)) if scores.min() < -100 else scores

    weights = np.zeros(size + 1)
    weights[normal] = np.exp(sharpness * np.maximum(logs, BYTE_WEIGHT))
    weights[single] = np.exp(sharpness * BYTE_WEIGHT)
    parts = [texts.get(i, bytes([i - single[0]]) if single[0] <= i <= single[-1] else b"") for i in range(size)]
    sizes = np.array([len(x) for x in parts])

    data, starts = np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes
    known: dict[int, int] = {}
    own, keys = np.array(normal), np.zeros(len(normal), np.uint64)
    for n in range(1, int(sizes[normal].max()) + 1):
        longer = sizes[own] >= n
        own, keys = own[longer], _longer(keys[longer], data[starts[own[longer]] + n - 1])
        ended = sizes[own] == n
        known |= dict.fromkeys(keys.tolist(), -1) | dict(zip(keys[ended].tolist(), own[ended].tolist()))
    made = Pieces(
        data, starts, sizes, weights, single[0], int(sizes[normal].max()),
        np.zeros(1 << 22, np.int32), np.array([0, *known], np.uint64), np.array([-1, *known.values()], np.int32),
    )
    for at, key in enumerate(known, 1):
        slot = key >> (64 - 21)
        if made.slots[slot]:
            slot = (key >> 20 & (1 << 21) - 1) + (1 << 21)
            if made.slots[slot]:
                raise ValueError("the hash table of pieces is too small for this vocabulary")
        made.slots[slot] = at
    return made


def _spaced(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a block, each that isn't empty with a blank before it, and their places."""
    sizes = np.diff(block.offsets)
    offsets = np.concatenate([[0], np.cumsum(sizes + (sizes > 0))])
    data = np.full(offsets[-1], 32, np.uint8)
    data[np.arange(len(block.data)) + np.repeat(offsets[1:] - block.offsets[1:], sizes)] = block.data
    return data, offsets


def _words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at texts, and at blanks behind other characters."""
    blank = data == 32
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = blank[1:] & ~blank[:-1]
    begins[offsets] = True
    return np.flatnonzero(begins[:-1])


def _lattice(letters: np.ndarray, place: np.ndarray, stop: np.ndarray, longest: int, pieces: Pieces) -> np.ndarray:
    """``fits[n - 1, e]`` is the piece of n bytes that ends at place e, or -1; pieces begin at ``place`` and end by ``stop``."""
    fits = np.full((longest, len(letters)), -1, np.int32)
    keys = np.zeros(len(place), np.uint64)
    at = place
    for n in range(1, longest + 1):
        inside = at + n <= stop
        at, stop, keys = at[inside], stop[inside], _longer(keys[inside], letters[at[inside] + n - 1])
        known, ids = pieces.find(keys)
        fits[n - 1, at + n] = ids
        at, stop, keys = at[known], stop[known], keys[known]
    alone = fits[0, place + 1] < 0
    fits[0, place[alone] + 1] = letters[place[alone]] + pieces.bytes_at
    return fits


def _forward(fits: np.ndarray, base: np.ndarray, sizes: np.ndarray, reach: np.ndarray, pieces: Pieces, begin: int = 1) -> np.ndarray:
    """``share[e, n - 1]``: the chance that the last piece before place e has at most n bytes.

    Words lie at ``base``, longest first.  ``reach[e]`` adds up all ways to place e; it is
    filled from ``begin`` bytes into each word.  Only the ratios of sums close to each other
    matter, so they are scaled up before they vanish.
    """
    longest = len(fits)
    share = np.ones((fits.shape[1], longest), np.float32)
    for size in range(begin, int(sizes[0]) + 1):
        end = base[: np.searchsorted(-sizes, -size, "right")] + size
        back = np.arange(min(size, longest))[:, None]
        ways = np.cumsum(reach[end - 1 - back] * pieces.weights[fits[back, end]], axis=0)
        total = ways[-1]
        reach[end] = total
        share[end, : len(ways)] = (ways / total).T
        if len(faint := np.flatnonzero(total < 1e-60)):
            reach[end[faint] - np.arange(min(size, longest) + 1)[:, None]] /= total[faint]
    return share


def _draw(dice: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The number of bytes, less one, of each piece that a random number picks."""
    chance = (dice >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
    return (chance[:, None] >= share).sum(axis=1)


def _sample_in_windows(run: np.ndarray, dice: np.ndarray, pieces: Pieces, window: int) -> np.ndarray:
    """Sampled piece ids of one long run: the same as from its whole lattice, of which one window is held at a time."""
    longest = pieces.longest
    window = max(window, longest)
    edges = range(0, len(run), window)
    carried = [np.ones(1)]  # the sums at the last places before each edge, and at it

    def filtered(k: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        low = max(0, edges[k] - longest)
        letters = np.append(run[low : edges[k] + window], np.uint8(0))
        size = len(letters) - 1
        fits = _lattice(letters, np.arange(size), np.full(size, size), longest, pieces)
        reach = np.zeros(size + 1)
        reach[: len(carried[k])] = carried[k]
        return low, fits, _forward(fits, np.array([0]), np.array([size]), reach, pieces, len(carried[k])), reach

    for k in range(len(edges) - 1):
        carried.append(filtered(k)[3][-longest - 1 :])
    end, drawn = len(run), []
    for k in reversed(range(len(edges))):
        low, fits, share, _ = filtered(k)
        while end > edges[k]:
            dice = mix(dice + np.uint64(1))
            n = int(_draw(dice, share[end - low : end - low + 1])[0])
            drawn.append(fits[n, end - low])
            end -= n + 1
    return np.array(drawn[::-1], np.int32)


def sample_pieces(block: Block, seeds: np.ndarray, pieces: Pieces, window: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts of a block, and where those of each text begin."""
    data, offsets = _spaced(block)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    starts = _words(data, offsets)
    ends = np.append(starts[1:], len(data))
    text = np.searchsorted(offsets, starts, "right") - 1
    dice = mix(seeds[text] + (starts - offsets[text]).astype(np.uint64) * _STEP)
    long = ends - starts > window
    in_windows = {i: _sample_in_windows(data[starts[i] : ends[i]], dice[i : i + 1], pieces, window) for i in np.flatnonzero(long).tolist()}
    ends = np.where(long, starts, ends)  # these are done, so the common lattice has no place for them
    _, sample, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)

    # Distinct words one after the other, longest first; each has one place more than bytes.
    by_size = np.argsort(starts[sample] - ends[sample], kind="stable")
    rank = np.empty_like(by_size)
    rank[by_size] = np.arange(len(by_size))
    word, sample = rank[word], sample[by_size]
    sizes = (ends - starts)[sample]
    base = np.cumsum(sizes + 1) - sizes - 1
    place = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)
    letters = np.zeros(int(base[-1] + sizes[-1] + 1), np.uint8)
    letters[place] = data[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts[sample], sizes)]

    fits = _lattice(letters, place, np.repeat(base + sizes, sizes), max(1, min(pieces.longest, int(sizes[0]))), pieces)
    reach = np.zeros(len(letters))
    reach[base] = 1
    share = _forward(fits, base, sizes, reach, pieces)

    # Backward: every occurrence of a word draws its last piece, then the one before, and so on.
    active = np.flatnonzero(~long)
    end, dice = (base + sizes)[word[active]], dice[active]
    count = np.zeros(len(word), np.int64)
    drawn = []
    while len(active):
        dice = mix(dice + np.uint64(1))
        n = _draw(dice, share[end])
        drawn.append((active, fits[n, end]))
        count[active] += 1
        end = end - n - 1
        more = end > base[word[active]]
        active, end, dice = active[more], end[more], dice[more]
    for i, ids in in_windows.items():
        count[i] = len(ids)
    last = np.cumsum(count) - 1
    out = np.empty(int(count.sum()), np.int32)
    for step, (who, ids) in enumerate(drawn):
        out[last[who] - step] = ids
    for i, ids in in_windows.items():
        out[last[i] + 1 - len(ids) : last[i] + 1] = ids
    return out, np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, offsets)]


def join_pieces(ids: np.ndarray, first: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, given their piece ids, and where each text begins."""
    sizes = pieces.sizes[ids]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    data = pieces.data[np.arange(ends[-1]) + np.repeat(pieces.starts[ids] - ends[:-1], sizes)]
    offsets = ends[first]
    keep = np.ones(len(data), bool)
    keep[offsets[:-1][np.diff(offsets) > 0]] = False  # the blank before each text
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def encode(documents: DataFrame, model_file: str, seed: int = 0, sharpness: float = SHARPNESS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the sampled ``pieces``, ``n_pieces`` and ``lossless``.

    ``lossless`` says that decoding the pieces gave the text again.  A null text counts as
    empty and has no pieces.  Rows with equal ids and texts get equal pieces; another
    ``seed`` gives other ones.
    """
    with open(model_file, "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_pieces(content, sharpness)
        for block in blocks(batches, most_bytes=LATTICE_BYTES):
            ids, first = sample_pieces(block, np.asarray(block.rows.column("seed")).view(np.uint64), vocabulary)
            data, offsets = join_pieces(ids, first, vocabulary)
            if len(data) == len(block.data):
                wrong = np.concatenate([[0], np.cumsum(data != block.data)])[block.offsets]
                same = (offsets[1:] == block.offsets[1:]) & (np.diff(wrong) == 0)
            else:
                same = np.array([np.array_equal(data[a:b], block.data[c:d]) for a, b, c, d in zip(offsets, offsets[1:], block.offsets, block.offsets[1:])])
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), lists, pa.array(np.diff(first)), pa.array(same)], ["doc_id", "pieces", "n_pieces", "lossless"]
            )

    own = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return own.withColumn("seed", F.xxhash64("doc_id", F.lit(seed))).mapInArrow(run, "doc_id long, pieces array<int>, n_pieces long, lossless boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``pieces``, as :func:`encode` returns them."""
    with open(model_file, "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_pieces(content)
        for batch in batches:
            column = batch.column("pieces")
            first = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
            data, offsets = join_pieces(np.asarray(column.flatten()), first, vocabulary)
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Sampled segmentations of all stored documents."""
    return encode(load(spark, tables, "documents"), model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
