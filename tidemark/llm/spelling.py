"""Group words that differ in a single letter, and find the usual spelling of rare ones.

Pairs of near words are found through the edits of each word, not by comparing words:

* Every word gives the strings with one letter less, and those of its own length with one
  letter replaced by a later one of the alphabet.  So each pair is found from one side only.
* Most edits are no words.  A blocked Bloom filter of the vocabulary, with a part of its own
  for each word length, sorts nearly all of them out where they are made.  Their hashes
  follow from the word's hash in a few steps, so such an edit is never written out.
* Only the others are shuffled to an exact join with the vocabulary.

The filter is sent to every task in slices of at most ``slice_bytes``, one after the other,
so a large vocabulary takes more turns but no more memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import blocks, mix, stored

#: Letters of words in lower case: a to z, and the Latin-1 letters beyond ASCII as they are.
LETTERS = "a-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent a word must be to count as the usual form of another.
RATIO = 5
SLICE_BYTES = 64 << 20
#: Distinct words a task counts before it hands on what it has.
MOST_COUNTED = 500_000

WORDS_PER_BLOCK = 4  # of 64 bits
BITS_PER_WORD = 5
LONGEST = 64  # longer words share a part of the filter
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def count_words(documents: DataFrame, letters: str = LETTERS, least_letters: int = LEAST_LETTERS, text: str = "text") -> DataFrame:
    """``word`` and ``n`` over all texts: longest runs of ``letters``, after A to Z became lower case.

    Shorter words than ``least_letters`` are left out; a null text has none.
    """
    pattern = re.compile(f"[{letters}]{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for block in blocks(batches):
            texts = block.rows.column("text").to_pylist()
            found.update(pattern.findall("\n".join(x or "" for x in texts).encode().lower().decode()))
            if len(found) > MOST_COUNTED:
                yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                found.clear()
        if found:
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})

    own = documents.select(F.col(text).cast("string").alias("text"))
    return own.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Spelled:
    """Words as numbers of their letters, with hashes of the words and of their edits."""

    def __init__(self, words: list[str]):
        self.words = words
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.lengths = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(self.lengths) - self.lengths
        self.owner = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.letters)) - starts[self.owner]
        powers = np.full(int(self.lengths.max(initial=0)) + 1, _FACTOR)
        powers[0] = 1
        self.power = np.cumprod(powers, dtype=np.uint64)[self.place]
        self.sums = np.zeros(len(self.letters) + 1, np.uint64)
        np.cumsum((self.letters + np.uint64(1)) * self.power, out=self.sums[1:])
        self.before = self.sums[starts]
        self.hashes = self.sums[starts + self.lengths] - self.before

    def shorter(self) -> tuple[np.ndarray, np.ndarray]:
        """Where to leave out a letter (of equal ones in a row, the first), and the hash of what remains."""
        again = np.zeros(len(self.letters), bool)
        again[1:] = (self.letters[1:] == self.letters[:-1]) & (self.place[1:] > 0)
        at = np.flatnonzero(~again)
        owner = self.owner[at]
        left = self.sums[at] - self.before[owner]
        right = self.before[owner] + self.hashes[owner] - self.sums[at + 1]
        return at, left + right * _INVERSE

    def replaced(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Where ``letter`` can replace an earlier one of the alphabet, and the hash of the result."""
        at = np.flatnonzero(self.letters < letter)
        return at, self.hashes[self.owner[at]] + (np.uint64(letter) - self.letters[at]) * self.power[at]


class Layout:
    """Where the filter's blocks of each word length lie."""

    def __init__(self, sizes: dict[int, int]):
        self.blocks = np.zeros(LONGEST + 1, np.int64)
        for length, size in sizes.items():
            self.blocks[length] = size // WORDS_PER_BLOCK + 1
        self.first = np.concatenate([[0], np.cumsum(self.blocks)])

    def places(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, and the bits that it sets there; -1 for a length without words."""
        mixed = mix(hashes)
        lengths = np.minimum(lengths, LONGEST)
        within = (mixed >> np.uint64(32)) * self.blocks[lengths].astype(np.uint64) >> np.uint64(32)
        bits = np.zeros(len(mixed), np.uint64)
        for i in range(BITS_PER_WORD):
            bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
        return np.where(self.blocks[lengths] > 0, self.first[lengths] + within.astype(np.int64), -1), bits


def _filter_slice(vocabulary: DataFrame, layout: Layout, begin: int, end: int) -> np.ndarray:
    """Blocks ``begin`` to ``end`` of the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = Spelled(batch.column("word").to_pylist())
            block, bits = layout.places(spelled.hashes, spelled.lengths)
            own = (block >= begin) & (block < end)
            yield pa.RecordBatch.from_arrays([pa.array(block[own] - begin), pa.array(bits[own].view(np.int64))], ["block", "bits"])

    rows = vocabulary.select("word").mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(end - begin, np.uint64)
    found[np.asarray(rows["block"])] = np.asarray(rows["bits"]).view(np.uint64)
    return found


def _likely_edits(vocabulary: DataFrame, layout: Layout, begin: int, marks: np.ndarray, alphabet: list[int]) -> DataFrame:
    """``word``, its ``n`` and those of its edits that a slice of the filter, from block ``begin``, lets through."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                spelled = Spelled(part.column("word").to_pylist())
                origin, edits = [], []
                for letter in (None, *alphabet):
                    places, hashes = spelled.shorter() if letter is None else spelled.replaced(letter)
                    block, bits = layout.places(hashes, spelled.lengths[spelled.owner[places]] - (letter is None))
                    inside = np.flatnonzero((block >= begin) & (block < begin + len(marks)))
                    passed = inside[marks[block[inside] - begin] & bits[inside] == bits[inside]]
                    new = "" if letter is None else chr(letter)
                    for own, place in zip(spelled.owner[places[passed]].tolist(), spelled.place[places[passed]].tolist()):
                        word = spelled.words[own]
                        origin.append(own)
                        edits.append(word[:place] + new + word[place + 1 :])
                rows = part.take(pa.array(origin, pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(edits, pa.string())], ["word", "n", "edit"])

    return vocabulary.select("word", "n").mapInArrow(run, "word string, n long, edit string")


def near_words(vocabulary: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Pairs of distinct words one inserted, deleted or replaced letter apart, from both sides.

    ``vocabulary`` has each ``word`` once, with its count ``n``.  Columns: ``word``, ``other``, ``other_n``.
    The letters that the vocabulary uses are collected; there can't be more than Unicode has.
    """
    length = F.least(F.char_length("word"), F.lit(LONGEST)).alias("length")
    layout = Layout({r["length"]: r["count"] for r in vocabulary.groupBy(length).count().collect()})

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = np.unique(Spelled(batch.column("word").to_pylist()).letters)
            yield pa.RecordBatch.from_arrays([pa.array(letters.astype(np.int64))], ["letter"])

    alphabet = sorted(r["letter"] for r in vocabulary.select("word").mapInArrow(used, "letter long").distinct().collect())
    words = vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    found = []
    most = max(slice_bytes // 8, 1)
    for begin in range(0, int(layout.first[-1]), most):
        marks = _filter_slice(vocabulary, layout, begin, min(begin + most, int(layout.first[-1])))
        found.append(_likely_edits(vocabulary, layout, begin, marks, alphabet).join(words, "edit"))
    if not found:
        return vocabulary.select("word", F.col("word").alias("other"), F.col("n").alias("other_n")).limit(0)
    pairs = stored(reduce(DataFrame.unionByName, found), "near-words")
    return pairs.select("word", F.col("edit").alias("other"), F.col("edit_n").alias("other_n")).unionByName(
        pairs.select(F.col("edit").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that follow from its own ``form``.

    Every round skips to the form of the form, so the steps that it covers double.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(now.join(ahead, "root", "left"), "spelling-roots")
        if joined.where("next IS NOT NULL").isEmpty():
            return now
        now = joined.select("word", F.coalesce("next", "root").alias("root"))


def usual_spellings(words: DataFrame, least_count: int = LEAST_COUNT, ratio: float = RATIO, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """One row per word found at least ``least_count`` times, with its usual form.

    ``words`` has ``word`` and ``n``; rows of one word are added up, null words left out.  A word's
    ``form`` is the most frequent of its near words (of equally frequent ones, the smallest in
    code-point order), if that one is at least ``ratio`` times as frequent; else null.
    ``root`` is where forms lead to in the end, and the word itself if it has none.
    ``n_near`` counts near words, and ``form_n`` is the form's count.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms could go round in circles")
    summed = words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    vocabulary = stored(summed.where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    near = near_words(vocabulary, slice_bytes).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.rank") >= ratio * F.col("n")
    judged = stored(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
