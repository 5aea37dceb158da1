"""License notices in documents, found by templates with optional and replaceable wording.

A template is the wording of a notice with two kinds of markup:

* ``[words]`` is optional: the notice may leave these words out;
* ``{name:n}`` is replaceable: it stands for one to ``n`` words of any kind.

All other words are mandatory and must match exactly, in order.  Each template is
compiled to an automaton over words.  Texts and templates are compared by their words
alone, with A to Z in lower case, so line breaks and punctuation don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import LOWER, Block, blocks, byte_table, hash_of, per_text_sums, span_hashes
from tidemark.sources.tables import load

#: Digits, lower-case letters and everything beyond ASCII.
WORD_BYTES = byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])

#: Short phrases whose every place is counted.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The whole MIT license.
_MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
files the software to deal in the software without restriction including without limitation the rights to use copy modify
merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is
furnished to do so subject to the following conditions the above copyright notice and this permission notice
[including the next paragraph] shall be included in all copies or substantial portions of the software the software is
provided as is without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and noninfringement in no event shall {holders:12} be liable for any claim
damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the
software or the use or other dealings in the software
"""

#: The BSD licenses differ in the conditions between these two parts.
_BSD_BEGIN = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following
conditions are met [1] [a] redistributions of source code must retain the above copyright notice this list of conditions and
the following disclaimer [2] [b] redistributions in binary form must reproduce the above copyright notice this list of
conditions and the following disclaimer in the documentation and or other materials provided with the distribution
"""
_BSD_ADVERTISING = """
[3] [c] all advertising materials mentioning features or use of this software must display the following acknowledgement
this product includes software developed by {holder:20}
"""
_BSD_NAMES = """
[3] [4] [c] [d] neither the name of {holder:12} nor the names of [its] [other] contributors may be used to endorse or promote
products derived from this software without specific prior written permission
"""
_BSD_END = """
this software is provided by {holder:12} as is and any express or implied warranties including but not limited to the implied
warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {holder:12} be liable for
any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of
substitute goods or services loss of use data or profits or business interruption however caused and on any theory of
liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of
this software even if advised of the possibility of such damage
"""


def _whole_texts() -> dict[str, str]:
    """The terms of long licenses as templates in which every word is mandatory."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return {" ".join(re.findall("[a-z0-9]+", file.read_text("ascii").lower())): file.stem for file in files}


#: Whole licenses, and notices by which authors put their work under a license, with the label of each.
NOTICES = {
    "licensed under [the] apache license [version] 2 0 [the license]": "apache-2.0",
    "[released] under the [terms of the] mit license": "mit",
    _MIT: "mit",
    "[this work is] licensed under [the terms of] the gnu general public license [as published by the free software foundation] [either] version 3": "gpl-3.0",
    "[this work is] licensed under [the terms of] the gnu general public license [as published by the free software foundation] [either] version 2": "gpl-2.0",
    "[this work is] licensed under [a] [creative commons] cc by nc [license] 4 0": "cc-by-nc-4.0",
    "[this work is] licensed under [a] [creative commons] cc by sa [license] 4 0": "cc-by-sa-4.0",
    "[this work is] licensed under [a] [creative commons] cc by [license] 4 0": "cc-by-4.0",
    _BSD_BEGIN + _BSD_END: "bsd",
    _BSD_BEGIN + _BSD_NAMES + _BSD_END: "bsd",
    _BSD_BEGIN + _BSD_ADVERTISING + _BSD_NAMES + _BSD_END: "bsd",
    "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation [either] version 3": "gpl-3.0",
    "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation [either] version 2": "gpl-2.0",
    "licensed under [a] [the] creative commons attribution noncommercial 4 0": "cc-by-nc-4.0",
    "licensed under [a] [the] creative commons attribution sharealike 4 0": "cc-by-sa-4.0",
    "licensed under [a] [the] creative commons attribution 4 0": "cc-by-4.0",
    "copyright {year:3} {owner:8} all rights reserved": "all-rights-reserved",
} | _whole_texts()


@dataclass
class Automaton:
    """States are numbers; ``steps[s]`` maps a word to the following states, with None for any word."""

    label: str
    steps: list[dict[str | None, set[int]]] = field(default_factory=lambda: [{}])
    final: set[int] = field(default_factory=set)
    words: int = 0  # mandatory ones

    def length(self, words: Iterable[str], at: int) -> int:
        """The number of words in the longest match that begins at ``at``; 0 if there is none."""
        states, longest = {0}, 0
        for n, word in enumerate(islice(words, at, at + len(self.steps)), 1):
            states = {t for s in states for key in (word, None) for t in self.steps[s].get(key, ())}
            if not states:
                break
            if states & self.final:
                longest = n
        return longest


def compile_template(template: str, label: str) -> Automaton:
    """Build the automaton of a template; raises ValueError if it has no mandatory word."""
    made = Automaton(label)
    ends = {0}  # states after which the next part may begin

    def step(sources: set[int], word: str | None) -> int:
        made.steps.append({})
        for s in sources:
            made.steps[s].setdefault(word, set()).add(len(made.steps) - 1)
        return len(made.steps) - 1

    for optional, name, most, word in re.findall(r"\[([^\]]+)\]|\{(\w+):(\d+)\}|([^\s\[\]{}]+)", template):
        if optional:
            now = ends
            for x in optional.split():
                now = {step(now, x)}
            ends = ends | now
        elif name:
            now, reached = ends, set()
            for _ in range(int(most)):
                now = {step(now, None)}
                reached |= now
            ends = reached
        else:
            ends = {step(ends, word)}
            made.words += 1
    if not made.words:
        raise ValueError(f"a template needs a mandatory word: {template!r}")
    made.final = ends
    return made


def scan(documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the phrases and notices found in its whole text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often a phrase stands in
    the text, and the smallest and largest number of the word it begins at (null without
    any); ``base_labels`` and ``labels``: labels of the phrases, and of phrases and notices,
    sorted and joined by commas; ``score``: the share of the text's words that notices or
    phrases cover.  A null text counts as empty.
    """
    base = [compile_template(k, v) for k, v in phrases.items()]
    automata = base + [compile_template(k, v) for k, v in notices.items()]
    # A match can only begin where one of the first words of its template stands.
    heads: dict[int, list[int]] = {}
    for i, a in enumerate(automata):
        if None in a.steps[0]:
            raise ValueError(f"the template for {a.label} begins with a replaceable part")
        for word in a.steps[0]:
            heads.setdefault(hash_of(word), []).append(i)
    # Of these places, those remain whose second word can follow.
    pairs = {
        (hash_of(w), None if x is None else hash_of(x)) for a in automata for w, to in a.steps[0].items() for s in to for x in a.steps[s] or {None: set()}
    } | {(hash_of(w), None) for a in automata for w, to in a.steps[0].items() if to & a.final}
    any_second = np.array([w for w, x in pairs if x is None], np.uint64)
    both = np.array([w ^ (x * 3 % (1 << 64)) for w, x in pairs if x is not None], np.uint64)
    first_words = np.array(list(heads), np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            folded = Block(block.rows, LOWER[block.data], block.offsets)
            words = folded.words(WORD_BYTES)
            hashes = span_hashes(folded.data, words.starts, words.ends)
            maybe = np.flatnonzero(np.isin(hashes, first_words))
            following = hashes[np.minimum(maybe + 1, len(hashes) - 1)] if len(maybe) else hashes[:0]
            maybe = maybe[np.isin(hashes[maybe], any_second) | np.isin(hashes[maybe] ^ following * np.uint64(3), both)]
            row = np.searchsorted(words.first, maybe, "right") - 1
            n = len(folded)
            count, first, last = np.zeros(n, np.int64), [None] * n, [None] * n
            labels: list[set[str]] = [set() for _ in range(n)]
            own: list[set[str]] = [set() for _ in range(n)]
            covered = np.zeros(len(hashes) + 1, np.int64)
            word = lambda k: folded.data[words.starts[k] : words.ends[k]].tobytes().decode("utf-8", "replace")
            for at, r in zip(maybe.tolist(), row.tolist()):
                for i in heads[int(hashes[at])]:
                    if size := automata[i].length(map(word, range(at, int(words.first[r + 1]))), 0):
                        own[r].add(automata[i].label)
                        covered[at] += 1
                        covered[at + size] -= 1
                        if i < len(base):
                            labels[r].add(automata[i].label)
                            count[r] += 1
                            first[r] = at - int(words.first[r]) if first[r] is None else first[r]
                            last[r] = at - int(words.first[r])
            share = per_text_sums((np.cumsum(covered)[:-1] > 0).astype(np.int64), words.first) / np.maximum(words.counts, 1)
            join = lambda sets: pa.array([",".join(sorted(x)) for x in sets], pa.string())
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(words.counts), pa.array(count), pa.array(first, pa.int64()), pa.array(last, pa.int64()), join(labels), join(own), pa.array(share)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    own_columns = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return own_columns.mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in all stored documents."""
    return scan(load(spark, tables, "documents"))
