import re

import pytest

from tidemark.llm.licenses import NOTICES, PHRASES, compile_template, scan

TEXTS = [
    None,
    "",
    "CC BY cc-by\nCC\tBY.",
    "All rights reserved. All rights  Reserved!",
    "general public licenses, General Public License",
    "all all rights reserved",
    "ccc by",
    "Licensed under the Apache License, Version 2.0.",
    "Licensed under Apache License 2.0",
    "Licensed under the Apache Licence, Version 2.0.",
    "This work is licensed under the GNU General Public License, version 3.",
    "Copyright (c) 2024 The Tide Company. All rights reserved.",
    "Released under the MIT License.",
    "général cc by é",
    "filler " * 30_000 + "cc by",
]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_match_a_plain_search(spark):
    rows = [(i, t, "taken") for i, t in enumerate(TEXTS)]
    found = {r["doc_id"]: r for r in scan(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()}
    assert len(found) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        assert tuple(found[i][1:6]) == plain(t)
        assert 0 <= found[i]["score"] <= 1
    own = {i: set(r["labels"].split(",")) for i, r in found.items()}
    assert "apache-2.0" in own[7] & own[8] and "apache-2.0" not in own[9]
    assert own[10] == {"gpl", "gpl-3.0"} and own[11] == {"reserved", "all-rights-reserved"} and own[12] == {"mit"}


def test_templates_accept_optional_and_replaceable_wording():
    a = compile_template("made by {name:2} [and friends] in [the] spring", "x")
    match = lambda text: a.length(text.split(), 0)
    assert match("made by ann in spring") == 5
    assert match("made by ann lee and friends in the spring 2024") == 9
    assert not match("made by in spring")
    assert not match("made by ann lee may in spring")
    assert not match("made by ann and friend in spring") and not match("made by ann in summer")
    with pytest.raises(ValueError):
        compile_template("[only] {x:2}", "x")


def test_empty_table(spark):
    assert scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_labels_need_the_whole_wording(spark):
    fill = lambda template: re.sub(r"\{\w+:\d+\}", "The Tide Company", re.sub(r"\[[^\]]+\] ?", "", template))
    whole = [(fill(t), label) for t, label in NOTICES.items() if len(t.split()) > 100]
    assert {label for _, label in whole} == {"mit", "bsd", "apache-2.0", "gpl-2.0", "gpl-3.0"}
    rows = []
    for text, label in whole:
        words = text.split()
        # Altered for the test: a word more where none is replaceable, and one word less at the end.
        rows += [(text, label), (" ".join([*words[:40], "never", *words[40:]]), ""), (" ".join(words[:-1]), "")]
    grant = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"
    rows += [(grant, "gpl-3.0"), ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by-4.0"),
             ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa-4.0")]
    found = scan(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")).collect()
    own = {r["doc_id"]: set(r["labels"].split(",")) - {"gpl", "cc-by", "reserved", ""} for r in found}
    assert [own[i] for i in range(len(rows))] == [{label} - {""} for _, label in rows]
