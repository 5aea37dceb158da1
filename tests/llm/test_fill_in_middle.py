import hashlib
import random
import re

from tidemark.llm.fill_in_middle import arrange, rebuild, restore, transform

SCHEMA = "doc_id long, text string, form string, output int"


def plain_cut(doc_id, text, moved_percent, spm_percent):
    """The same by slicing strings."""
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= moved_percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < spm_percent:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sample_rows():
    """Made-up texts, with pieces of sentinels in them."""
    draw = random.Random(4)
    parts = ["\n", "\n", "one ", "é", "😀", "\r", "<", "P>", "<S", ">", "M"]
    texts = [None, "", "\n", "\n\n", "no break", "a\nb", "a\nb\n", "has <M> inside\n", "line\n" * 5000, "<\n<\n<\n"]
    texts += ["".join(draw.choice(parts) for _ in range(draw.randint(1, 30))) for _ in range(150)]
    return [(i, t, "taken", 1) for i, t in enumerate(texts)] + [(None, "a\nb\nc", "", 1), (3, "a\nb\nc", "", 1), (3, "a\nb\nc", "", 1)]


def test_outputs_match_plain_slicing_and_restore_the_text(spark):
    rows = sample_rows()
    for moved, spm in ((100, 50), (40, 0)):
        found = restore(transform(spark.createDataFrame(rows, SCHEMA).repartition(3), 7, moved, spm)).collect()
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        want = [(i, *cut, sha(cut[-1]), t or "", sha(t or "")) for i, t, *_ in rows for cut in [plain_cut(i, t, moved, spm)]]
        assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert {r["form"] for r in found} == {"plain", "psm"}


def test_every_cut_of_a_text_can_be_undone():
    text = "ab<S\n>é<".encode()
    for form in ("plain", "psm", "spm"):
        for start in range(len(text) + 1):
            for end in range(start, len(text) + 1):
                output = bytes(arrange(memoryview(text), form, start, end))
                assert bytes(rebuild(memoryview(output), form)) == text


def test_empty_table(spark):
    assert restore(transform(spark.createDataFrame([], SCHEMA)), with_text=False).count() == 0
