import math
import random
from collections import Counter, defaultdict

from tidemark.llm.perplexity import classify, fit, score

SCHEMA = "doc_id long, text string, lang string, perplexity string"


def grams_of(text, order):
    words = text.split()
    marked = ["<s>"] * (order - 1) + words + ["</s>"]
    return [tuple(marked[i : i + order]) for i in range(len(words) + 1)] if words else []


def plain_model(texts, order):
    """Interpolated modified Kneser-Ney by its definition: the chance of a word behind others."""
    counts = [Counter() for _ in range(order + 1)]
    for text in texts:
        counts[order].update(grams_of(text, order))
    for k in range(order - 1, 0, -1):
        counts[k].update(g[1:] for g in counts[k + 1])
    discounts, followers = {}, defaultdict(list)
    for k in range(1, order + 1):
        n1, n2, n3, n4 = (sum(v == i for v in counts[k].values()) for i in (1, 2, 3, 4))
        if n1 and n2 and n3:
            y = n1 / (n1 + 2 * n2)
            discounts[k] = [min(max(i - (i + 1) * y * b / a, 0.1), i - 0.05) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        else:
            discounts[k] = [0.5, 0.75, 0.75]
        for g, n in counts[k].items():
            followers[g[:-1], k].append(n)

    def chance(gram):
        k = len(gram)
        if not k:
            return 1 / (len(counts[1]) + 1)
        own = followers.get((gram[:-1], k))
        if not own:
            return chance(gram[1:])
        take = lambda n: discounts[k][min(n, 3) - 1]
        n = counts[k][gram]
        return (n - take(n) if n else 0) / sum(own) + sum(map(take, own)) / sum(own) * chance(gram[1:])

    return chance


def prose(draw):
    return " ".join(draw.choice(["the", "sea", "wind", "and", "harbour", "of", "ships", "élan"]) for _ in range(draw.randint(5, 60))).capitalize() + "."


def test_perplexities_follow_the_definition(spark):
    draw = random.Random(3)
    texts = [prose(draw) for _ in range(40)]
    odd = ["The sea", "a", "NOISE!! 12 | #", "  two  \n blanks ", "Ω", "the sea and the wind of the sea", "wind " * 14_000, "x" * 70_000, " \n", "", None]
    for order in (3, 2, 1):
        model = fit(spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string"), order)
        chance = plain_model(texts, order)
        words = {w for t in texts for w in t.split()} | {"</s>", "never seen"}
        for context in (("the", "sea"), ("<s>", "<s>"), ("never", "seen")):
            assert math.isclose(sum(chance((*context[3 - order :], w)) for w in words), 1)
        found = {r["doc_id"]: r["perplexity"] for r in score(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), model, ()).collect()}
        assert len(found) == len(odd)
        for i, text in enumerate(odd):
            logs = [math.log(chance(g)) for g in grams_of(text or "", order)]
            assert math.isclose(found[i], math.exp(-sum(logs) / len(logs)), rel_tol=1e-4) if logs else found[i] is None


def test_known_words_in_senseless_order_are_unlikely(spark):
    draw = random.Random(11)
    lines = ["the wind rose over the harbour", "ships left the harbour before noon", "the sea was calm and the ships came in"]
    documents = [(i, " ".join(draw.choice(lines) for _ in range(6)), "en", "") for i in range(60)]
    documents += [(100, " ".join(sorted(documents[0][1].split())), "en", ""), (101, "harbour " * 30, "en", "")]
    found = classify(spark.createDataFrame(documents, SCHEMA), spark.range(40).withColumnRenamed("id", "doc_id")).where("NOT kept")
    assert {100, 101} <= {r["doc_id"] for r in found.collect()}


def test_noise_is_rejected_in_each_language(spark):
    draw = random.Random(5)
    rows = [(i, prose(draw), draw.choice(["en", "fr", None]), "") for i in range(120)]
    rows += [(200, "THE!! SEA!! AND!! WIND!!", "en", ""), (201, "the&&& sea*** and### wind%%%", "xx", ""), (202, None, "en", ""), (203, "", None, "")]
    documents = spark.createDataFrame(rows, SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in (*range(80), 5, 999)], "doc_id long")
    found = {r["doc_id"]: r["kept"] for r in classify(documents, trusted).collect()}
    assert all(found[i] for i in range(120)) and not any(found[i] for i in range(200, 204))
    assert classify(documents, trusted.limit(0), 2).where("kept").count() == 122
    assert classify(documents.limit(0), trusted, 2).count() == 0


def test_thresholds_are_the_quantile_of_held_out_trusted_texts(spark):
    draw = random.Random(7)
    documents = spark.createDataFrame([(i, prose(draw), "en", "") for i in range(400)], SCHEMA)
    found = classify(documents, documents.where("doc_id < 200").select("doc_id"), quantile=0.8).toPandas()
    unseen = found[found.doc_id >= 200]
    assert 0.7 < unseen.kept.mean() < 0.9
