import random

import pytest

from tidemark.llm.chat import format_trees, read_back, read_turns, turn_messages, write_turns

# All roles and texts below are made up for the test.
PARTS = ["<", "[", "\\", "|im_end|>", "<|im_end|>", "s>", "</s>", "/INST]", "[INST]", "<<SYS>>", "\n", "é", " ok", ""]


def test_any_text_comes_back():
    draw = random.Random(1)
    any_text = lambda: "".join(draw.choice(PARTS) for _ in range(draw.randint(0, 9)))
    for _ in range(3000):
        turns = [(draw.choice(["user", "assistant", any_text()]), any_text()) for _ in range(draw.randint(0, 4))]
        text, spans = write_turns(turns)
        assert read_turns(text) == turns
        assert len(spans) == sum(role == "assistant" for role, _ in turns)
        assert text.count("<|im_end|>") == len(turns) and "</s>" not in text and "[INST]" not in text


MESSAGE = "tree long, node long, parent long, role string, text string, score double, leaf string"


def test_best_branches_of_a_tree(spark):
    rows = [(1, 1, None, "user", "root", 0.0, ""), (1, 2, 1, "assistant", "good", 5.0, ""), (1, 3, 1, "assistant", None, 1.0, ""),
            (1, 4, 3, "user", "more", None, ""), (2, 9, 77, None, "alone", 0.0, "")]
    found = format_trees(spark.createDataFrame(rows, MESSAGE), 2).orderBy("tree", "rank").collect()
    assert [(r["tree"], r["leaf"], [t for _, t in read_turns(r["formatted"])]) for r in found] == [
        (1, 2, ["root", "good"]), (1, 4, ["root", "", "more"]), (2, 9, ["alone"])]
    assert [r["leaf"] for r in format_trees(spark.createDataFrame(rows, MESSAGE)).orderBy("tree").collect()] == [2, 9]
    with pytest.raises(ValueError):
        format_trees(spark.createDataFrame([(1, 1, 2, "", "", 0.0, ""), (1, 2, 1, "", "", 0.0, "")], MESSAGE))


def test_stored_turns(spark):
    rows = [(5, i, "user" if i % 2 else "assistant", f"text {i} </s>") for i in range(40)] + [(6, None, None, None), (6, 1, "user", "x"), (6, 1, "user", "x")]
    random.Random(2).shuffle(rows)
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r["tree"]: r["formatted"] for r in format_trees(turn_messages(conversations)).collect()}
    assert read_turns(found[5]) == [("user" if i % 2 else "assistant", f"text {i} </s>") for i in range(40)]
    assert read_turns(found[6]) == [("", ""), ("user", "x"), ("user", "x")]
    assert {r["tree"]: r["n_turns"] for r in read_back(format_trees(turn_messages(conversations))).collect()} == {5: 40, 6: 3}
    assert read_back(format_trees(turn_messages(conversations.limit(0)))).count() == 0


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Made-up turns.
    rows = [(None, 1, "user", "a"), (None, 2, "assistant", "b"), (3, 1, "user", "c")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["tree"]: read_turns(r["formatted"]) for r in format_trees(turn_messages(conversations)).collect()}
    assert found == {None: [("user", "a"), ("assistant", "b")], 3: [("user", "c")]}
