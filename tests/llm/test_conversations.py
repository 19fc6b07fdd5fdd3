"""All turns here are made up for the tests."""

import random
from collections import defaultdict

import pytest

from fianchetto.llm import chat_format, conversation_repair as repair
from fianchetto.llm.prefix_trie import prefix_trie
from fianchetto.llm.turns import placed

SCHEMA = "conv_id long, turn long, role string, text string, place string"
ODD = [(1, 0, "user", "Hi.", "x"), (1, 0, "user", "Hi.", "x"), (1, None, None, None, None), (2, 3, "assistant", "", ""), (None, 0, "user", "lost", None)]
MARKS = [mark for pair in chat_format.MARKS.values() for mark in pair] + list(chat_format.NAMED)


def test_rendered_turns_read_back():
    rng = random.Random(3)
    parts = [*MARKS, chat_format.ESCAPE, "<", "[", "/", "s>", "INST]", "a", "\n", " "]
    rendered, turns = [], []
    for k in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(8)))
        role = rng.choice(["user", "assistant", "system", "tool", "", text])
        turns.append((role, text))
        rendered.append(chat_format.render(role, text))
        body = rendered[-1] if k % 100 == 0 else ""
        assert sum(body.count(mark) for mark in MARKS) in (0, 2, 3)
    assert [turn[:2] for turn in chat_format.parse("".join(rendered))] == turns
    assert chat_format.render("user", "plain < text") == "[INST]plain < text[/INST]"
    with pytest.raises(ValueError, match="no turn at character 14"):
        chat_format.parse("[INST]a[/INST]b<s>c</s>")


def test_formatted_turns_of_odd_rows(spark):
    formatted = chat_format.formatted_turns(spark.createDataFrame(ODD, SCHEMA))
    found = {row["conv_id"]: row for row in chat_format.formatted_digests(formatted).collect()}
    assert {conv: row["n_turns"] for conv, row in found.items()} == {1: 3, 2: 1} and found[1]["loss_chars"] == 0
    assert chat_format.formatted_turns(spark.createDataFrame([], SCHEMA)).collect() == []


def test_places_across_tasks(spark):
    rng = random.Random(4)
    rows = [(conv, rng.randrange(10**6), rng.randrange(-9, 9)) for conv in [5] * 3000 + list(range(40))]
    found = placed(spark.createDataFrame(rows, "conv_id long, turn long, mark long").repartition(7), ["turn", "mark"], ("mark",)).collect()
    by_conv = defaultdict(list)
    for row in sorted(rows):
        by_conv[row[0]].append(row)
    for row in found:
        before = by_conv[row["conv_id"]][:row["place"] + 1]
        total = 0
        for _, _, mark in before:
            total ^= mark
        assert before[-1] == tuple(row)[:3] and row["mark_so_far"] == total
    assert len(found) == len(rows)


def test_repair_of_short_and_odd_conversations(spark):
    turns = [(3, 0, "assistant", "Hello.", None), (3, 1, "user", "Why", None), (3, 2, "user", "Why?", None),
             (4, 5, "system", "Be kind.", None), (4, 9, "tool", "42.", None),
             (5, 0, "system", "Be kind.", None), (5, 1, "assistant", "Yes.", None), *ODD]
    turns = spark.createDataFrame(turns, SCHEMA)
    plans = repair.repair_plans(turns)
    assert {row["conv_id"]: tuple(row)[2:] for row in plans.collect()} == {
        1: (0, 1, 1, 0, 2, 6, "DDD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 1, 1, 4, "RDR"), 4: (3, 0, 0, 0, 1, 2, "RR"), 5: (0, 0, 0, 0, 1, 1, "RK")}
    found = defaultdict(list)
    for row in repair.repaired_turns(turns, plans).collect():
        found[row["conv_id"]].append((row["role"], row["text"]))
    assert found == {3: [("user", "Hello."), ("assistant", "Why?")], 4: [("user", "Be kind."), ("assistant", "42.")],
                     5: [("user", "Be kind."), ("assistant", "Yes.")]}
    assert repair.repair_plans(turns.limit(0)).collect() == []


def test_long_conversations_are_repaired_as_a_whole(spark):
    rng = random.Random(5)
    codes = rng.choices("suaSUA-", weights=[1, 9, 9, 0, 2, 2, 1], k=repair.BLOCK * repair.JOINED + 700)
    roles = {"s": "system", "u": "user", "a": "assistant", "-": "tool"}
    turns = [(7, k, roles[code.lower()], f"{k}{'' if code.isupper() else '.'}", None) for k, code in enumerate(codes)]
    turns += [(8, k, "user", f"{k}.", None) for k in range(3)]
    found = {row["conv_id"]: (row["cost"], row["audit"]) for row in repair.repair_plans(spark.createDataFrame(turns, SCHEMA)).collect()}
    whole = repair.lightest([repair.EDITS[code] for code in codes], repair.START, repair.INSERTS, repair.GOALS)
    assert found == {7: next(iter(whole.values())), 8: (3, "DKR")}


def test_trie_of_deep_and_odd_conversations(spark):
    def turns(conv, texts):
        return [(conv, k, "user", text, None) for k, text in enumerate(texts)]

    long = [f"turn {k}" for k in range(300)]
    rows = turns(10, long) + turns(11, long[:290] + ["other"]) + turns(12, long[:17]) + turns(13, ["a b c"]) + turns(14, ["a b c"])
    ids = spark.createDataFrame([(15,), (None,), (10,)], "conv_id long")
    found = {(row["depth"], row["conv_id"]): tuple(row)[2:7] for row in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert len(found) == 1 + 300 + 1 + 1
    saved = 2 * (290 + 17)
    assert found[0, 10] == (None, 6, 2, 3, saved + 3) and found[1, 13] == (10, 2, 0, 1, 3)
    assert found[17, 10] == (10, 3, 1, 2, saved - 16 * 4) and found[16, 10] == (10, 3, 1, 2, saved - 15 * 4)
    assert found[290, 10] == (10, 2, 2, 2, 2) and found[291, 11] == (10, 1, 0, 1, 0) and found[291, 10] == (10, 1, 1, 1, 0)
    odd = {(row["depth"], row["conv_id"]): row["n_convs"] for row in prefix_trie(spark.createDataFrame(ODD, SCHEMA)).collect()}
    assert odd == {(0, 1): 2, (1, 1): 1, (2, 1): 1, (3, 1): 1, (1, 2): 1}
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
