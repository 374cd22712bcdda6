from __future__ import annotations

import random

from tablecraft.llm import chat

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def formatted(spark, rows):
    done = chat.format_conversations(spark.createDataFrame(rows, TURNS))
    return {r["conv_id"]: r for r in done.withColumn("turns", chat.parse_turns(done["formatted"])).collect()}


def test_adjacent_turns_of_a_role_share_a_block(spark):
    # made-up turns
    rows = [(1, 2, "assistant", "b"), (1, 1, "assistant", "a"), (1, 0, "user", "q"), (1, 3, "user", None)]
    assert formatted(spark, rows)[1]["formatted"] == "### user: q</turn>\n### assistant: a<next/>b</turn>\n### user: </turn>\n"


def test_any_text_reads_back(spark):
    """Random mixtures of control strings, their codes and their parts, made up for the test."""
    rng = random.Random(3)
    parts = ["\\", "#", "###", "### ", "</turn>", "</turn>\n", "<next/>", "\\b", "\\h", "\\t", ": ", ":", "\n", "x", "é", "", "/turn>", "<"]
    mixed = lambda: "".join(rng.choices(parts, k=rng.randint(0, 9)))
    roles = ["user", "assistant", "a: b", "###", "", "\\c"]
    rows = [(c, t, rng.choice(roles), mixed()) for c in range(150) for t in range(rng.randint(1, 7))]
    found = formatted(spark, rows)
    for conv in range(150):
        turns = [r for r in rows if r[0] == conv]
        assert [(t["role"], t["text"]) for t in found[conv]["turns"]] == [(r[2], r[3]) for r in turns]
        assert "".join(s["text"] for s in found[conv]["segments"]) == found[conv]["formatted"]
        trained = [s["text"] for s in found[conv]["segments"] if s["loss"]]
        assert len(trained) == sum(r[2] == "assistant" for r in turns)


def test_missing_values_and_ties(spark):
    rows = [(None, None, None, None), (None, 0, None, "b"), (None, 0, None, "a"), (2, 0, "user", "same"), (2, 0, "user", "same")]
    found = formatted(spark, rows)
    assert [(t["role"], t["text"]) for t in found[None]["turns"]] == [("", ""), ("", "a"), ("", "b")]
    assert len(found[2]["turns"]) == 2
    assert chat.formatting_digests(spark.createDataFrame([], TURNS)).count() == 0


def test_a_long_conversation(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"t{i}") for i in range(3000)]
    assert [t["text"] for t in formatted(spark, rows)[1]["turns"]] == [r[3] for r in rows]
