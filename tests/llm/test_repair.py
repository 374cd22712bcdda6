from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tablecraft.llm import repair

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, place STRING, audit STRING"
WELL_FORMED = re.compile("(s?(ua)+)?")


def plain_repair(rows: list[tuple[str, str]]):
    """Faults, price, edits and text by trying edits in order of price and then of letters."""
    faults, seen = [], set()
    for row in rows:
        bare = row[1].strip(repair.WHITE_SPACE)
        faults.append("blank" if not bare else "duplicate" if row in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add(row)
    waiting = [(0, "", 0, ())]
    while True:
        price, edits, done, kept = heapq.heappop(waiting)
        roles = "".join(role[:1] for role, _ in kept)
        if done == len(rows) and WELL_FORMED.fullmatch(roles):
            return faults, price, edits, "\n".join(f"{role}:{text}" for role, text in kept)
        if edits.count("I") <= len(rows) + 2 and not edits.endswith("III"):
            for role in ("user", "assistant"):
                heapq.heappush(waiting, (price + 5, edits + "I", done, (*kept, (role, ""))))
        if done < len(rows):
            (role, text), fault = rows[done], faults[done]
            heapq.heappush(waiting, (price + 2, edits + "D", done + 1, kept))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                if role[:1] in ("s", "u", "a"):
                    heapq.heappush(waiting, (price + extra, edits + "K", done + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(waiting, (price + extra + 1, edits + "R", done + 1, (*kept, (new, text))))


@pytest.fixture(scope="module")
def conversations() -> list[tuple]:
    """Invented turns in every kind of disorder."""
    rng = random.Random(3)
    rows = []
    for conv in range(160):
        for turn in range(rng.randint(1, 4)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["One.", "Two!", "Three? \n", "cut off", "", " \t", None, f"Text {turn}."])
            rows.append((conv, rng.choice([turn, 2 * turn, None]), role, text, "x", "x"))
    return rows


def test_repairs_match_a_search_over_all_edits(spark, conversations):
    wanted = spark.createDataFrame([(900,), (900,), (1,)], "conv_id BIGINT")
    found = {r["conv_id"]: r for r in repair.repair_report(spark.createDataFrame(conversations, TURNS), wanted).collect()}
    assert len(found) == 161
    for conv, row in found.items():
        own = [(t, r or " ", " " if x is None else x) for c, t, r, x, *_ in conversations if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        faults, price, edits, text = plain_repair([r[1:] for r in own])
        numbers = {t for t, *_ in own if t is not None}
        initials = "".join(r[1][0] for r in own)
        assert (row["cost"], row["audit"]) == (price, edits), own
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert (row["blank"], row["duplicate"], row["truncated"]) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row["illegal"] == sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))


def test_repaired_turns_are_well_formed(spark, conversations):
    found = repair.repair_conversations(spark.createDataFrame(conversations, TURNS)).orderBy("conv_id", "turn").collect()
    for conv in {r["conv_id"] for r in found}:
        own = [r for r in found if r["conv_id"] == conv]
        assert [r["turn"] for r in own] == list(range(len(own)))
        assert WELL_FORMED.fullmatch("".join(r["role"][0] for r in own))


def test_long_conversation_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK_BITS", 3)
    rows = [(7, i, ["user", "assistant"][i % 2], f"Turn {i}.", "x", "x") for i in range(5001)]
    row = repair.repair_report(spark.createDataFrame(rows, TURNS)).first()
    assert (row["cost"], row["audit"], row["illegal"]) == (2, "K" * 5000 + "D", 0)


def test_grammar_changes_no_result():
    rng = random.Random(5)
    plain = repair.Grammar([])
    rules = repair.Grammar([("ua", chr(300)), (chr(300) * 2, chr(301)), ("UA", chr(302)), (chr(301) + "U", chr(303)), ("au", chr(304))])
    for _ in range(200):
        sequence = "".join(rng.choices("sssuuuaaaoSUA1", k=rng.randint(0, 40)))
        assert plain.cheapest(sequence) == rules.cheapest(sequence)


def test_no_turns(spark):
    assert repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0
