from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from struct import pack
from zlib import crc32

import pyarrow as pa
from tokenizers import Tokenizer

from tablecraft.llm import packing, tokens
from tablecraft.llm.tokens import WordEncoder, word_encoder
from tests.llm.conftest import sentence


def contents(plan):
    """The lengths in each sequence of a plan, and that they follow without gaps."""
    found = defaultdict(list)
    for length, first, last, sequence, per_sequence, at in plan.slots:
        for i in range(last - first):
            found[sequence + i // per_sequence].append((at + i % per_sequence * length, length))
    for pieces in found.values():
        end = 0
        for at, length in sorted(pieces):
            assert at == end
            end = at + length
    return {k: sorted(n for _, n in v) for k, v in found.items()}


def fewest(items, capacity):
    """The least number of sequences, by trying every set with the first item."""
    if not items:
        return 0
    first, rest = items[0], items[1:]
    best = len(items)
    for size in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), size):
            if first + sum(rest[i] for i in chosen) <= capacity:
                best = min(best, 1 + fewest([n for i, n in enumerate(rest) if i not in chosen], capacity))
    return best


def test_plans_hold_every_piece_once_within_the_capacity():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([1, 7, 40, 200])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 300)))
        plan = packing.plan_sequences(dict(counts), capacity)
        found = contents(plan)
        assert Counter(n for pieces in found.values() for n in pieces) == counts
        assert all(sum(pieces) <= capacity for pieces in found.values()) and len(found) == plan.sequences


def test_reduction_keeps_the_least_number_reachable():
    rng = random.Random(2)
    for _ in range(60):
        items = [rng.randint(2, 20) for _ in range(7)]
        plan = packing.Plan(dict(Counter(items)), 20)
        plan.reduce()
        rest = [n for n, c in plan.left.items() for _ in range(c)]
        assert plan.sequences + fewest(rest, 20) == fewest(items, 20)


def test_pieces_match_the_plain_tokenizer(odd_docs, odd_rows):
    path = packing.default_tokenizer()
    tokenizer, expected, capacity = Tokenizer.from_file(path), Counter(), 256
    for doc, text, *_ in odd_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            own = ids[start : start + capacity]
            expected[doc, piece, start, len(own), crc32(pack(f"<{len(own)}I", *own))] += 1
    rows = packing.pack(odd_docs, path, capacity).collect()
    assert Counter(tuple(r[:5]) for r in rows) == expected
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert ends[r["sequence_id"]] == r["offset"]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= capacity


def test_no_documents(no_docs):
    assert packing.pack(no_docs, packing.default_tokenizer()).count() == 0


def test_word_encoder_agrees_on_odd_text():
    path = packing.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        encoder, plain = WordEncoder(file.read()), Tokenizer.from_file(path)
    texts = ["", " ", "á b\ńc", "it's <|endoftext|> x<|startoftext|>y <| |>", "tab\there nbsp\x1cfs ls", "x" * 5000, "日本語 🙂🙂 ½"]
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.encode(texts) == [b"".join(i.to_bytes(4, "little") for i in ids) for ids in expected]


def test_word_encoder_forgets_and_learns_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 20)
    path = packing.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        encoder, plain = WordEncoder(file.read()), Tokenizer.from_file(path)
    rng = random.Random(9)
    for _ in range(50):
        texts = [sentence(rng, 4, "abc") for _ in range(3)]
        expected = [b"".join(i.to_bytes(4, "little") for i in plain.encode(t, add_special_tokens=False).ids) for t in texts]
        assert encoder.encode(texts) == expected and len(encoder.known) + len(encoder.older) <= 20 + 24


def test_words_before_a_stop_are_learned_once():
    path = packing.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        encoder, plain = WordEncoder(file.read()), Tokenizer.from_file(path)
    texts = ["stone stone. stone, stone", "İ. ẋ. H̱, it's. 3.5, a...b é., ÿ.'s ,. <|endoftext|>.", ""]
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.encode(texts) == [b"".join(i.to_bytes(4, "little") for i in ids) for ids in expected]
    assert [w for w in encoder.known if "stone" in w] == ["stone"]


def test_workers_forget_the_words_of_finished_tasks(spark):
    path = packing.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        definition = file.read()

    def remembered(batches):
        for batch in batches:
            encoder = word_encoder(definition)
            yield pa.RecordBatch.from_arrays([pa.array([len(encoder.known) + len(encoder.older)] * len(batch))], names=["words"])

    docs = spark.range(40).selectExpr("id AS doc_id", "concat('some words of document ', id) AS text")
    assert packing.cut_pieces(docs, path).count() == 40
    assert {r["words"] for r in spark.range(40).mapInArrow(remembered, "words BIGINT").collect()} == {0}
