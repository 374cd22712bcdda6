"""Packing documents into training sequences of a fixed length.

A document is its token ids and a closing id 0. Only documents longer than a sequence are
cut. Since lengths are whole numbers up to the sequence length, the whole corpus is
described by how many pieces have each length; that small table is packed on the driver:

1. Dominance reduction: a set of pieces that fits one sequence and provably can replace
   whatever else would go with its longest piece is fixed for good, as often as it occurs.
2. The pieces left over go, longest first, where they leave the least room.

The plan says which ranks of each length go where; pieces find their place in it by
their rank, which adds up from counts per written partition.

Missing and empty texts are one token long. Repeated documents are packed each. Columns
other than doc_id and text are ignored.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.tables import read, saved
from tablecraft.llm.tokens import in_groups, word_encoder

SEQUENCE = 2048
PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, part INT, nth BIGINT"
SLOTS = "length BIGINT, first BIGINT, last BIGINT, sequence BIGINT, per_sequence BIGINT, at BIGINT"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE) -> DataFrame:
    """Tokenised documents cut into pieces of at most ``capacity`` ids.

    ``nth`` counts the pieces of one length in partition ``part``, from 0.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches):
        encoder, part, seen = word_encoder(definition), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            ids = iter(batch.column("doc_id").to_pylist())
            texts = (t.as_py() or "" for t in batch.column("text"))
            for group in in_groups(texts):
                rows = []
                for tokens in encoder.encode(group):
                    doc, tokens = next(ids), tokens + bytes(4)
                    for piece, start in enumerate(range(0, len(tokens), 4 * capacity)):
                        own = tokens[start : start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc, piece, start // 4, length, crc32(own), part, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ARROW)], names=NAMES)
        encoder.forget()  # the worker process lives on and runs other steps

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


NAMES = [c.split(" ")[0] for c in PIECES.split(", ")]
ARROW = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


class Plan:
    """Which ranks of each length go to which sequences."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.capacity = capacity
        self.ranks: Counter = Counter()
        self.slots: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0

    def place(self, length: int, number: int, sequence: int, per_sequence: int, at: int) -> None:
        """``number`` pieces into sequences from ``sequence`` on, ``per_sequence`` each, from position ``at``."""
        first = self.ranks[length]
        self.slots.append((length, first, first + number, sequence, per_sequence, at))
        self.ranks[length] += number
        self.left[length] -= number
        if not self.left[length]:
            del self.left[length]

    def reduce(self) -> None:
        """Fix the sets that dominate all others with the same longest piece."""
        changed = True
        while changed:
            changed = False
            sizes = sorted(self.left)
            for longest in sizes[::-1]:
                while longest in self.left and (partner := self._dominating(longest, sizes)) is not None:
                    changed = True
                    pairs = self.left[longest]
                    if partner == longest:
                        pairs //= 2
                        self.place(longest, 2 * pairs, self.sequences, 2, 0)
                    else:
                        if partner:
                            pairs = min(pairs, self.left[partner])
                            self.place(partner, pairs, self.sequences, 1, longest)
                        self.place(longest, pairs, self.sequences, 1, 0)
                    self.sequences += pairs
                    sizes = sorted(self.left)

    def _dominating(self, longest: int, sizes: list[int]) -> int | None:
        """The one piece to put with ``longest``, 0 for none, None where it isn't certain."""
        room = self.capacity - longest
        spare = lambda n: self.left[n] - (n == longest)
        fitting = [n for n in sizes[: bisect_left(sizes, room + 1)] if spare(n)]
        if not fitting:
            return 0
        # whatever else fits would also fit in the place of this piece
        smallest_two = 2 * fitting[0] if spare(fitting[0]) > 1 else sum(fitting[:2]) if len(fitting) > 1 else room + 1
        return fitting[-1] if fitting[-1] == room or smallest_two > room else None

    def best_fit(self) -> None:
        """Put the rest, longest first, where it leaves the least room."""
        open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, number)
        rooms: list[int] = []

        def add(room: int, first: int, number: int) -> None:
            if room and number:
                if not open_by_room[room]:
                    insort(rooms, room)
                open_by_room[room].append((first, number))

        for length in sorted(self.left, reverse=True):
            while length in self.left:
                where = bisect_left(rooms, length)
                if where < len(rooms):
                    room = rooms[where]
                    first, number = open_by_room[room].pop()
                    if not open_by_room[room]:
                        del rooms[where]
                else:
                    room, first = self.capacity, self.sequences
                    number = -(-self.left[length] // (self.capacity // length))
                    self.sequences += number
                each, at = room // length, self.capacity - room
                full = min(number, self.left[length] // each)
                if full:
                    self.place(length, full * each, first, each, at)
                    add(room - each * length, first, full)
                rest = self.left.get(length, 0) if full < number else 0
                if rest:
                    self.place(length, rest, first + full, rest, at)
                    add(room - rest * length, first + full, 1)
                add(room, first + full + bool(rest), number - full - bool(rest))


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE) -> Plan:
    """Pack ``counts`` pieces of each length into as few sequences as possible."""
    plan = Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE) -> DataFrame:
    """One row per piece of ``docs`` with its sequence and its place there."""
    pieces = saved(cut_pieces(docs, tokenizer, capacity), "pieces")
    per_part = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # a row per length
    # a plan has a few slots per length, whatever the size of the corpus
    slots = docs.sparkSession.createDataFrame(plan_sequences(counts, capacity).slots, SLOTS)
    ranked = pieces.join(starts, ["length", "part"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    in_slot = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & (in_slot >= 0) & (F.col("rank") < F.col("last")))
    return placed.select(
        "doc_id",
        "piece",
        "start",
        ranked["length"],
        "ids_crc32",
        (F.col("sequence") + F.floor(in_slot / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("at") + in_slot % F.col("per_sequence") * ranked["length"]).alias("offset"),
    )


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the documents of ``folder``; ``tokenizer`` defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    return pack(read(spark, folder, "documents"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
