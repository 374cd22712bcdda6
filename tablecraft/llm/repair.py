"""Repair of the turn structure of conversations at the lowest cost.

A well-formed conversation may begin with a system turn and then alternates between user and
assistant, ending with the assistant. Turns can be kept, given another role or deleted, and
empty turns inserted, each at a price; the repair is the cheapest such list of edits, and of
equally cheap ones the first in alphabetical order.

What matters of a turn is its role and its fault, so a conversation is a short string of
symbols. Pairs of symbols that occur often are replaced by new ones, again and again (Re-Pair).
Each symbol stands for a matrix of the cheapest edits from every state to every other. Those
of the pairs follow from their parts, once for all conversations, and a conversation is the
product of the few symbols left. Edits are kept as ropes, which share the parts they have in common.

Turns are taken by number, those without one first; turns of equal number by role and text.
A missing role or text counts as one space. A turn is blank when it has nothing but white
space, a duplicate when role and text stood before, and truncated when it does not end with a
full stop, exclamation or question mark; the first of these counts. A role is known by its
first letter, and any but s, u and a never fits. Turns without conversation id are one
conversation; no turns give no edits. Other columns are ignored.

Long conversations are put in order and read as symbols in parts. Only writing or hashing
the repaired text goes through a conversation in one task, turn by turn.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.tables import saved

# Symbols by fault; each string holds the roles system, user, assistant and other.
SOUND, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "1234", "5678"
WHITE_SPACE = " \t\n\x0b\f\r"
RULE_SYMBOLS = 0x100  # code point of the first symbol that stands for a pair

RELABEL, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5  # prices; keeping a sound turn is free

ROUNDS = 8  # a symbol stands for up to 2 ** ROUNDS turns
NEW_PAIRS = 64  # most pairs looked at in a round

BLOCK_BITS = 12  # turns of a conversation read as one part: 2 ** BLOCK_BITS

# States: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

Rope = str | tuple  # text, or the two ropes that make it up
Matrix = dict[tuple[int, int], tuple[int, Rope]]  # (from, to): cheapest price and its edits


def _leaves(rope: Rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield part
        else:
            waiting += [part[1], part[0]]


def flat(rope: Rope) -> str:
    return "".join(_leaves(rope))


def _comes_first(one: Rope, other: Rope) -> bool:
    """Whether ``one`` precedes ``other``; parts that both share at one place are skipped."""
    left, right = [one], [other]
    while left and right:
        a, b = left.pop(), right.pop()
        if a is b:
            continue
        if isinstance(a, str) and isinstance(b, str):
            size = min(len(a), len(b))
            if a[:size] != b[:size]:
                return a < b
            left += [a[size:]] if len(a) > size else []
            right += [b[size:]] if len(b) > size else []
        elif isinstance(a, str):
            left.append(a)
            right += [b[1], b[0]]
        elif isinstance(b, str):
            right.append(b)
            left += [a[1], a[0]]
        else:
            left += [a[1], a[0]]
            right += [b[1], b[0]]
    return not left and bool(right)


def _keep_cheaper(matrix: Matrix, key: tuple[int, int], price: int, rope: Rope) -> None:
    known = matrix.get(key)
    if known is None or price < known[0] or price == known[0] and _comes_first(rope, known[1]):
        matrix[key] = price, rope


def joined(one: Matrix, other: Matrix) -> Matrix:
    """Cheapest edits of two stretches in a row: the min-plus product."""
    found: Matrix = {}
    for (start, middle), (price, rope) in one.items():
        for (begin, stop), (more, rest) in other.items():
            if begin == middle:
                _keep_cheaper(found, (start, stop), price + more, (rope, rest) if rope and rest else rope or rest)
    return found


def _insertions() -> Matrix:
    """Any number of inserted turns; more than three would only go round."""
    none: Matrix = {(s, s): (0, "") for s in range(4)}
    step = none | {(s, to): (INSERT, "I") for (s, role), to in NEXT.items() if role != "s"}
    return joined(joined(step, step), step)


def turn_matrix(symbol: str) -> Matrix:
    """Insertions and then one edit of the turn ``symbol``."""
    found: Matrix = {(s, s): (DELETE, "D") for s in range(4)}
    if symbol in SOUND + TRUNCATED:
        extra = KEEP_TRUNCATED if symbol in TRUNCATED else 0
        for (state, role), to in NEXT.items():
            if role == symbol.lower():
                _keep_cheaper(found, (state, to), extra, "K")
            elif role != "s":
                _keep_cheaper(found, (state, to), RELABEL + extra, "R")
    return joined(_insertions(), found)


class Grammar:
    """Rules (pair, symbol), each with its matrix, in the order in which they are applied."""

    def __init__(self, rules: list[tuple[str, str]]) -> None:
        self.rules = rules
        self.matrices = {s: turn_matrix(s) for s in SOUND + TRUNCATED + BLANK + DUPLICATE}
        for pair, symbol in rules:
            self.matrices[symbol] = joined(self.matrices[pair[0]], self.matrices[pair[1]])

    def compressed(self, sequence: str) -> str:
        for pair, symbol in self.rules:
            sequence = sequence.replace(pair, symbol)
        return sequence

    def cheapest(self, sequence: str) -> tuple[int, str]:
        """Price and edits of the repair of a whole conversation."""
        parts = [self.matrices[s] for s in self.compressed(sequence)] + [_insertions()]
        while len(parts) > 1:
            parts = [joined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        whole: Matrix = {}
        for end in (START, ASSISTANT):
            if (START, end) in parts[0]:
                _keep_cheaper(whole, (START, START), *parts[0][START, end])
        price, rope = whole[START, START]
        return price, flat(rope)


def _count_pairs(rules: list[tuple[str, str]]):
    def counts(batches):
        grammar, total = Grammar(rules), Counter()
        for batch in batches:
            for sequence in batch.column("sequence").to_pylist():
                short = grammar.compressed(sequence)
                total.update(map("".join, zip(short, short[1:])))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["pair", "n"])

    return counts


def learn_grammar(sequences: DataFrame) -> Grammar:
    """Rules for the most frequent pairs of all distinct ``sequences``.

    A round takes pairs that have no symbol in common, so that none undoes another's. The
    grammar only saves work: results are the same with any.
    """
    rules: list[tuple[str, str]] = []
    for _ in range(ROUNDS):
        pairs = sequences.mapInArrow(_count_pairs(rules), "pair STRING, n BIGINT").groupBy("pair").agg(F.sum("n").alias("n"))
        taken: set[str] = set()
        for row in pairs.where("n > 1").orderBy(F.desc("n"), "pair").limit(NEW_PAIRS).collect():
            if taken.isdisjoint(row["pair"]):
                taken.update(row["pair"])
                rules.append((row["pair"], chr(RULE_SYMBOLS + len(rules))))
        if not taken:
            break
    return Grammar(rules)


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns with ``place``, which rises with conversation and turn, written once.

    The sort spreads a conversation of any length over many tasks; the last column parts equal turns.
    """
    known = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "tie"]
    sorted_turns = known.withColumn("tie", F.monotonically_increasing_id()).orderBy(*order).drop("tie")
    return saved(sorted_turns.withColumn("place", F.monotonically_increasing_id()), "turns")


def _symbol(repeated: Column) -> Column:
    """The symbol of a turn by its role's initial, its last character and whether it stood before."""
    role = F.when(F.col("initial").isin("s", "u", "a"), F.instr(F.lit(SOUND), F.col("initial"))).otherwise(4)
    fault = F.when(F.col("last") == "", BLANK).when(repeated, DUPLICATE)
    return F.substring(fault.when(F.col("last").isin(".", "!", "?"), SOUND).otherwise(TRUNCATED), role, F.lit(1))


def _joined_in_order(order: str, value: str) -> Column:
    rows = F.array_sort(F.collect_list(F.struct(order, value)))
    return F.array_join(F.transform(rows, lambda r: r[value]), "")


def _sequences(ordered: DataFrame) -> DataFrame:
    """(conv_id, sequence): the symbols of each conversation's turns in order."""
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1).alias("last")
    first_places = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    told = ordered.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), last)
    told = told.join(first_places.select("place", F.lit(True).alias("first")), "place", "left")
    told = told.select("conv_id", "place", _symbol(F.col("first").isNull()).alias("symbol"))
    blocks = told.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(_joined_in_order("place", "symbol").alias("part"))
    return blocks.groupBy("conv_id").agg(_joined_in_order("block", "part").alias("sequence"))


def _with_edits(grammar: Grammar):
    def edits(batches):
        cheapest = lru_cache(maxsize=100_000)(grammar.cheapest)
        for batch in batches:
            prices, audits = zip(*[cheapest(s) for s in batch.column("sequence").to_pylist()]) if len(batch) else ((), ())
            columns = [*batch.columns, pa.array(prices, pa.int64()), pa.array(audits, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "sequence", "cost", "audit"])

    return edits


def _read_through(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's sequence and edits, followed by its turns in order."""
    ordered = _ordered(turns)
    sequences = _sequences(ordered)
    if conversations is not None:
        empty = conversations.select("conv_id", F.lit("").alias("sequence"))
        sequences = sequences.union(empty).groupBy("conv_id").agg(F.max("sequence").alias("sequence"))
    sequences = saved(sequences, "sequences")
    grammar = learn_grammar(sequences.select("sequence").distinct())
    heads = sequences.mapInArrow(_with_edits(grammar), "conv_id BIGINT, sequence STRING, cost BIGINT, audit STRING")
    heads = heads.withColumn("place", F.lit(-1).cast("long"))
    rows = heads.unionByName(ordered, allowMissingColumns=True).select("conv_id", "place", "sequence", "cost", "audit", "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")


def _each_conversation(batches) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """(conv_id, sequence, cost, audit) and the (turn, role, text) rows of each conversation."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, group in groupby(rows, key=lambda r: r[0]):
        head = next(group)
        yield (conv_id, *head[2:5]), (r[5:] for r in group)


def repaired(audit: str, turns: Iterable[tuple]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the turns that the edits leave."""
    state, turns = START, iter(turns)
    for edit in audit:
        role, text = ("assistant" if state == USER else "user"), ""
        if edit != "I":
            _, old_role, text = next(turns)
            role = old_role if edit == "K" else role
        if edit != "D":
            state = NEXT[state, role[0]]
            yield edit, role, text


def _write_turns(batches):
    names, waiting, size = ["conv_id", "turn", "role", "text", "edit"], [], 0
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), *[pa.string()] * 3))], names)
    for (conv_id, _, _, audit), turns in _each_conversation(batches):
        for number, (edit, role, text) in enumerate(repaired(audit, turns)):
            waiting.append((conv_id, number, role, text, edit))
            size += 100 + len(text)
            if size > 1 << 22:
                yield pack(waiting)
                waiting, size = [], 0
    if waiting:
        yield pack(waiting)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns, numbered from 0, and how each came about: (K)ept, (R)elabelled or (I)nserted."""
    return _read_through(turns, None).mapInArrow(_write_turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING, edit STRING")


def _digest(batches):
    names, waiting = ["conv_id", "sequence", "gaps", "cost", "audit", "repaired_sha256"], []
    pack = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))], names
    )
    for (conv_id, sequence, cost, audit), turns in _each_conversation(batches):
        numbers = {"first": None, "last": None, "distinct": 0}

        def noted():
            for turn in turns:
                if turn[0] is not None and turn[0] != numbers["last"]:  # turns come by number
                    numbers["first"] = turn[0] if numbers["first"] is None else numbers["first"]
                    numbers.update(last=turn[0], distinct=numbers["distinct"] + 1)
                yield turn

        digest, between = hashlib.sha256(), ""
        for _, role, text in repaired(audit, noted()):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        gaps = numbers["last"] - numbers["first"] + 1 - numbers["distinct"] if numbers["distinct"] else 0
        waiting.append((conv_id, sequence, gaps, cost, audit, digest.hexdigest()))
        if len(waiting) == 10_000:
            yield pack(waiting)
            waiting = []
    if waiting:
        yield pack(waiting)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair and a digest of the repaired text.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose roles can't follow
    each other. Ids of ``conversations`` are listed even where they have no turns.
    """
    told = _read_through(turns, conversations).mapInArrow(
        _digest, "conv_id BIGINT, sequence STRING, gaps BIGINT, cost BIGINT, audit STRING, repaired_sha256 STRING"
    )
    count = lambda symbols: F.regexp_count("sequence", F.lit(f"[{symbols}]")).cast("long")
    roles = F.translate("sequence", TRUNCATED + BLANK + DUPLICATE, 3 * SOUND)
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return told.select(
        "conv_id",
        "gaps",
        count(BLANK).alias("blank"),
        count(DUPLICATE).alias("duplicate"),
        count(TRUNCATED).alias("truncated"),
        (F.greatest(F.length("sequence") - 1, F.lit(0)) - legal).cast("long").alias("illegal"),
        "cost",
        "audit",
        "repaired_sha256",
    )
