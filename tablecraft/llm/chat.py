r"""Chat formatting: conversations as one training text each, with a loss mask.

A formatted conversation is a row of blocks::

    ### user: first question</turn>
    ### assistant: an answer<next/>more of the answer</turn>

Adjacent turns of one role share a block, with ``<next/>`` between their texts.
Control strings inside texts and roles are replaced by two-character codes that
begin with a backslash, and so are backslashes, so parsing the output gives back
the exact turns.

Missing texts and roles count as empty. Turns are ordered by turn, then role and
text, so repeated turn numbers and repeated rows have one fixed order; rows
without a turn come first. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, END, NEXT = "### ", "</turn>\n", "<next/>"

# What is replaced inside texts, and its code. The backslash is first when
# escaping and last when reading back.
CODES = {"\\": "\\b", "###": "\\h", "</turn>": "\\t", "<next/>": "\\x"}


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    for plain, code in CODES.items():
        text = _replace(text, plain, code)
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for plain, code in reversed(CODES.items()):
        text = _replace(text, code, plain)
    return text


def _escape_role(role: Column) -> Column:
    return _replace(escape(role), ":", "\\c")


def _unescape_role(role: Column) -> Column:
    return unescape(_replace(role, "\\c", ":"))


def format_conversations(turns: DataFrame, train_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, segments and formatted.

    ``formatted`` is the training text. ``segments`` cuts it into consecutive pieces
    (text, loss); loss is true for the texts of ``train_role`` alone, so a trainer
    masks everything else, markers included.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    t = F.col("turns")
    # positions where a run of turns with one role begins
    starts = F.filter(F.sequence(F.lit(1), F.size(t)), lambda i: (i == 1) | (t[i - 1]["role"] != t[F.greatest(i - 2, F.lit(0))]["role"]))
    runs = ordered.withColumn("starts", starts)
    s = F.col("starts")
    merged = runs.select(
        "conv_id",
        F.transform(
            s,
            lambda at, k: F.struct(
                t[at - 1]["role"].alias("role"),
                F.transform(
                    F.slice(t, at, F.when(k + 1 < F.size(s), s[k + 1]).otherwise(F.size(t) + 1) - at), lambda x: x["text"]
                ).alias("texts"),
            ),
        ).alias("runs"),
    )

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(run: Column) -> Column:
        trained = run["role"] == train_role
        texts = F.transform(
            run["texts"],
            lambda x, k: F.array(
                piece(F.when(k == 0, F.concat(F.lit(OPEN), _escape_role(run["role"]), F.lit(": "))).otherwise(NEXT), F.lit(False)),
                piece(x, trained),
            ),
        )
        return F.concat(F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    segments = merged.select("conv_id", F.flatten(F.transform("runs", block)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda x: x["text"]), ""))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, re.escape(END)), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        colon = F.instr(block, ":")
        role = _unescape_role(block.substr(F.lit(len(OPEN) + 1), colon - len(OPEN) - 1))
        body = block.substr(colon + 2, F.length(block))
        return F.transform(F.split(body, re.escape(NEXT)), lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what reads back from the result.

    One row per conversation: the number of turns, a digest of all roles and texts,
    length and digest of the text under the loss mask, and the formatted length.
    """
    done = format_conversations(turns)
    read_back = done.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescape(x["text"])), "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
