"""Chat formatting as one string per conversation, with Spark expressions only.

A conversation's turns are collected as structs and sorted.  Neighbouring turns of
one role share a block; the block is

    ### role</role> first text</part> next text</turn>

and blocks follow each other on lines of their own.  Inside roles and texts a
backslash goes before every backslash, every # and every slash after <, so no
control string can occur there and the original comes back unchanged.

The formatted string is also kept as segments with a loss flag: only the texts
of assistant turns are trained on.

Defined results: a null text or role counts as empty; turns with equal numbers are
ordered by role, then text; repeated rows are turns of their own; rows without a
conversation id form one conversation; an empty table gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE, PART, CLOSE = "### ", "</role> ", "</part> ", "</turn>\n"
TRAINED = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#]|(?<=<)/)", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\#/])", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with ``segments`` (text, loss) and their concatenation ``formatted``."""
    empty = F.lit("")
    rows = turns.select("conv_id", F.struct(
        "turn", escaped(F.coalesce("role", empty)).alias("role"), escaped(F.coalesce("text", empty)).alias("text")).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    last = F.size("turns") - 1

    def role(i: Column) -> Column:
        return F.get("turns", i)["role"]

    def segments(turn: Column, i: Column) -> Column:
        merged = role(i - 1) == turn["role"]
        lead = F.when(F.coalesce(merged, F.lit(False)), PART).otherwise(F.concat(F.lit(OPEN), turn["role"], F.lit(ROLE)))
        ends = (i == last) | (role(i + 1) != turn["role"])
        return F.array(F.struct(lead.alias("text"), F.lit(False).alias("loss")),
                       F.struct(turn["text"].alias("text"), (turn["role"] == TRAINED).alias("loss")),
                       F.struct(F.when(ends, CLOSE).otherwise("").alias("text"), F.lit(False).alias("loss")))

    return (chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted string holds."""

    def block(text: Column) -> Column:
        halves = F.split(text, ROLE, 2)
        role = unescaped(F.regexp_replace(halves[0], f"^{OPEN}", ""))
        return F.transform(F.split(halves[1], PART, -1), lambda p: F.struct(role.alias("role"), unescaped(p).alias("text")))

    blocks = F.split(formatted, CLOSE, -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read turns and trained texts back, and digest both."""
    chats = format_conversations(turns).withColumn("read", read_turns(F.col("formatted")))
    trained = unescaped(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.withColumn("trained", trained).select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
