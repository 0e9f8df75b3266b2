"""Cheapest repair of conversations whose turns are missing, damaged or out of turn.

A repaired conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn.  A turn can be kept (0), given the role user or assistant (1)
or deleted (2); an empty user or assistant turn can be inserted anywhere (5).  Blank and
repeated turns must be deleted, and a truncated turn that stays costs 5 more.

Every turn becomes a symbol of its role and fault.  Conversations repeat the same few
patterns, so their symbols are compressed with a grammar: the pairs of neighbours that
occur most often in the whole table get a symbol of their own, again and again
(Re-Pair).  Each rule has one min-plus matrix: for every state before and after its
turns, the least cost and the edits that reach it, kept as a rope that shares the edits
of the rules below.  All conversations use these matrices, and the result does not
depend on which rules there are.

Defined results: a null role or text counts as one space; turns are ordered by number,
null first, then role and text; of equally cheap repairs the one whose edits' initials
sort first is taken; repeated rows are turns of their own; a conversation's turns must
fit a task; other columns are ignored; an empty table gives no row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipwise.session import cut_lineage, output_dir

#: Roles by initial; turns of a repaired conversation after an optional system turn.
ROLES = {"u": "user", "a": "assistant"}
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES, WHOLE = range(4), (0, 3)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Characters that end a whole turn.
FULL_STOPS = ".!?"
#: Most rules of a grammar; new rules must shorten the table to this share.
RULES, SHORTER = 1024, 0.98
#: The first symbol of a rule; turns have the symbols below.
FIRST_RULE = 0x100

#: A rope is a string, or two ropes one after the other.
Rope = str | tuple
#: A matrix: (state before, state after) -> (cost, edits).
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def text_of(rope: Rope) -> str:
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left.extend(reversed(part))
    return "".join(parts)


def first_of(a: Rope, b: Rope) -> Rope:
    """The rope that sorts first; parts that both share are skipped unread."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return a if x < y else b
            x, y = x[n:], y[n:]
        for part, rest in ((x, left), (y, right)):
            if part:
                rest.extend(reversed(part) if isinstance(part, tuple) else [part])
    return b if left else a


def joined(a: Matrix, b: Matrix) -> Matrix:
    """The min-plus product: least cost over all states between, ties by the edits' order."""
    best: Matrix = {}
    for (start, middle), (cost, edits) in a.items():
        for end in STATES:
            if (middle, end) not in b:
                continue
            more, then = b[middle, end]
            total, rope = cost + more, then if edits == "" else edits if then == "" else (edits, then)
            old = best.get((start, end))
            if old is None or total < old[0]:
                best[start, end] = total, rope
            elif total == old[0]:
                best[start, end] = total, first_of(old[1], rope)
    return best


def insertions() -> Matrix:
    """The fewest inserted turns between any two states."""
    one = {(state, end): (INSERT, "I") for (state, role), end in NEXT.items() if role in ROLES}
    best = {(state, state): (0, "") for state in STATES}
    for _ in STATES:
        best = joined(best, one | {(state, state): (0, "") for state in STATES})
    return best


INSERTED = insertions()


def turn_matrix(symbol: str) -> Matrix:
    """Edits of one turn, after any insertions; ``symbol`` as :func:`symbols` gives it."""
    edits: Matrix = {(state, state): (DELETE, "D") for state in STATES}
    if symbol != "x":
        extra = CUT_OFF if symbol.isupper() else 0
        for (state, role), end in NEXT.items():
            if role == symbol.lower():
                edits[state, end] = extra, "K"
            elif role in ROLES:
                edits[state, end] = extra + REROLE, "R"
    return joined(INSERTED, edits)


def symbols(turns: list[tuple[str, str]]) -> tuple[str, Counter]:
    """A symbol per turn, and how many turns have each fault.

    ``x``: blank or repeated; else the role's initial, or ``o`` for a role that no
    repaired conversation has, in upper case if the text is truncated.
    """
    seen, found, faults = set(), [], Counter()
    for role, text in turns:
        stripped = text.rstrip(" \t\n\v\f\r")
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in FULL_STOPS else None
        seen.add((role, text))
        faults[fault] += 1
        found.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    initials = [role[:1] for role, _ in turns]
    faults["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return "".join(found), faults


class Grammar:
    """Rules that put one symbol for two neighbours, in the order in which they apply."""

    def __init__(self):
        self.rules: list[str] = []

    def compressed(self, text: str) -> str:
        for i, pair in enumerate(self.rules):
            text = text.replace(pair, chr(FIRST_RULE + i))
        return text

    def matrices(self) -> dict[str, Matrix]:
        """One matrix per symbol, each rule's from the two below it."""
        found = {symbol: turn_matrix(symbol) for symbol in "xsuaoSUAO"}
        for i, (left, right) in enumerate(self.rules):
            found[chr(FIRST_RULE + i)] = joined(found[left], found[right])
        return found


def learned_grammar(patterns: DataFrame) -> Grammar:
    """Re-Pair over ``pattern`` (symbols) and ``n`` (conversations that have it).

    Each pass counts the pairs of neighbours in all patterns and replaces the most
    frequent ones that cannot overlap.  It ends when the last pass made the table hardly
    shorter or the grammar is full.  There are never more kinds of pairs than the square
    of the number of symbols, and only the most frequent reach the driver.
    """
    grammar, length = Grammar(), None

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for pattern, n in zip(batch.column("pattern").to_pylist(), batch.column("n").to_pylist()):
                text = grammar.compressed(pattern)
                counts[""] += n * len(text)
                for pair, times in Counter(map("".join, zip(text, text[1:]))).items():
                    counts[pair] += n * times
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["pair", "n"])

    while len(grammar.rules) < RULES:
        counted = patterns.mapInArrow(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
        rows = counted.orderBy(F.col("pair") != "", F.desc("n"), "pair").limit(RULES - len(grammar.rules) + 1).collect()
        if len(rows) < 2 or length and rows[0]["n"] > SHORTER * length:
            break
        length, firsts, lasts = rows[0]["n"], set(), set()
        for first, last in (row["pair"] for row in rows[1:]):
            if first not in lasts and last not in firsts:
                grammar.rules.append(first + last)
                firsts.add(first)
                lasts.add(last)
    return grammar


def repairer(grammar: Grammar):
    """A function from a pattern to the least cost and its edits; equal patterns are worked out once."""
    matrices = grammar.matrices()

    @lru_cache(100_000)
    def repair(pattern: str) -> tuple[int, str]:
        row = {(0, 0): (0, "")}
        for symbol in grammar.compressed(pattern):
            row = joined(row, matrices[symbol])
        row = joined(row, INSERTED)
        ends = [(cost, text_of(edits)) for (_, end), (cost, edits) in row.items() if end in WHOLE]
        return min(ends)

    return repair


def edited(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    left, repaired = iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        expected = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        repaired.append((role if edit == "K" else expected, text))
    return repaired


FAULTS = "blank", "duplicate", "truncated", "illegal"
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def with_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``pattern`` and the number of turns with each fault."""
    for batch in batches:
        found = [symbols([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
        batch = batch.append_column("pattern", pa.array([pattern for pattern, _ in found], pa.string()))
        for fault in FAULTS:
            batch = batch.append_column(fault, pa.array([faults[fault] for _, faults in found], pa.int64()))
        yield batch


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``gaps``: missing turn numbers; ``blank``, ``duplicate``, ``truncated``: turns by
    their first fault; ``illegal``: neighbours whose roles cannot follow each other;
    ``cost`` and ``edits`` (initials of Keep, Rerole, Delete, Insert) of the repair, and
    the ``repaired`` turns.
    """
    spark = turns.sparkSession
    turn = F.struct("turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    gaps = F.max("turn").cast("long") - F.min("turn") + 1 - F.array_size(F.collect_set("turn"))
    chats = turns.select("conv_id", "turn", turn.alias("whole")).groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), F.array_sort(F.collect_list("whole")).alias("turns"))
    chats = chats.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    counts = "".join(f", {fault} long" for fault in FAULTS)
    columns = "conv_id long, gaps long, turns array<struct<role:string,text:string>>, pattern string" + counts
    chats.mapInArrow(with_patterns, columns).write.parquet(path := output_dir(spark, "turn_repair"))
    chats = spark.read.schema(columns).parquet(path)
    grammar = learned_grammar(cut_lineage(chats.groupBy("pattern").agg(F.count("*").alias("n"))))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = repairer(grammar)
        for batch in batches:
            best = [repair(pattern) for pattern in batch.column("pattern").to_pylist()]
            whole = [[dict(zip(("role", "text"), t)) for t in edited([(t["role"], t["text"]) for t in turns], edits)]
                     for turns, (_, edits) in zip(batch.column("turns").to_pylist(), best)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("conv_id", "gaps", *FAULTS)]
                + [pa.array([cost for cost, _ in best], pa.int64()), pa.array([e for _, e in best], pa.string()), pa.array(whole, TURNS)],
                ["conv_id", "gaps", *FAULTS, "cost", "edits", "repaired"])

    return chats.mapInArrow(repaired, f"conv_id long, gaps long{counts}, cost long, edits string, repaired array<struct<role:string,text:string>>")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of every ``conv_id`` in ``conversations``, also of those without turns, with a digest of its text."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    numbers = ["gaps", *FAULTS, "cost"]
    found = conversations.select("conv_id").distinct().join(repair_conversations(turns), "conv_id", "left")
    return found.select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), F.coalesce("edits", F.lit("")).alias("audit"),
                        F.sha2(F.coalesce(F.array_join(lines, "\n"), F.lit("")), 256).alias("repaired_sha256"))
