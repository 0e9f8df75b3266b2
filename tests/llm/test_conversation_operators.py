"""Prefix trie, turn repair and signature join against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict

import numpy as np
import pytest

from flipwise.llm import prefix_trie, signature_join, turn_repair

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turns array<struct<role:string,text:string>>, depth int, node string"


def plain_trie(chats: dict[int, list]) -> dict:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in chats.items():
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ids = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        found[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                                                leaves[node], saved[node], ids)
    return found


def test_trie_equals_plain_version_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BATCH", 3)
    random = np.random.default_rng(3)
    texts = ["", "hello", "hi 中文", None, "x" * 500]  # made-up turns
    chats = {i: [(str(random.choice(["user", "assistant"])), texts[random.integers(5)]) for _ in range(random.integers(5))] for i in range(150)}
    chats |= {i: [("user", "same"), (None, "for many")] for i in range(200, 280)} | {300: None, 301: [("user", "deep")] * 40}
    rows = spark.createDataFrame([(k, v, 0, "") for k, v in chats.items()], TURNS)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # keep all partitions
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in prefix_trie.trie_report(rows).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == plain_trie(chats)


def test_trie_of_nothing(spark):
    assert prefix_trie.trie_report(spark.createDataFrame([], TURNS)).count() == 0


def cheapest_repair(turns: list[tuple]) -> tuple:
    """Shortest path over turns read and role written last; the heap also orders equal costs by their edits."""
    seen, faults = set(), []
    for role, text in turns:
        text_end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("D" if not text_end or (role, text) in seen else "" if text_end in ".!?" else "T")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, list(out)
        for role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
            name = {"u": "user", "a": "assistant"}.get(role)
            if name:
                heapq.heappush(heap, (cost + 5, edits + "I", at, role, (*out, (name, ""))))
            if at < len(turns) and faults[at] != "D":
                extra = 5 if faults[at] else 0
                if turns[at][0][:1] == role:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role, (*out, turns[at])))
                if name:
                    heapq.heappush(heap, (cost + extra + 1, edits + "R", at + 1, role, (*out, (name, turns[at][1]))))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, out))


def test_repair_equals_shortest_path(spark):
    random = np.random.default_rng(4)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Done.", "cut off", " \n", None, "Yes!", "中文?"]
    rows = [(c, int(t), roles[random.choice(5, p=[.4, .4, .08, .06, .06])], f"{texts[random.integers(6)] or ''}")
            for c in range(150) for t in range(random.integers(1, 9)) if random.random() < 0.9]
    rows += [(500, None, None, None), (500, 7, "user", "No number, ties.\n"), (500, 7, "user", "No number, ties.\n"), (500, 9, "assistant", "End.")]
    rows += [(501, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(600)]
    turns = spark.createDataFrame([(*r, "kept out") for r in rows], "conv_id long, turn int, role string, text string, pattern string")
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((-1 if turn is None else turn, " " if role is None else role, " " if text is None else text))
    got = turn_repair.repair_conversations(turns).collect()
    assert len(got) == len(chats)
    for row in got:
        expected = cheapest_repair([t[1:] for t in sorted(chats[row["conv_id"]])])
        assert (row["cost"], row["edits"], [tuple(t) for t in row["repaired"]]) == expected
    odd = next(r for r in got if r["conv_id"] == 500)
    assert (odd["gaps"], odd["blank"], odd["duplicate"], odd["truncated"], odd["illegal"]) == (1, 1, 1, 0, 2)


def test_repair_does_not_depend_on_the_rules():
    grammar = turn_repair.Grammar()
    plain = turn_repair.repairer(turn_repair.Grammar())
    grammar.rules = ["ua", "au", "ĀĀ", "xA", "Ău"]
    for pattern in ("uauaua", "suauauauxAu", "aaUxuA", "", "xxx", "oOsSu", "ua" * 40):
        assert turn_repair.repairer(grammar)(pattern) == plain(pattern)


def test_repair_of_conversations_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert turn_repair.repair_conversations(none).count() == 0
    row = turn_repair.repair_report(none, spark.range(1).withColumnRenamed("id", "conv_id")).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def plain_groups(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("shingles, classes", [(signature_join.BLOCK_SHINGLES, signature_join.BLOCK_CLASSES), (900, 7)])
def test_signature_join_equals_brute_force(spark, monkeypatch, shingles, classes):
    monkeypatch.setattr(signature_join, "BLOCK_SHINGLES", shingles)  # small values: families and lists in many blocks
    monkeypatch.setattr(signature_join, "BLOCK_CLASSES", classes)
    random = np.random.default_rng(6)
    texts = [None, "", " \n", "one", "ONE", "two words", "x" * 5000, "É é", "é é"]
    for family, length in enumerate((90, 140, 60)):
        words = [f"f{family}w{i}" for i in range(length)]
        for i in range(50):
            changed = set(random.choice(length, random.integers(0, 7), replace=False).tolist())
            texts.append(" ".join(f"{w}x{i}" if at in changed else w for at, w in enumerate(words)))
    passage = " ".join(f"shared{i}" for i in range(50))
    texts += [f"{passage} " + " ".join(f"own{i}n{j}" for j in range(80)) for i in range(30)]
    expected = plain_groups(texts)
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, n int, node int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in signature_join.near_duplicates(rows).collect()}
    assert got == expected and len({g for _, g in expected.values()}) > 45


def test_signature_join_of_nothing(spark):
    assert signature_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
