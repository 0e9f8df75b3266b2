"""Text operators against plain versions of the same work, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flipwise.llm import (byte_bpe, chat_format, components, decontamination, language_id, perplexity, quality_votes, secret_ledger,
                          shingle_join, token_counts, token_store)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARIES = os.environ["TOKENIZER_DIR"]
PLAIN = "The quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree at night."
#: Made-up texts with odd white space, scripts, a control string and a fake credential.
ODD = ["", None, "x", "  two  spaces \n\n and lines ", "Größe élan 中文 👩‍👩‍👧 ١٢٣", "a<|endoftext|> b", "it's we'LL 1234", "y" * 3000,
       " " * 40 + "end", "password = 'abc123def' AKIA" + "Q" * 16 + " " + "0f" * 15, PLAIN, PLAIN, PLAIN + " Then all slept."]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(ODD)], "doc_id long, text string, lang string, score int")


def file(name: str) -> str:
    with open(os.path.join(VOCABULARIES, name), encoding="utf-8") as f:
        return f.read()


def test_byte_bpe_equals_the_library(docs):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for row in byte_bpe.encode_documents(docs, path).collect():
        text = row["text"] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_word_ids_equal_the_library(spark, docs, tmp_path):
    rules = file("word_bpe_49k.json")
    library = Tokenizer.from_str(rules)
    token_store.write_tokens(docs, str(tmp_path / "ids"), rules, 1)
    rows = token_store.read_tokens(spark, str(tmp_path / "ids"))
    start = 0
    checked = rows.withColumn("crc", token_store.checksum(rows["ids"])).orderBy("doc_id").collect()
    for row, text in zip(checked, ODD, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert row["ids"] == ids and row["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert start == sum(r["n_tokens"] for r in checked)


def test_special_strings_are_told_apart_by_case():
    rules = file("word_bpe_49k.json")
    library, encoder = Tokenizer.from_str(rules), token_store.WordEncoder(rules, token_store.word_model(rules), 1)
    special = [t.content for t in library.get_added_tokens_decoder().values()]
    texts = [x for s in special for x in (f"a {s.upper()} b{s.title()}", f"A {s} B{s} {s.upper()}", s)]
    for text in [*texts, *reversed(texts), " ".join(texts)]:
        ids, _ = encoder.encode(decontamination.words_of(text))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids + [1]


def test_token_counts_equal_the_library_however_cut():
    rules = file("byte_bpe_50k.json")
    library, counter = Tokenizer.from_str(rules), token_counts.counter(rules)
    for text in filter(None, ODD):
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert [counter.count(text), counter.count(text, 3), counter.count(text, 17)] == [expected] * 3


@pytest.mark.parametrize("size", [3, 50, token_counts.CHUNK])
def test_chunks_of_long_texts_are_counted_apart(spark, docs, size):
    """Repeated long texts, and special strings that lie across the cuts."""
    rules = file("byte_bpe_50k.json")
    library, more = Tokenizer.from_str(rules), [(100 + i, "a b<|endoftext|>" * 40 + " end", "en", i) for i in range(2)]
    rows = docs.union(spark.createDataFrame(more, docs.schema))
    texts = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    found = token_counts.count_tokens(rows.withColumn("digest", rows["lang"]), rules, size).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == {
        i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    assert token_counts.count_tokens(rows.limit(0), rules, size).count() == 0


def test_long_words_of_opposite_patterns_differ():
    ones = [i.bit_count() % 2 for i in range(4096)]
    a, b = ("".join(letters[i] for i in ones) for letters in ("ab", "ba"))
    first, second, again = decontamination.words_of(f"{a} {b} {a.upper()}").hashes
    assert first == again != second


def test_chat_comes_back_whole(spark):
    text = r"\### Assistant: </turn> ok </part> \\# </"  # made up to look like the template
    turns = [(1, 2, "assistant", text), (1, 1, "user", text), (1, 3, "assistant", None), (1, 4, None, "x"), (2, 1, "assistant", "a\nb")]
    rows = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in rows.select("conv_id", chat_format.read_turns(rows["formatted"]).alias("turns")).collect()}
    assert got == {1: [("user", text), ("assistant", text), ("assistant", ""), ("", "x")], 2: [("assistant", "a\nb")]}


def test_chat_digests_equal_plain_ones(spark):
    turns = [(1, 1, "user", r"\# </turn>"), (1, 2, "assistant", "é </part> 1"), (1, 3, "assistant", None), (1, 4, "user", "x"), (1, 5, "assistant", "end"),
             (2, 1, None, "alone")]
    rows = chat_format.formatted_digests(spark.createDataFrame(turns[::-1], "conv_id long, turn int, role string, text string"))
    for row in rows.collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row["conv_id"]]
        trained = "".join(text for role, text in own if role == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{role}\n{text}\n" for role, text in own), trained)]
        assert (row["n_turns"], row["turns_sha256"], row["loss_chars"], row["loss_sha256"]) == (len(own), digests[0], len(trained), digests[1])


def test_documents_start_where_the_ids_before_them_end(spark, docs, tmp_path):
    token_store.write_tokens(docs.repartition(5), str(tmp_path / "ids"), file("word_bpe_49k.json"), 1)
    rows = token_store.read_tokens(spark, str(tmp_path / "ids")).withColumn("row", F.monotonically_increasing_id())
    rows = token_store.with_starts(rows).orderBy("doc_id").collect()
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(ODD))]


def test_quality_counts_equal_plain_ones(spark):
    random, words = np.random.default_rng(8), ["a", "b#", "é|é", "\n", "C", "\t", "<x>", " "]
    texts = [None, "", *(" ".join(random.choice(words[:k], n)) for k in (2, 4, 8) for n in (5, 19, 30, 90) for _ in range(4))]
    rows = quality_votes.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        found, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        failed = len(found) < 20 or 100 * len(repeated) > 30 * len(found)
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")] == [
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed]
        assert not (failed and row["kept"])


def test_secrets_equal_plain_searches(spark, tmp_path):
    """Random texts put together from pieces of made-up credentials."""
    random = np.random.default_rng(6)
    pieces = ["password", "Api_Key", "token", ":", "=", " ", '"', "'", "AKIA", "ABCDEFGH2345", "0f1e2d3c", "abc", "é", "\n", "secret", "x-/+."]
    texts = ["".join(random.choice(pieces, 40)) for _ in range(300)]
    spans = {r["doc_id"]: r["spans"] for r in secret_ledger.scan_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "ledger")).collect()}
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    total = 0
    for i, text in enumerate(texts):
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted((s["kind"], s["start"], s["end"]) for s in spans[i] if s["kind"] in ("assign", "access", "hex")) == sorted(want)
        total += len(want)
    assert total > 100


def test_ledger_scans_once(spark, docs, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = {r["doc_id"]: r["spans"] for r in secret_ledger.scan_documents(docs, ledger).collect()}
    assert [s["kind"] for s in first[9]] == ["assign", "access", "hex"] and not any(v for k, v in first.items() if k != 9)
    scanned = secret_ledger.read_ledger(spark, ledger).count()
    assert {r["doc_id"]: r["spans"] for r in secret_ledger.scan_documents(docs, ledger).collect()} == first
    assert secret_ledger.read_ledger(spark, ledger).count() == scanned == len({t or "" for t in ODD})


def test_long_runs_of_token_beginnings_are_scanned_in_time():
    rules, token = secret_ledger.compiled(secret_ledger.RULES), "eyJ" + "a1" * 9 + ".b-" + "c_" * 9 + ".d4"  # made up
    started = time.perf_counter()
    found = secret_ledger.find_secrets("eyJ" * 350_000 + " " + token, rules)
    assert time.perf_counter() - started < 5
    assert [(s["kind"], s["end"] - s["start"]) for s in found] == [("web_token", len(token))]


def brute_force_groups(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_equal_brute_force(spark, docs):
    words = PLAIN.split() * 2
    near = [" ".join([*words[:i], f"new{i}", *words[i + 1:]]) for i in range(0, 40, 3)]
    texts = [t if t is None or t.isascii() else "other script" for t in ODD] + near
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(rows).collect()}
    assert got == brute_force_groups(texts)


def test_large_families_of_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "FEW", 3)  # families go through the tree, in several blocks
    monkeypatch.setattr(shingle_join, "BLOCK", 8)
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 1000)
    rng, words = np.random.default_rng(2), [f"w{i}" for i in range(90)]
    texts = []
    for i in range(60):
        changed = set(rng.choice(90, rng.integers(1, 5), replace=False).tolist())
        texts.append(" ".join(f"{w}x{i}" if at in changed else w for at, w in enumerate(words)))
    expected = brute_force_groups(texts)
    assert 1 < len({group for _, group in expected.values()}) < 60
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(rows).collect()} == expected


def test_tree_finds_all_that_can_be_similar():
    rng = np.random.default_rng(5)
    points = rng.poisson(3, (300, shingle_join.GROUPS))
    points[150:] = np.maximum(points[:150] + rng.integers(-1, 2, (150, shingle_join.GROUPS)) * (rng.random((150, shingle_join.GROUPS)) < 0.2), 0)
    sizes, rule = points.sum(axis=1), shingle_join.Similar()
    tree = shingle_join.CountTree(points, sizes)
    for p, n in zip(points, sizes):
        expected = np.flatnonzero(rule.linked(np.minimum(points, p).sum(axis=1), sizes, n))
        assert sorted(tree.search(p, n, rule)) == expected.tolist()


def test_quality_counts_equal_plain_python(docs):
    for row in quality_votes.judge(docs).collect():
        words = WORD.findall(ODD[row["doc_id"]] or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))


def test_edited_benchmark_passage_is_found(spark):
    item = "seven wise owls watch from an old oak tree at night while the river sleeps"
    edited = item.replace("old", "ancient").replace("river", "stream")
    rows = spark.createDataFrame([(1, "Before it came this. " + edited.upper() + " And after."), (2, PLAIN[:40]), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(rows, items).collect()] == [(1, 7)]


def test_benchmark_passage_with_every_sixth_word_replaced_is_found(spark):
    item = "seven wise owls watch from an old oak tree at night while the river sleeps"
    edited = " ".join(f"new{i}" if i % 6 == 2 else w for i, w in enumerate(item.split()))
    rows = spark.createDataFrame([(1, f"Before it came this. {edited} And after."), (2, item), (3, PLAIN[:40])], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    for documents, expected in ((rows, [1, 2]), (rows.where("doc_id <> 2"), [1])):
        assert sorted(r["doc_id"] for r in decontamination.contaminated(documents, items).collect()) == expected


def test_passages_equal_an_alignment_of_every_pair(spark):
    random = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(60)])  # made-up texts; low numbers are common
    draw = lambda n: words[(60 * random.random(n) ** 3).astype(int)]
    items = [draw(n) for n in (1, 2, 3, 4, 6, 9, 15, 15, 30, 40)]
    texts = []
    for i in range(150):
        copy = items[i % len(items)].copy()
        changed = random.random(len(copy)) < random.choice([0, 0.2, 0.35])
        copy[changed] = draw(changed.sum())
        texts.append(" ".join([*draw(random.integers(40)), *copy, *draw(random.integers(40))]))
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            own = decontamination.words_of(" ".join(item)).hashes
            score = decontamination.align(own, decontamination.words_of(text).hashes)[0]
            if score >= max(0.5 * len(own), min(3, len(own))):
                expected.add((d, i, score / len(own)))
    found = decontamination.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                         spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["score"]) for r in found.collect()} == expected


def test_language_and_perplexity_on_held_out_rows(spark):
    english, german = "the owl and the fox sleep near the old tree ", "der Fuchs und die Eule schlafen an dem alten Baum "
    rows = [(i, (english if i % 2 else german) * 3, "en" if i % 2 else "de") for i in range(20)] + [(20, "12 !", None), (21, None, None)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(rows, rows.where("doc_id < 10"), os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
    assert all(r["lang_pred"] == (r["lang"] or "und") for r in found.collect())
    junk = spark.createDataFrame([(30, "%%% $$$ ### QQQ!! " * 20, "en")], rows.schema)
    kept = {r["doc_id"]: r["kept"] for r in perplexity.classify(rows.union(junk), rows.where("doc_id < 20").select("doc_id")).collect()}
    assert not kept[30] and all(kept[i] for i in range(20)) and not kept[21]


def test_known_words_in_an_unlikely_order_are_not_kept(spark):
    """All words begin and end alike, so only their order tells the made-up junk from the rest."""
    words = ["tart", "tent", "tilt", "toast", "treat", "trout", "tyrant", "tablet"] * 12
    rows = [(i, " ".join(words[i % 8:] + words[:i % 8]), "en") for i in range(40)] + [(40, " ".join(words[::-1]), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["kept"] for r in perplexity.classify(docs, docs.where("doc_id < 20").select("doc_id")).collect()}
    assert not kept.pop(40) and all(kept.values())


def test_perplexity_equals_a_plain_count_of_word_pairs(spark):
    random = np.random.default_rng(5)
    texts = [*ODD, *(" ".join(random.choice(PLAIN.split(), 30)) for _ in range(20))]
    rows = [(i, t, "en", i % 3 > 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, trusted boolean").repartition(3)
    model = perplexity.learn(docs.where("trusted"))
    found = {r["doc_id"]: r["raw"] for r in perplexity.perplexity(docs, model).collect()}

    trusted = [WORD.findall(t or "") for _, t, _, good in rows if good]
    known = {w for w in itertools.chain(*trusted) if sum(w in t for t in trusted) > 1 and len(w.encode()) <= perplexity.LONGEST}
    single = Counter(w if w in known else None for w in itertools.chain(*trusted))
    single[None] += len(trusted) + 1

    def pairs(text: str | None) -> Counter:
        return Counter(itertools.pairwise([None, *(w if w in known else None for w in WORD.findall(text or ""))]))

    total = sum((pairs(t) for _, t, _, good in rows if good), Counter())
    for i, text, _, good in rows:
        own = pairs(text)
        gain = sum(n * np.log(((total[a, b] - n * good) * single.total() / single[b] + perplexity.PRIOR) / (single[a] + perplexity.PRIOR))
                   for (a, b), n in own.items())
        if text:
            spelled = model.spelling[perplexity.runs(text)].sum(dtype=float)
            assert found[i] == pytest.approx(np.exp(-(spelled + gain) / (len(text.encode()) + 1)), rel=0.005)
        else:
            assert found[i] is None


def test_long_runs_of_rare_letters_keep_their_probability_and_harm_no_other_text():
    pieces, rare = ["a", "b", "ab", language_id.WORD_START], np.array([1e-12, 1e-13])
    scorer = language_id.Scorer(pieces, np.vstack([rare, [[0.2, 0.1], [0.1, 0.2], [0.3, 0.1], [0.4, 0.5]]]))
    texts = ["ab", "", "\u4e00" * 31, "a b", "\u4e00" * 70 + " ab", "ab"]
    scores = scorer.score(texts)
    mark, ab = np.log([0.4, 0.5]), np.log([0.2 * 0.1 + 0.3, 0.1 * 0.2 + 0.1])
    expected = [mark + ab, [np.nan] * 2, mark + 31 * np.log(rare), 2 * mark + np.log([0.02, 0.02]), 2 * mark + 70 * np.log(rare) + ab, mark + ab]
    np.testing.assert_allclose(scores, expected)


def test_language_probability_sums_all_segmentations():
    """Against a plain recursion over every way to cut a word, long words and long pieces included."""
    random = np.random.default_rng(3)
    pieces = sorted({language_id.WORD_START, "a", "b", "ab", "ba", "aab", "abbaabbaabba", language_id.WORD_START + "ab"})
    p = random.random((len(pieces) + 1, 2)) / 5
    scorer = language_id.Scorer(pieces, p)

    def plain(word: str) -> np.ndarray:
        ways = [np.ones(2)]
        for end in range(1, len(word) + 1):
            ways.append(sum(ways[end - len(x)] * p[i] for i, x in enumerate(pieces, 1) if word[:end].endswith(x)) + (
                ways[end - 1] * p[0] if word[end - 1] not in pieces else 0))
        return np.log(ways[-1])

    words = ["".join(random.choice(list("abc"), n, p=[.5, .45, .05])) for n in (1, 2, 5, 13, 30, 31, 32, 33, 50, 90)]
    expected = [plain(language_id.WORD_START + w) for w in words]
    np.testing.assert_allclose(scorer.score(words), expected)
    np.testing.assert_allclose(scorer.score([" ".join(words), "\u00bd \u2461 12 \u00b2"]), [np.sum(expected, axis=0), [np.nan] * 2])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert shingle_join.near_duplicates(none).count() == 0
    assert quality_votes.judge(none).count() == 0


def test_long_unlike_texts_that_share_a_shingle_are_not_paired():
    random = np.random.default_rng(3)
    sets = [np.unique(random.integers(0, 2**63, 6000).astype(np.uint64)) for _ in range(40)]
    sets.append(np.unique(np.concatenate([sets[7][:-300], sets[8][:300]])))
    rows = pd.DataFrame({"node": range(41), "component": range(41), "family": range(41), "n": [len(s) for s in sets], "side": 2,
                         "counts": [shingle_join.counts(s, shingle_join.GROUPS).tobytes() for s in sets],
                         "fine": [zlib.compress(shingle_join.counts(s, shingle_join.FINE).tobytes()) for s in sets]})
    assert shingle_join.tree_pairs(shingle_join.Similar())(rows).drop_duplicates().to_numpy().tolist() == [[7, 40]]


def test_components_take_turns_only_while_links_are_not_settled(spark, monkeypatch):
    turns = []
    monkeypatch.setattr(components, "cut_lineage", lambda rows, keep=components.cut_lineage: turns.append(rows) or keep(rows))
    stars = [(1, 5), (6, 1), (9, 8), (8, 9), (7, 7)]
    found = components.components(spark.createDataFrame(stars, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (5, 1), (6, 1), (8, 8), (9, 8)]
    assert len(turns) == 1  # the links themselves
    chain = [(i, i + 1) for i in range(9)] + [(20, 30), (25, 30), (25, 22)]
    found = components.components(spark.createDataFrame(chain, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(10)] + [(i, 20) for i in (20, 22, 25, 30)]
