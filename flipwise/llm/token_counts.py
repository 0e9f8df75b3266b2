"""Token counts from a byte-level BPE vocabulary compiled to a transducer.

The transducer reads a pre-token byte by byte.  After every byte one token is
known to end there in the encoding of what was read so far; a transition is
annotated with the change in the number of tokens.  A state holds what later
bytes can depend on: each earlier place from which a vocabulary token may still
grow, the token that ended there, and how far its count lags behind.  States are
compiled as texts reach them.

Long texts are cut into chunks, which are rows of their own and are read by many
tasks.  A chunk's map says what it adds to the count and which text at its two ends
is still open; maps compose associatively, so neighbours are composed in a tree, level
by level, and give the count of the whole text however it was cut.  Equal long texts
are counted once.

Defined results: a null or empty text has no bytes and no tokens; a special
string inside a text counts as one token, as the tokenizer's default has it.
Repeated rows are counted alike, an empty table gives an empty result, and further
columns of any name are left out.  Only text without any place where it can be cut for
certain, such as millions of letters in one word, ends in one task.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flipwise.llm.byte_bpe import MEMORY, SPLIT_PATTERN, as_characters, stretches
from flipwise.operators.joins import broadcast_checked

#: Characters of one chunk of a long text.
CHUNK = 1 << 16
#: Open text at the start, tokens after it, open text at the end.  Without a certain
#: cut the whole chunk is open and the count is None.
ChunkMap = tuple[str, int | None, str]
#: Neighbouring maps composed at once, and levels: enough for the longest string that Spark can hold.
FAN_IN, LEVELS = 32, 3
#: Compiled states kept; beyond it compilation starts anew.  It only saves time.
STATES = 300_000


class Transducer:
    """Deterministic transducer from the characters of a pre-token to its number of tokens.

    ``vocabulary`` maps tokens to ids, ``merges`` lists the pairs that merge, best
    first; a merged token's id grows with the place of its merge.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.next: list[dict[str, int]] = [{}]
        self.token: dict[int, int] = {}
        for text, i in vocabulary.items():
            node = 0
            for c in text:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            self.token[node] = i
        self.merged, self.parts = {}, {}
        for left, right in merges:
            pair = vocabulary[left], vocabulary[right]
            self.merged[pair] = whole = vocabulary[left + right]
            self.parts.setdefault(whole, pair)
        self.apart: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Start compiling anew."""
        self.start: dict = {"": ((0, -1, 0),)}
        self.states = {self.start[""]: self.start}
        self.apart.clear()

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE keeps the two tokens when their texts meet.

        Undo the merges inside both tokens, the latest first, and look at the two
        parts that touch: a merge across the border that comes before the one undone
        would have been done instead.
        """
        before = len(self.merged) + len(self.token)
        while self.merged.get((left, right), before) >= before:
            inner_left, inner_right = self.parts.get(left), self.parts.get(right)
            if not inner_left and not inner_right:
                return True
            if inner_left and (left > right or not inner_right):
                before, left = left, inner_left[1]
            else:
                before, right = right + 1, inner_right[0]
        return False

    def compile(self, state: dict, c: str) -> tuple[dict, int]:
        """Add the next state and the change in the count; earlier places are tried first."""
        grown = [(self.next[n][c], left, lag) for n, left, lag in state[""] if c in self.next[n]]
        for node, left, lag in grown:
            if (token := self.token.get(node)) is None:
                continue
            if (fits := self.apart.get((left, token))) is None:
                fits = self.apart[left, token] = left < 0 or self.stay_apart(left, token)
            if fits:
                break
        change = lag + 1
        content = (*[(n, left, lag - change) for n, left, lag in grown if self.next[n]], (0, token, 0))
        following = self.states.setdefault(content, {"": content})
        state[c] = found = following, change
        return found

    def count(self, characters: str) -> int:
        if len(self.states) > STATES:
            self.forget()
        state, total = self.start, 0
        for c in characters:
            state, change = state.get(c) or self.compile(state, c)
            total += change
        return total


class Counter:
    """Counts the tokens of texts."""

    def __init__(self, transducer: Transducer, special: list[str], pattern: str = SPLIT_PATTERN):
        self.transducer = transducer
        self.split = regex.compile(pattern).findall
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, int] = {}

    def total(self, parts: list[str]) -> int:
        """Tokens of the texts between certain cuts."""
        known, count = self.known, self.transducer.count
        if len(known) > MEMORY:
            known.clear()
        for part in set(parts).difference(known):
            if part[1:].isalpha() and part[0] == " ":
                known[part] = count(as_characters(part.encode()))
            else:
                known[part] = sum(count(as_characters(t.encode())) for t in self.split(part))
        return sum(map(known.__getitem__, parts))

    def chunk(self, text: str) -> ChunkMap:
        """A chunk's map."""
        first, *rest = stretches(text)
        if not rest:
            return text, None, ""
        *inner, last = rest
        return first, self.total(inner), last

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; what was open between them is counted now."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.total(stretches(a[2] + b[0])) + b[1], b[2]

    def count(self, text: str, size: int = CHUNK) -> int:
        """Tokens of a whole text."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.plain(p, size) for p in parts)

    def plain(self, text: str, size: int = CHUNK) -> int:
        return self.close(self.fold(self.chunk(text[i:i + size]) for i in range(0, len(text), size)))

    def fold(self, maps: Iterable[ChunkMap]) -> ChunkMap:
        return reduce(self.compose, maps, ("", None, ""))

    def close(self, whole: ChunkMap) -> int:
        """Tokens of a text that nothing comes before or after."""
        head, inner, tail = whole
        return self.total(stretches(head)) + (inner or 0) + self.total(stretches(tail))


def counter(tokenizer: str) -> Counter:
    """The counter of a byte-level BPE tokenizer (JSON), merges in the order of its ids."""
    rules = json.loads(tokenizer)
    special = {a["content"] for a in rules["added_tokens"]}
    vocabulary = {t: i for t, i in rules["model"]["vocab"].items() if t not in special}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in rules["model"]["merges"]]
    return Counter(Transducer(vocabulary, merges), list(special))


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gc.set_threshold(500_000)  # states are many and live on; looking through them often only costs time
        count = counter(tokenizer).count
        for batch in batches:
            yield pa.array([count(x.as_py() or "") for x in batch], pa.int64())

    return counts(text)


def long_token_counts(texts: DataFrame, tokenizer: str, size: int = CHUNK) -> DataFrame:
    """``digest`` and ``n_tokens`` of distinct texts, given as ``digest`` and ``text``; chunks are counted apart."""
    map_fields = "head string, inner long, tail string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = counter(tokenizer).special
        for batch in batches:
            for digest, text in zip(*batch.columns):
                for part, plain in enumerate(special.split(text.as_py())):
                    for place in range(max(1, -(-len(plain) // size))):
                        chunk = plain[place * size:(place + 1) * size]
                        yield pa.RecordBatch.from_pydict({"digest": [digest.as_py()], "part": [part], "place": [place], "chunk": [chunk]})

    @F.arrow_udf(map_fields)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk = counter(tokenizer).chunk
        for batch in batches:
            yield as_structs([chunk(x.as_py()) for x in batch])

    @F.arrow_udf(map_fields)
    def folded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fold = counter(tokenizer).fold
        for batch in batches:
            yield as_structs([fold((m["map"]["head"], m["map"]["inner"], m["map"]["tail"]) for m in maps.as_py()) for maps in batch])

    @F.arrow_udf("long")
    def closed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        close = counter(tokenizer).close
        for batch in batches:
            yield pa.array([close(tuple(m.as_py().values())) for m in batch], pa.int64())

    chunks = texts.select("digest", "text").mapInArrow(cut, "digest string, part long, place long, chunk string")
    maps = chunks.repartition("digest", "part", "place").select("digest", "part", "place", measured("chunk").alias("map"))
    for _ in range(LEVELS):
        neighbours = F.array_sort(F.collect_list(F.struct("place", "map"))).alias("maps")
        maps = maps.groupBy("digest", "part", F.expr(f"place div {FAN_IN}").alias("place")).agg(neighbours)
        maps = maps.select("digest", "part", "place", folded("maps").alias("map"))
    # a special string, one token, stands between two parts
    return maps.groupBy("digest").agg((F.sum(closed("map")) + F.count("*") - 1).alias("n_tokens"))


def as_structs(maps: list[ChunkMap]) -> pa.Array:
    columns = list(zip(*maps)) or [(), (), ()]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()))], ["head", "inner", "tail"])


def count_tokens(docs: DataFrame, tokenizer: str, size: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document; texts over ``size`` characters are cut."""
    is_long, digest = F.length("text") > size, F.sha2("text", 256)
    long_texts = docs.where(is_long).select(digest.alias("digest"), "text").dropDuplicates(["digest"])
    found = broadcast_checked(long_token_counts(long_texts, tokenizer, size).withColumnRenamed("n_tokens", "n_long"))
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count(F.when(~is_long, F.col("text")), tokenizer).alias("n_short"),
                       F.when(is_long, digest).otherwise(F.col("doc_id").cast("string")).alias("digest"))
    return rows.join(found, "digest", "left").select("doc_id", "n_bytes", (F.col("n_short") + F.coalesce("n_long", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        rules = file.read()
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), rules).withColumn("over_limit", F.col("n_tokens") > limit)
