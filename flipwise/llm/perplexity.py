"""Quality classifier: perplexity under a word n-gram model of trusted text.

A text is first spelled under a model of bytes.  Then each word's probability is scaled by
how much more or less often it follows the word before it in trusted text than it would
by chance, so known words in an unlikely order count against a text.  The pairs of words
of all texts are dealt by pair over shards; a shard counts its pairs over the trusted texts
and gives every text its part of the score.  No text is measured by pairs of its own, so
a trusted text is not usual merely for being trusted.

For spelling, each plain letter is its own class, rarer bytes share one.  Runs of four
classes are counted over all trusted text, and an interpolated modified Kneser-Ney model
is made of the counts.  It and the vocabulary of frequent words are bounded whatever the
size of the corpus, and every task holds them; the counts of pairs grow with the corpus and
stay in their shards.  Words outside the vocabulary count as one word there.

A document is kept unless its perplexity is above what nearly all trusted documents of
its language stay below.

Defined results: null and empty texts have no perplexity and are not kept; a missing
language is judged by the limit of all trusted text; repeated rows are scored
alike; without trusted documents nothing is rejected; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flipwise.llm.byte_bpe import blocks
from flipwise.llm.words import mix, tidy
from flipwise.operators.joins import broadcast_checked
from flipwise.session import cut_lineage

ORDER = 4
#: Share of a language's trusted documents below the limit, and the room left above it.
QUANTILE, ROOM = 0.99, 1.15
#: Every text is scored as if so many bytes of typical trusted text came with it: few bytes prove little.
TYPICAL_BYTES = 150
#: Words with a number of their own, which has 16 bits; 0 stands for the others and for the start of a text.
VOCABULARY = (1 << 16) - 1
#: Longer words are never in the vocabulary.
LONGEST = 64
#: Chance weighs as much as so many sightings of the word before.
PRIOR = 50
#: Least number of shards, and bytes of text whose pairs one shard holds at most on average.
SHARDS, SHARD_BYTES = 64, 1 << 26


def byte_classes() -> np.ndarray:
    """A small number for each byte; 0 stands for what surrounds a text."""
    groups = [bytes([b]) for b in b"abcdefghijklmnopqrstuvwxyz \n.,"]
    groups += [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"'\"()-:;", b"#*$%&|<>", bytes(range(0xC2, 0xC4))]
    groups += [bytes(range(b, b + 8)) for b in range(0x80, 0xC0, 8)]
    classes = np.full(256, len(groups) + 1, np.int64)
    for i, group in enumerate(groups, 1):
        classes[list(group)] = i
    return classes


CLASSES = byte_classes()
SIZE = int(CLASSES.max()) + 1


def runs(text: str) -> np.ndarray:
    """The number of each run of ORDER classes, one run per byte and one for the end."""
    edge = np.zeros(ORDER - 1, np.int64)
    codes = np.concatenate([edge, CLASSES[np.frombuffer(text.encode(), np.uint8)], edge[:1]])
    n = len(codes) - ORDER + 1
    total = np.zeros(n, np.int64)
    for i in range(ORDER):
        total = total * SIZE + codes[i:i + n]
    return total


def run_counts(texts: DataFrame) -> DataFrame:
    """How often each run occurs in ``text``: ``run``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE ** ORDER, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = np.concatenate([np.zeros(0, np.int64), *[runs(t) for t in block if t]])
                run, n = np.unique(found, return_counts=True)
                total[run] += n
        run = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"run": run, "n": total[run]})

    return texts.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Probability of the last class of each run given those before.

    Three discounts, for counts of one, two and more, are taken from seen runs and
    given to the shorter runs' distribution, which counts in how many ways each
    shorter run is continued to the left.
    """
    lower = kneser_ney((counts > 0).sum(axis=0).astype(np.float32)) if counts.ndim > 1 else np.float32(1 / len(counts))
    seen = [max(1, int((counts == i).sum())) for i in range(1, 5)]
    rate = seen[0] / (seen[0] + 2 * seen[1])
    discounts = np.array([0, *(min(i, max(0.1, i - (i + 1) * rate * seen[i] / seen[i - 1])) for i in (1, 2, 3))], np.float32)
    taken = discounts[np.minimum(counts, 3).astype(np.int8)]
    total = np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    spare = np.where(counts.any(axis=-1, keepdims=True), taken.sum(axis=-1, keepdims=True) / total, 1)
    return ((counts - taken) / total + spare * lower).astype(np.float32)


def train(trusted: DataFrame) -> np.ndarray:
    """Log-probability of every possible run."""
    counts = np.zeros(SIZE ** ORDER, np.float32)
    for run, n in run_counts(trusted).toLocalIterator():
        counts[run] = n
    return np.log(kneser_ney(counts.reshape((SIZE,) * ORDER))).ravel()


class Model(NamedTuple):
    """What every task knows of trusted text: ``spelling`` from ``train``, each word's number, and counts by number."""

    spelling: np.ndarray
    words: dict[bytes, int]
    counts: np.ndarray


def word_counts(texts: DataFrame) -> DataFrame:
    """``word``, ``n``, and the number of ``texts`` it is in; the null word stands for all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                n, found_in = Counter(), Counter()
                for words in (t.encode().split() for t in block):
                    n.update(words)
                    found_in.update(set(words))
                words = [w for w in n if len(w) <= LONGEST]
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array([None, *words], pa.binary()), "n": [n.total(), *(n[w] for w in words)],
                    "texts": [len(block), *(found_in[w] for w in words)]})

    found = texts.select("text").mapInArrow(tidy(count), "word binary, n long, texts long")
    return found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def learn(trusted: DataFrame) -> Model:
    """The vocabulary has words of two texts or more: they are known to each text from another."""
    top = word_counts(trusted).where("word is null or texts > 1").orderBy(F.col("word").isNotNull(), F.desc("n"), "word")
    top = top.limit(VOCABULARY + 1).coalesce(1)  # merged in a task, not on the driver
    (_, total, texts), *known = top.collect() or [(None, 0, 0)]
    counts = np.array([0, *(r["n"] for r in known)], np.float64)
    counts[0] = total - counts.sum() + texts + 1
    return Model(train(trusted), {bytes(r["word"]): i for i, r in enumerate(known, 1)}, counts)


def read(text: str, model: Model) -> tuple[float, np.ndarray]:
    """Log-probability of a text's spelling, and its pairs: the numbers of each word and of the one before it."""
    words = np.array([0, *(model.words.get(w, 0) for w in text.encode().split())], np.uint32)
    return float(model.spelling[runs(text)].sum(dtype=np.float64)), words[:-1] << np.uint32(16) | words[1:]


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of 32-bit numbers, all first bytes before all second ones, which are mostly alike."""
    return zlib.compress(np.concatenate(arrays).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T).view(kind).ravel()


def deal_pairs(docs: DataFrame, model, shards: int) -> DataFrame:
    """Pairs of each block of texts by ``shard``; one row of each ``block`` also holds its ``docs``.

    ``sizes`` has the number of different pairs of each text, below 0 where it is not
    trusted; ``pairs`` has these pairs, then how often each occurs.
    """
    about = T.StructType([*docs.select("doc_id", "lang", "trusted").schema, T.StructField("n", T.LongType()),
                          T.StructField("spelled", T.DoubleType())])
    schema = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("block", T.LongType()),
                           T.StructField("docs", T.ArrayType(about)), T.StructField("sizes", T.BinaryType()),
                           T.StructField("pairs", T.BinaryType())])

    def deal_block(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        spelled, pairs = zip(*(read(t, model.value) for t in texts), strict=True)
        text = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(x) for x in pairs])
        found, n = np.unique(text << np.uint64(32) | np.concatenate(pairs), return_counts=True)
        text, pair, n = (found >> np.uint64(32)).astype(np.int64), found.astype(np.uint32), n.astype(np.uint32)
        shard = (mix(pair.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
        parts = np.split(np.argsort(shard, kind="stable"), np.cumsum(np.bincount(shard, minlength=shards))[:-1])
        used = [i for i, part in enumerate(parts) if len(part) or i == 0]  # the first also holds the documents
        sign = np.where(rows.column("trusted").to_numpy(zero_copy_only=False), 1, -1)
        sizes = [pack((np.bincount(text[parts[i]], minlength=len(texts)) * sign).astype(np.int32)) for i in used]
        docs = pa.StructArray.from_arrays(
            [*(rows.column(c) for c in about.names[:3]), pa.array([len(t.encode()) for t in texts], pa.int64()),
             pa.array(spelled, pa.float64())], about.names)
        return pa.RecordBatch.from_arrays([
            pa.array(used, pa.int32()), pa.array([rows.column("row")[0].as_py()] * len(used), pa.int64()),
            pa.ListArray.from_arrays(pa.array([0] + [len(texts)] * len(used), pa.int32()), docs),
            pa.array(sizes, pa.binary()), pa.array([pack(pair[parts[i]], n[parts[i]]) for i in used], pa.binary())], schema.names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in blocks(batch.column("text")):
                if texts:
                    yield deal_block(batch.slice(start, len(texts)), texts)
                start += len(texts)

    rows = docs.select("doc_id", "lang", "trusted", "text", F.monotonically_increasing_id().alias("row"))
    return rows.mapInArrow(tidy(deal), schema)


def score_pairs(dealt: DataFrame, model) -> DataFrame:
    """``block``, ``docs`` and ``scores``: what the pairs of one shard add to each text's log-probability."""

    def score(shard: pa.Table) -> pa.Table:
        counts = model.value.counts
        sizes = [unpack(x.as_py(), np.int32) for x in shard.column("sizes")]
        found = [unpack(x.as_py(), np.uint32).reshape(2, -1) for x in shard.column("pairs")]
        size, (pair, n) = np.concatenate(sizes), np.concatenate(found, axis=1)
        text = np.repeat(np.arange(len(size)), np.abs(size))
        own = np.where(size[text] > 0, n, 0).astype(np.float64)
        _, place = np.unique(pair, return_inverse=True)
        others = np.bincount(place, own)[place] - own
        before, word = pair >> np.uint32(16), pair & np.uint32(0xFFFF)
        gain = np.log((others * counts.sum() / counts[word] + PRIOR) / (counts[before] + PRIOR))
        total = np.bincount(text, n * gain, minlength=len(size))
        total = (np.round(total * 64) / 64).astype(np.float32)  # packs well, and sums are the same in any order
        scores = [pack(x) for x in np.split(total, np.cumsum([len(x) for x in sizes])[:-1])]
        return shard.select(["block", "docs"]).append_column("scores", pa.array(scores, pa.binary()))

    schema = T.StructType([*dealt.select("block", "docs").schema, T.StructField("scores", T.BinaryType())])
    return dealt.groupBy("shard").applyInArrow(score, schema)


def perplexity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang``, ``trusted``, bytes ``n`` and perplexity per byte ``raw`` of each row; ``trusted`` is true or false."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = score_pairs(deal_pairs(docs, shared, max(SHARDS, math.ceil(size / SHARD_BYTES))), shared)

    def add(block: pa.Table) -> pa.Table:
        docs = block.column("docs").combine_chunks().flatten()  # one row has them all
        total = sum(unpack(x.as_py(), np.float32).astype(np.float64) for x in block.column("scores"))
        n, spelled = (docs.field(c).to_numpy() for c in ("n", "spelled"))
        raw = pa.array(np.exp(-(total + spelled) / (n + 1)), mask=n == 0)
        return pa.table([*(docs.field(c) for c in ("doc_id", "lang", "trusted", "n")), raw], ["doc_id", "lang", "trusted", "n", "raw"])

    about = scored.schema["docs"].dataType.elementType
    return scored.groupBy("block").applyInArrow(add, T.StructType([*about.fields[:4], T.StructField("raw", T.DoubleType())]))


def classify(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE, room: float = ROOM) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` and ``kept``; ``trusted`` holds ids of trusted documents."""
    trusted = broadcast_checked(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True)))  # texts stay where they are
    docs = docs.select("doc_id", "lang", "text").join(trusted, "doc_id", "left").withColumn("trusted", F.col("trusted").isNotNull())
    scored = cut_lineage(perplexity(docs, learn(docs.where("trusted"))))
    known = scored.where("trusted")
    typical = known.agg(F.percentile_approx("raw", 0.5)).first()[0]
    level = (F.col("n") * F.ln("raw") + TYPICAL_BYTES * math.log(typical or 1.0)) / (F.col("n") + TYPICAL_BYTES)
    scored, known = (x.withColumn("perplexity", F.exp(level)) for x in (scored, known))
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * room).alias("limit")
    by_lang = known.where("lang is not null").groupBy("lang").agg(limit)
    overall = known.agg(limit).first()["limit"]
    rows = scored.join(F.broadcast(by_lang), "lang", "left")
    within = F.col("perplexity") <= F.coalesce("limit", F.lit(overall), F.lit(float("inf")))
    return rows.select("doc_id", "lang", "perplexity", F.coalesce(within, F.lit(False)).alias("kept"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for every document; those labelled good and not toxic are trusted."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return classify(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("quality = 1 and toxic = 0"))
