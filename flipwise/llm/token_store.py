"""Token ids in ORC files that can be read in parallel and pruned by document.

Documents are range-partitioned by id and sorted, so each ORC stripe covers a
narrow id range: integer run-length encoding packs the ids, row indexes hold
minima and maxima, and a Bloom filter on the document id lets a lookup skip
stripes.  Every document ends with an end id.

Defined results: a null or empty text holds the end id alone; rows without a
document id come first; rows that repeat an id are all kept, side by side; an
empty table gives an empty result.  Further columns are not stored.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flipwise.llm.byte_bpe import MEMORY, as_characters, bpe_model, load_model
from flipwise.llm.words import Powers, TextWords, text_blocks
from flipwise.session import output_dir

END_OF_WORD = "</w>"
#: Words of plain letters and closing ASCII punctuation; the vocabulary lower-cases them.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: A piece's last character moves up by so much if it ends a word.
ENDS_WORD = 0xE000


def _marked(text: str) -> str:
    return text[:-1] + chr(ord(text[-1]) + ENDS_WORD)


def word_model(tokenizer: str) -> bytes:
    """A serialised sentencepiece model with the merges of a word-end BPE tokenizer (JSON)."""
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    special = {a["id"] for a in json.loads(tokenizer)["added_tokens"]}
    pieces: list[str | None] = [None] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if i not in special:
            pieces[i] = _marked(token.removesuffix(END_OF_WORD)) if token.endswith(END_OF_WORD) else token
    return bpe_model(pieces)


class WordEncoder:
    """Encodes texts as the tokenizer does, remembering words by their hashes.

    White space separates words for the tokenizer and case does not matter to it
    except in its special strings, so each distinct word of a block is encoded once,
    and words that hold a special string in any case once for each way to write them.  Plain words go through an
    equivalent compiled model, which is several times faster; everything else goes
    through the tokenizer itself.
    """

    def __init__(self, tokenizer: str, model: bytes, end_id: int):
        self.tokenizer, self.model = Tokenizer.from_str(tokenizer), load_model(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end = np.array([end_id], "<u4").tobytes()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)", re.IGNORECASE)
        self.known: dict[int, bytes] = {}
        self.cased: set[int] = set()
        self.closings: dict[str, bytes] = {}

    def exact(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: dict[int, str]) -> None:
        """Encode words, given by hash."""
        plain = []
        for key, word in words.items():
            if m := PLAIN_WORD.fullmatch(word):
                plain.append((key, m[1].lower(), m[2]))
            else:
                self.known[key] = self.exact(word)
                if self.special.search(word):
                    self.cased.add(key)
        ids = self.model.encode([_marked(as_characters(w.encode())) for _, w, _ in plain], num_threads=1)
        for (key, _, closing), found in zip(plain, ids):
            if closing not in self.closings:
                self.closings[closing] = self.exact(closing)
            self.known[key] = array("I", found).tobytes() + self.closings[closing]

    def as_written(self, words: TextWords, places: np.ndarray) -> tuple[list[bytes], list[int]]:
        """The ids of each distinct spelling among some words, and which of them each word has."""
        found: dict[str, int] = {}
        which = [found.setdefault(words.data[a:b].tobytes().decode(), len(found))
                 for a, b in zip(words.start[places].tolist(), words.end[places].tolist())]
        return [self.exact(word) for word in found], which

    def encode(self, words: TextWords) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and how many each text has, the end id included."""
        keys, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self.known) > MEMORY:
            self.known = {k: self.known[k] for k in keys if k in self.known}
            self.cased &= self.known.keys()
        self.learn({k: words.data[words.start[i]:words.end[i]].tobytes().decode()
                    for k, i in zip(keys, first.tolist()) if k not in self.known})
        codes = [*map(self.known.__getitem__, keys), self.end]
        if cased := [i for i, k in enumerate(keys) if k in self.cased] if self.cased else []:
            places = np.flatnonzero(np.isin(which, cased))
            spelled, spelling = self.as_written(words, places)
            which[places] = len(codes) + np.array(spelling)
            codes += spelled
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        starts = np.cumsum(sizes) - sizes
        order = np.insert(which, words.first[1:], len(keys))  # an end after each text's words
        ends = np.cumsum(sizes[order])
        places = np.repeat(starts[order] - ends + sizes[order], sizes[order]) + np.arange(ends[-1])
        text_ends = ends[words.first[1:] + np.arange(len(words.first) - 1)]
        return np.frombuffer(b"".join(codes), "<i4")[places], np.diff(text_ends, prepend=0)


def token_ids(text: Column, tokenizer: str, end_id: int) -> Column:
    """Ids of a text column as an array, the end id last."""
    model = word_model(tokenizer)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, powers = WordEncoder(tokenizer, model, end_id), Powers()
        for batch in batches:
            found = [encoder.encode(words) for _, words in text_blocks(batch, powers)]
            values, sizes = map(np.concatenate, zip((np.zeros(0, np.int32), np.zeros(1, np.int64)), *found))
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(values))

    return ids(text)


def checksum(ids: Column) -> Column:
    """CRC-32 of an array column's ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def crc(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ends = batch.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(batch.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            yield pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return crc(ids)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write ``doc_id``, ``n_tokens``, ``ids`` and the file's place in id order, ``shard``."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.select("doc_id", token_ids(F.col("text"), tokenizer, end_id).alias("ids"))
    (rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.spark_partition_id().alias("shard"))
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.stripe.size", str(64 << 20)).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("doc_id long, n_tokens long, ids array<int>, shard int").orc(path)


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all earlier documents.

    One total per file gives the files' starts; within a file the counts run on.
    """
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("shard_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return rows.join(shards, "shard").withColumn("start", start)


def token_file_index(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write every document's ids, read the files back, and return where each document starts."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        rules = file.read()
    files = output_dir(spark, "token_store")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), files, rules, end_id)
    rows = read_tokens(spark, files).select(
        "doc_id", "n_tokens", "shard", checksum(F.col("ids")).alias("ids_crc32"), F.monotonically_increasing_id().alias("row"))
    return with_starts(rows).select("doc_id", "start", "n_tokens", "ids_crc32")
