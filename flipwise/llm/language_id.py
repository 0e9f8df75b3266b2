"""Language identification by unigram pieces, summed over all segmentations.

The pieces come from a fixed public vocabulary.  Each language has its own piece
probabilities, learned from how often the pieces occur in its words.  A word's
probability under a language is the sum over all ways to cut it into pieces, found
with the forward algorithm; a text's is the product over its words.

Counting and scoring work on the distinct words of a task, many at a time.  A
model holds one number per language and piece, whatever the size of the corpus.

Defined results: a text that is null or has no letter is `und` with score 0, and
so is every text if nothing could be learned; case is ignored; equal texts get equal
results; the language that sorts first wins a tie; words of any length count whole, and
so do texts; an empty table gives an empty result; columns named like the result's are
replaced.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flipwise.llm.byte_bpe import MEMORY, blocks
from flipwise.llm.words import mix, tidy

UNKNOWN = "und"
WORD_START = "▁"
LETTERS = re.compile(r"[^\W\d_]+").findall
#: Longer words are worked on one at a time, so many letters at once.
LONG, STRETCH = 32, 4096
#: Letters after which probabilities are scaled up, so that rare pieces in a row never make them 0.
SCALED = 8
SLOTS = 22


def letter_pieces(vocabulary: str) -> list[str]:
    """Pieces of a sentencepiece model that consist of letters, lower-cased."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix(WORD_START).isalpha())


class PieceTable:
    """Finds the numbers of pieces, 1 and up, for many stretches of words at once; 0 is none."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        self.keys = np.zeros(len(pieces) + 1, np.uint64)
        for i, p in enumerate(pieces, 1):
            self.keys[i] = self.extend(np.uint64(0), np.frombuffer(p.encode("utf-32-le"), "<u4"))[-1]
        self.slots = np.zeros((2, 1 << SLOTS), np.int32)
        for i, (a, b) in enumerate(zip(*self.places(self.keys[1:])), 1):
            table, place = (0, a) if not self.slots[0, a] else (1, b)
            if self.slots[table, place]:
                raise ValueError("two pieces share both of their places")
            self.slots[table, place] = i

    @staticmethod
    def extend(key: np.uint64, codes: np.ndarray) -> list[np.uint64]:
        keys = []
        for c in codes.astype(np.uint64)[:, None]:
            keys.append(key := mix(key * np.uint64(31) + c)[0])
        return keys

    @staticmethod
    def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> np.uint64(64 - SLOTS)).astype(np.int64), (keys & np.uint64((1 << SLOTS) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        a, b = self.places(keys)
        first, second = self.slots[0, a], self.slots[1, b]
        return np.where(self.keys[first] == keys, first, np.where(self.keys[second] == keys, second, 0))

    def by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, Iterator[tuple[int, int, np.ndarray]]]]:
        """Words of equal length together: their places in the list, and (start, end, piece) for all stretches."""
        lengths = np.array([len(w) for w in words], int)
        for n in np.unique(lengths[lengths <= LONG]):
            at = np.flatnonzero(lengths == n)
            codes = np.frombuffer("".join([words[i] for i in at]).encode("utf-32-le"), "<u4").reshape(len(at), n).astype(np.uint64)
            yield at, self.stretches(codes)

    def stretches(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        n = codes.shape[1]
        for start in range(n):
            key = np.zeros(len(codes), np.uint64)
            for end in range(start + 1, min(start + self.longest, n) + 1):
                key = mix(key * np.uint64(31) + codes[:, end - 1])
                yield start, end, self.find(key)


    def ending_at(self, word: str) -> np.ndarray:
        """For a long word, the piece of each length (rows, from 1) that ends at each letter."""
        codes = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
        found, keys = np.zeros((self.longest, len(codes)), np.int32), np.zeros(len(codes), np.uint64)
        for length in range(1, self.longest + 1):
            keys = mix(keys[:len(codes) - length + 1] * np.uint64(31) + codes[length - 1:])
            found[length - 1, length - 1:] = self.find(keys)
        return found


def parts(text: str) -> list[str]:
    """The words of a text as the model reads them: runs of letters, without numbers such as a half."""
    words = LETTERS(text.lower())
    if not all(map(str.isalpha, words)):
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split(" ")
    return [WORD_START + w for w in words if w]


def piece_counts(rows: DataFrame, pieces: list[str]) -> DataFrame:
    """How often each piece occurs in the words of each language: ``lang``, ``piece``, ``n``.

    ``rows`` holds ``lang`` and ``text``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals, words = PieceTable(pieces), {}, {}

        def settle() -> None:
            for lang, seen in words.items():
                names, n = list(seen), np.fromiter(seen.values(), float)
                total = totals.setdefault(lang, np.zeros(len(pieces) + 1))
                for at, found in table.by_length(names):
                    for _, _, piece in found:
                        total += np.bincount(piece, n[at], len(total))
                for word, times in seen.items():
                    if len(word) > LONG:
                        total += times * np.bincount(table.ending_at(word).ravel(), minlength=len(total))
            words.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                seen = words.setdefault(lang.as_py(), {})
                for w in parts(text.as_py() or ""):
                    seen[w] = seen.get(w, 0) + 1
            if sum(map(len, words.values())) > MEMORY:
                settle()
        settle()
        for lang, total in totals.items():
            piece = np.flatnonzero(total[1:]) + 1
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(piece), pa.string()), "piece": piece, "n": total[piece]})

    found = rows.select("lang", "text").mapInArrow(tidy(count), "lang string, piece long, n double")
    return found.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def learn(rows: DataFrame, pieces: list[str]) -> tuple[list[str], np.ndarray]:
    """Languages, and a probability per piece and language; row 0 stands for unknown letters."""
    counts = piece_counts(rows, pieces).toPandas()
    langs = sorted(counts["lang"].unique())
    n = np.full((len(pieces) + 1, len(langs)), 0.1)
    n[counts["piece"].to_numpy(int), [langs.index(x) for x in counts["lang"]]] += counts["n"].to_numpy()
    return langs, n / n.sum(axis=0)


class Scorer:
    """Log-probabilities of texts under each language."""

    def __init__(self, pieces: list[str], probabilities: np.ndarray):
        self.table, self.p = PieceTable(pieces), np.vstack([np.zeros(probabilities.shape[1]), probabilities[1:]])
        self.unknown = probabilities[0]
        self.forget()

    def forget(self) -> None:
        self.known, self.scores = {}, [np.zeros((0, self.p.shape[1]))]

    def forward(self, words: list[str]) -> np.ndarray:
        """Log of the summed probability of all segmentations, per word and language."""
        out = np.zeros((len(words), self.p.shape[1]))
        for at, found in self.table.by_length(words):
            ways = np.zeros((len(words[at[0]]) + 1, len(at), self.p.shape[1]))
            ways[0] = 1
            scale = np.zeros(ways.shape[1:])
            for start, end, piece in found:
                if start and start % SCALED == 0 and end == start + 1:
                    ahead = ways[start:start + self.table.longest]
                    top = ahead.max(axis=0)
                    ahead /= top
                    scale += np.log(top)
                step = self.p[piece]
                if end == start + 1:
                    step[piece == 0] = self.unknown
                ways[end] += ways[start] * step
            out[at] = np.log(ways[-1]) + scale
        for i, word in enumerate(words):
            if len(word) > LONG:
                out[i] = self.forward_long(word)
        return out

    def forward_long(self, word: str) -> np.ndarray:
        """The same for one long word, which keeps only as many letters behind as a piece can have."""
        found = self.table.ending_at(word)
        ways, scale = np.zeros((len(found), self.p.shape[1])), np.zeros(self.p.shape[1])  # the latest letter first
        ways[0] = 1
        for begin in range(0, len(word), STRETCH):
            pieces = found[:, begin:begin + STRETCH].T
            steps = self.p[pieces]
            steps[pieces[:, 0] == 0, 0] = self.unknown
            for at, step in enumerate(steps):
                new = (ways * step).sum(axis=0)
                ways[1:] = ways[:-1]
                ways[0] = new
                if at % SCALED == 0:
                    top = ways.max(axis=0)
                    ways /= top
                    scale += np.log(top)
        return np.log(ways[0]) + scale

    def score(self, texts: list[str]) -> np.ndarray:
        if len(self.known) > MEMORY:
            self.forget()
        words = [parts(t) for t in texts]
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = [np.concatenate([*self.scores, self.forward(new)])] if new else self.scores
        rows = np.array([self.known[w] for t in words for w in t], int)
        size = np.array([len(t) for t in words])
        out = np.full((len(texts), self.p.shape[1]), np.nan)
        if len(rows):
            out[size > 0] = np.add.reduceat(self.scores[0][rows], (np.cumsum(size) - size)[size > 0], axis=0)
        return out


def predict(text: Column, langs: list[str], pieces: list[str], probabilities: np.ndarray) -> Column:
    """A struct of the likeliest language and its share of the probability."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(pieces, probabilities)
        for batch in batches:
            rows = []
            for block in blocks(batch, 1 << 19):
                for log_p in scorer.score(block) if block else ():
                    if not langs or np.isnan(log_p[0]):
                        rows.append({"lang": UNKNOWN, "score": 0.0})
                    else:
                        i = int(log_p.argmax())
                        rows.append({"lang": langs[i], "score": float(1 / np.exp(log_p - log_p[i]).sum())})
            yield pa.array(rows, kind)

    return F.arrow_udf(tidy(best), "lang string, score double")(text)


def identify(docs: DataFrame, trained_on: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from ``trained_on`` (lang, text)."""
    pieces = letter_pieces(vocabulary)
    langs, probabilities = learn(trained_on.where(F.col("lang").isNotNull()), pieces)
    found = docs.drop("lang_pred", "score", "_found").withColumn("_found", predict(F.col("text"), langs, pieces, probabilities))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def held_out() -> Column:
    """A fifth of the documents, told by a checksum of the id, is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language per document, with documents that the model did not learn from marked."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = identify(docs.select("doc_id", "text"), docs.where(~held_out()).select("lang", "text"), path)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
