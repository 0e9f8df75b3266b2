"""Finds passages of benchmark items in documents, also edited or paraphrased ones.

A pair is reported if enough of the item's words align with a passage by the
Smith-Waterman method.  No such pair is missed: an alignment leaves out so few of an
item's words that some of its rarest ones are always among those matched, close
together.  Only where a document holds these are the words counted that the item
shares with the passage, and only where they could be enough are the two aligned.

Items are taken in blocks of bounded size, each against all documents.

Defined results: null or empty texts match nothing; at least
three words must align, and all of an item that has no more; copies of an item are reported each; a pair is
reported once, with its best alignment; empty tables give an empty result.  Case
does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flipwise.llm.words import Powers, TextWords, text_blocks

#: Words that must align at least, items compared at once, least share of an item that must align.
LEAST, ITEMS, SHARE = 3, 20_000, 0.5
#: Rare words looked for close together, and words of passages compared at once.
RARE, AT_ONCE = 3, 1 << 22
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: score, first and last word in the passage (end exclusive)."""
    width = len(passage)
    places = np.arange(width + 1)
    row, begun = np.zeros(width + 1), places.copy()
    best = (0.0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        above = row[1:] + GAP
        now = np.concatenate([[0.0], np.maximum(diagonal, above)])
        start = np.concatenate([[0], np.where(diagonal >= above, begun[:-1], begun[1:])])
        start, now = np.where(now > 0, start, places), np.maximum(now, 0)
        level = now - GAP * places  # a gap in the item: carry the best earlier cell on
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level >= top, places, 0))
        row, begun = top + GAP * places, start[source]
        if row.max() > best[0]:
            end = int(row.argmax())
            best = float(row[end]), int(begun[end]), end
    return best


class Items:
    """Words of one block of items, and those of them that tell where to look."""

    def __init__(self, ids: list[int], texts: list[str], share: float):
        found = [(i, words_of(text).hashes) for i, text in zip(ids, texts)]
        self.ids, self.words = [i for i, w in found if len(w)], [w for _, w in found if len(w)]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.words]))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.vocabulary >> np.uint64(44)).astype(np.int64)] = True
        self.numbers = [np.searchsorted(self.vocabulary, w) for w in self.words]
        size = np.array([len(w) for w in self.words], int)
        self.need = np.maximum(share * size, np.minimum(size, LEAST))
        #: Every word that does not match costs half a match, which limits how long a passage can be.
        self.reach = (3 * size - 2 * self.need).astype(int)
        self.rare = np.minimum(np.ceil(self.need).astype(int), RARE)
        self.pairs = np.unique(np.concatenate([np.zeros(0, int), *(self.pair(i, n) for i, n in enumerate(self.numbers))]))

    def pair(self, item: int | np.ndarray, number: np.ndarray) -> np.ndarray:
        return item * len(self.vocabulary) + number

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that occur in any item, and their numbers."""
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        number = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        same = self.vocabulary[number] == hashes[at]
        return at[same], number[same]

    def choose_seeds(self, frequency: np.ndarray) -> None:
        """Take as seeds so many of each item's rarest words that any alignment matches ``rare`` of them."""
        owner, seed = [np.zeros(0, int)], [np.zeros(0, int)]
        for i, number in enumerate(self.numbers):
            n = len(number) - int(np.ceil(self.need[i])) + self.rare[i]
            seed.append(np.unique(number[np.argsort(frequency[number], kind="stable")][:n]))
            owner.append(np.full(len(seed[-1]), i))
        owner, seed = np.concatenate(owner), np.concatenate(seed)
        self.owner = owner[np.argsort(seed, kind="stable")]
        self.first = np.searchsorted(np.sort(seed), np.arange(len(self.vocabulary) + 1))


def words_of(text: str) -> TextWords:
    data = np.frombuffer(text.encode(), np.uint8)
    return TextWords(data, np.array([0, len(data)]), Powers())


def word_frequency(docs: DataFrame, items: Items) -> np.ndarray:
    """How often each word of the items occurs in the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, total = Powers(), np.zeros(len(items.vocabulary), np.int64)
        for batch in batches:
            for _, words in text_blocks(batch.column("text"), powers):
                total += np.bincount(items.look_up(words.hashes)[1], minlength=len(total))
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": word, "n": total[word]})

    frequency = np.zeros(len(items.vocabulary), np.int64)
    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    for word, n in rows.toLocalIterator():
        frequency[word] = n
    return frequency


def matches(docs: DataFrame, items: Items) -> DataFrame:
    """Aligned pairs: ``doc_id``, ``item_id``, ``score`` (share of the item), ``first_word``, ``last_word``."""
    kind = "doc_id long, item_id long, score double, first_word long, last_word long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            rows = []
            for row, words in text_blocks(batch.column("text"), powers):
                for doc, item, start, end in passages(words, items):
                    own = items.words[item]
                    score, first, last = align(own, words.hashes[start:end])
                    if score >= items.need[item]:
                        base = start - words.first[doc]
                        rows.append((row + doc, items.ids[item], score / len(own), base + first, base + last))
            best = {(d, i): (s, a, b) for d, i, s, a, b in sorted(rows)}
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[int(d)].as_py() for d, _ in best], pa.int64()),
                "item_id": pa.array([i for _, i in best], pa.int64()),
                **{name: pa.array([x[k] for x in best.values()], t) for k, (name, t) in enumerate(
                    (("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())))}})

    return docs.select("doc_id", "text").mapInArrow(find, kind)


def passages(words: TextWords, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Stretches of words to align: text, item, first and last word (end exclusive)."""
    at, number = items.look_up(words.hashes)
    n = items.first[number + 1] - items.first[number]
    which = np.repeat(items.first[number] - np.cumsum(n) + n, n) + np.arange(n.sum())
    item, place = np.divmod(np.sort(items.owner[which] * len(words.hashes) + np.repeat(at, n)), max(1, len(words.hashes)))
    text = words.text_of_word()[place]
    last = np.arange(len(item)) + items.rare[item] - 1
    near = np.flatnonzero(last < len(item))
    last = last[near]
    close = (item[near] == item[last]) & (text[near] == text[last]) & (place[last] - place[near] < items.reach[item[near]])
    near, last = near[close], last[close]
    item, text = item[near], text[near]
    start = np.maximum(place[last] - items.reach[item] + 1, words.first[text])
    end = np.minimum(place[near] + items.reach[item], words.first[text + 1])
    apart = np.ones(len(item) + 1, bool)  # overlapping stretches are joined
    apart[1:-1] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (start[1:] > end[:-1])
    item, text, start, end = item[apart[:-1]], text[apart[:-1]], start[apart[:-1]], end[apart[1:]]
    known = np.full(len(words.hashes), -1)
    known[at] = number
    group = np.cumsum(end - start) // AT_ONCE
    for part in np.split(np.arange(len(item)), np.flatnonzero(np.diff(group)) + 1):
        if len(part):
            enough = part[most(known, items, item[part], start[part], end[part]) >= items.need[item[part]]]
            yield from zip(*(x[enough].tolist() for x in (text, item, start, end)))


def most(known: np.ndarray, items: Items, item: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A score that no alignment of each item with its stretch exceeds: that of its words in any order and number."""
    size = end - start
    first = np.cumsum(size) - size
    number = known[np.repeat(start - first, size) + np.arange(size.sum())]
    pair = items.pair(np.repeat(item, size), number)
    shared = (number >= 0) & (items.pairs[np.minimum(np.searchsorted(items.pairs, pair), len(items.pairs) - 1)] == pair)
    gain = np.where(shared, MATCH, max(MISMATCH, GAP))
    total = np.cumsum(gain)
    fall = np.repeat(np.arange(len(size)) * 2.0 * size.max() + (total - gain)[first], size)  # keeps the stretches apart
    lowest = np.minimum.accumulate(total - gain - fall)
    return np.maximum.reduceat(total - fall - lowest, first)


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE, at_once: int = ITEMS) -> DataFrame:
    """All pairs of a document and a benchmark item of which it holds at least ``share``."""
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, first_word long, last_word long")
    block: list[tuple[int, str]] = []

    def compared(found: DataFrame) -> DataFrame:
        items = Items(*map(list, zip(*block)), share)
        items.choose_seeds(word_frequency(docs, items))
        block.clear()
        return found.union(matches(docs, items))

    for item in benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        block.append((item["item_id"], item["text"]))
        if len(block) == at_once:
            found = compared(found)
    return compared(found) if block else found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it lies in the document."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
