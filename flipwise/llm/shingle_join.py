"""Exact Jaccard self-join of documents on word shingles, as connected components.

Texts are sets of hashed shingles; equal sets are one class.  Two sets can only be
similar enough if they share a shingle among the first of each in a common order,
so classes meet per such shingle.  The order puts shingles last that a sketch of
fixed size shows to be frequent.

Classes that share too few of their first shingles with any other are left out.
Where classes meet, one of them is the centre, and a class belongs to the family of the
centre with which it shares most.  The sets of a family are compared in blocks: shingles
are hashed into groups, and the counts per group are points in a tree of bounding boxes.
The sum of the smaller coordinates bounds the overlap of two sets, and of a set with a
whole box.  What the tree can't rule out is verified in the block on the full sets, and
each block gives at most a tree of links.  Classes of different families are searched in
the same way where many meet at a shingle; where few do, the first shingles that a pair
shares are counted instead.  Their pairs are tested with finer counts, then verified.

Defined results: null and empty texts have an empty set and stay alone; a text of
fewer words than a shingle is one shingle; documents with equal sets are in one
component; rows that repeat an id are kept; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flipwise.llm.components import components
from flipwise.llm.words import STEP, Powers, TextWords, mix, text_blocks, tidy
from flipwise.session import output_dir

#: The sketch has 2 to this power counters.
SKETCH = 20
#: Count groups of a point, children of a box, points compared in one task.
GROUPS, FANOUT, BLOCK = 256, 16, 2048
#: Groups of the finer counts that surviving pairs are tested with, and classes that are compared without a tree.
FINE, FEW = 4096, 32
#: Classes that share a frequent shingle are first compared within so many parts.
SALTS = 16
#: Shingles of one family that a task compares at once.
BLOCK_SHINGLES = 1_000_000


@dataclass(frozen=True)
class Similar:
    """Similar sets share at least ``percent`` of all their shingles of ``width`` words."""

    percent: int = 75
    width: int = 5

    def linked(self, overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (a + b - overlap)

    def common(self, n):
        """How many first shingles a set of ``n`` (number or column) and a similar, no smaller one have in common."""
        return 1 + (self.percent * n - self.percent * n % 800) / 800

    def prefix(self, n: int) -> int:
        """How many first shingles must be looked at in a set of ``n`` for that to hold."""
        return min(n, n + (-self.percent * n) // 100 + int(self.common(n)))


def shingle_sets(words: TextWords, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    runs = words.runs(width)
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - first >= width:
            found = np.sort(runs[first:end - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif end == first:
            yield np.zeros(0, np.uint64)
        else:
            total = np.uint64([end - first])
            for h in words.hashes[first:end]:
                total = total * STEP + h
            yield mix(total)


def sets_of(batch: pa.RecordBatch, powers: Powers, width: int) -> Iterator[tuple[int | None, np.ndarray]]:
    ids = batch.column("doc_id").to_pylist()
    for row, words in text_blocks(batch.column("text"), powers):
        yield from zip(ids[row:], shingle_sets(words, width))


def digest(shingles: np.ndarray) -> tuple[int, int]:
    """Two sums that tell sets apart."""
    return int(shingles.view(np.int64).sum()), int(mix(shingles ^ STEP).view(np.int64).sum())


def classes_and_sketch(docs: DataFrame, rule: Similar) -> DataFrame:
    """Per document its set's size ``n`` and digest; rows without ``n`` count shingles per sketch cell."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, cells, total = Powers(), np.zeros(1 << SKETCH, np.int64), 0
        for batch in batches:
            rows = []
            for doc, shingles in sets_of(batch, powers, rule.width):
                rows.append((doc, len(shingles), *digest(shingles)))
                np.add.at(cells, (shingles >> np.uint64(64 - SKETCH)).astype(np.int64), 1)
                total += len(shingles)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 4, ["doc_id", "n", "x", "y"])
        often = np.flatnonzero(cells > 4 * total / len(cells) + 8)
        none = pa.nulls(len(often), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(often), pa.array(cells[often])], ["doc_id", "n", "x", "y"])

    return docs.select("doc_id", "text").mapInArrow(tidy(scan), "doc_id long, n long, x long, y long")


def frequency_levels(cells: DataFrame) -> np.ndarray:
    """Per sketch cell, 0 or the binary logarithm of its count; as many rows arrive as there are cells at most."""
    levels = np.zeros(1 << SKETCH, np.uint8)
    for cell, n in cells.groupBy("x").agg(F.sum("y")).collect():
        levels[cell] = int(n).bit_length()
    return levels


def first_shingles(docs: DataFrame, rule: Similar, levels: np.ndarray) -> DataFrame:
    """The shingles under which each set meets others; frequent ones are dealt out over ``salt``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, seen = Powers(), set()
        for batch in batches:
            parts = []
            for doc, shingles in sets_of(batch, powers, rule.width):
                if not len(shingles) or (own := digest(shingles)) in seen:
                    continue  # an equal set of this task was sent already
                seen.add(own)
                level = levels[(shingles >> np.uint64(64 - SKETCH)).astype(np.int64)]
                chosen = np.argsort(level, kind="stable")[:rule.prefix(len(shingles))]
                parts.append((shingles[chosen], np.full(len(chosen), doc), np.where(level[chosen] > 0, 1 + doc % SALTS, 0)))
            if parts:
                shingle, doc, salt = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(doc), pa.array(salt.astype(np.int8))],
                                                 ["shingle", "doc_id", "salt"])

    return docs.select("doc_id", "text").mapInArrow(tidy(scan), "shingle long, doc_id long, salt byte")


def counts(shingles: np.ndarray, groups: int) -> np.ndarray:
    """A set as a point: how many of its hashes fall into each group."""
    return np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.uint32)


def fine_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint32)


def full_sets(docs: DataFrame, rule: Similar) -> DataFrame:
    """``node``, its set as packed 64-bit hashes, its size, and as counts per group of hashes, coarse and fine."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            rows = [(d, len(s), s.tobytes(), counts(s, GROUPS).tobytes(), zlib.compress(counts(s, FINE).tobytes(), 1))
                    for d, s in sets_of(batch, powers, rule.width)]
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                                             ["node", "n", "shingles", "counts", "fine"])

    return docs.select("doc_id", "text").mapInArrow(tidy(scan), "node long, n long, shingles binary, counts binary, fine binary")


def verified(pairs: DataFrame, sets: DataFrame, rule: Similar) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar."""

    def overlap(a: bytes, b: bytes) -> int:
        return len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))

    return compared(pairs, sets, "shingles", overlap, rule)


def not_ruled_out(pairs: DataFrame, sets: DataFrame, rule: Similar) -> DataFrame:
    """The pairs whose fine counts allow them to be similar."""

    def bound(a: bytes, b: bytes) -> int:
        return int(np.minimum(fine_counts(a), fine_counts(b)).sum())

    return compared(pairs, sets, "fine", bound, rule)


def compared(pairs: DataFrame, sets: DataFrame, column: str, overlap: Callable[[bytes, bytes], int], rule: Similar) -> DataFrame:
    """The pairs that are similar if a column of both sides tells their overlap."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = np.array([overlap(a.as_py(), b.as_py()) for a, b in zip(batch.column("left"), batch.column("right"))], np.int64)
            sizes = (batch.column(c).to_numpy() for c in ("n_left", "n_right"))
            yield batch.select(["a", "b"]).filter(pa.array(rule.linked(common, *sizes)))

    left = sets.select(F.col("node").alias("a"), F.col(column).alias("left"), F.col("n").alias("n_left"))
    right = sets.select(F.col("node").alias("b"), F.col(column).alias("right"), F.col("n").alias("n_right"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(compare, "a long, b long")


class CountTree:
    """Points of counts in boxes, boxes in larger boxes; each box keeps the largest counts inside."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*points.T[:3], sizes))
        self.sizes = sizes[self.order]
        self.levels = [points[self.order]]
        while len(self.levels[-1]) > FANOUT:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT)))

    def search(self, point: np.ndarray, size: int, rule: Similar) -> np.ndarray:
        """Places of all points whose sets can be similar to the given one."""
        least = -(-rule.percent * size // 100)
        inside = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            bound = np.minimum(self.levels[depth][inside], point).sum(axis=1, dtype=np.int32)
            inside = inside[bound >= least]
            if depth:
                inside = (inside[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = inside[inside < len(self.levels[depth - 1])]
            else:
                bound = bound[bound >= least].astype(np.int64)
                inside = inside[rule.linked(bound, self.sizes[inside], size)]
        return self.order[inside]


class Holders:
    """For sets in one block: which of them hold each shingle."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        _, self.tokens = np.unique(np.concatenate(sets), return_inverse=True)
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.holder = np.repeat(np.arange(len(sets)), sizes)[np.argsort(self.tokens, kind="stable")]
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(self.tokens))])

    def overlap(self, row: int) -> np.ndarray:
        """How many shingles every set has in common with the given one."""
        own = self.tokens[self.first[row]:self.first[row + 1]]
        held = self.begin[own + 1] - self.begin[own]
        at = np.arange(held.sum()) + np.repeat(self.begin[own] - np.cumsum(held) + held, held)
        return np.bincount(self.holder[at], minlength=len(self.first) - 1)


def tree_links(rule: Similar):
    """For one block of a family: verified links between components, as few as join them all.

    ``searched`` classes look for others in the tree.  Once the family's centre has, members
    of its component need not: those outside look for them.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, sizes, searched = (rows[c].to_numpy() for c in ("node", "n", "searched"))
        group = np.unique(rows["component"], return_inverse=True)[1]
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        points = np.stack([counts(s, GROUPS) for s in sets]).astype(np.int32)
        tree, holders, links = CountTree(points, sizes), Holders(sets), []
        centre = np.flatnonzero(nodes == rows["family"].iloc[0])[:1]
        for row in [*centre[searched[centre]], *np.flatnonzero(searched)]:
            if len(centre) and row != centre[0] and group[row] == group[centre[0]]:
                continue
            near = tree.search(points[row], sizes[row], rule)
            near = near[group[near] != group[row]]
            if not len(near):
                continue
            near = near[rule.linked(holders.overlap(row)[near], sizes[near], sizes[row])]
            for other in near[np.unique(group[near], return_index=True)[1]]:
                links.append((nodes[row], nodes[other]))
                group[group == group[other]] = group[row]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return search


def family_links(family: DataFrame, sets: DataFrame, rule: Similar, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links that join all similar classes of each family; ``family`` has ``node`` and ``family``.

    A large family is dealt out over blocks, each with the centre.  Then what is still
    apart from the centre visits the other blocks.
    """

    def linked(members: DataFrame) -> DataFrame:
        rows = members.join(sets.select("node", "n", "shingles"), "node")
        return stored(rows.groupBy("family", "block").applyInPandas(tree_links(rule), "a long, b long"), "links")

    blocks = family.join(sets.select("node", "n"), "node").groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    members = family.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    place = F.explode(F.when(F.col("node") == F.col("family"), every).otherwise(F.array("block")))
    links = linked(members.select("family", place.alias("block"), "node", F.col("node").alias("component"), F.lit(True).alias("searched")))

    members = members.where("blocks > 1").join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    centres = members.where("node = family").select("family", F.col("component").alias("central"))
    visits = members.join(centres, "family").where("component <> central").withColumn("to", F.explode(every)).where("to <> block")
    columns = "node", "component"
    return links.union(linked(members.select("family", "block", *columns, F.lit(False).alias("searched")).union(
        visits.select("family", "to", *columns, F.lit(True)))))


def tree_pairs(rule: Similar):
    """For one block of classes against another: pairs of different components and families that their counts can't rule out.

    Every such pair has a class outside the largest component, so only those are searched for.
    Classes meet at many shingles, so what the tree leaves is tested with the finer counts
    here: sent on, each unlike pair would be a row for every shingle it shares.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.frombuffer(b"".join(rows["counts"]), np.uint32).reshape(-1, GROUPS).astype(np.int32)
        nodes, component, family, side, sizes = (rows[c].to_numpy() for c in ("node", "component", "family", "side", "n"))
        names, members = np.unique(component, return_counts=True)
        largest, found = names[members.argmax()], [np.zeros((0, 2), np.int64)]
        fine = cache(lambda row: fine_counts(rows["fine"].iat[row]))
        for own, other in ((0, 1), (1, 0), (2, 2)):
            searched, facing = np.flatnonzero((side == own) & (component != largest)), np.flatnonzero(side == other)
            if not len(searched) or not len(facing):
                continue
            tree = CountTree(points[facing], sizes[facing])
            for i in searched:
                j = facing[tree.search(points[i], sizes[i], rule)]
                j = j[(component[j] == largest) | (component[j] != component[i]) & (nodes[i] < nodes[j])]
                j = j[family[j] != family[i]]
                common = np.array([np.minimum(fine(i), fine(x)).sum() for x in j], np.int64)
                j = j[rule.linked(common, sizes[j], sizes[i])]
                found.append(np.stack([np.minimum(nodes[i], nodes[j]), np.maximum(nodes[i], nodes[j])], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return search


def star_pairs(meeting: DataFrame) -> DataFrame:
    """In every group of classes that share a shingle, the class that shares most with others against the rest.

    Groups of frequent shingles are compared part by part, then their centres.
    ``best`` marks the centre with which a class shares most.
    """
    share = F.struct("weight", "node")
    parts = meeting.withColumn("centre", F.max(share).over(Window.partitionBy("shingle", "salt")))
    centres = parts.where("salt > 0").select("shingle", F.col("centre.weight").alias("weight"), F.col("centre.node").alias("node")).distinct()
    centres = centres.withColumn("centre", F.max(share).over(Window.partitionBy("shingle")))
    pairs = parts.select("node", "centre.node").union(centres.select("node", "centre.node")).toDF("a", "b")
    pairs = pairs.where("a <> b").groupBy("a", "b").agg(F.count("*").alias("shared"))
    best = F.struct("shared", "b") == F.max(F.struct("shared", "b")).over(Window.partitionBy("a"))
    return pairs.select("a", "b", best.alias("best"))


def remaining_pairs(meeting: DataFrame, family: DataFrame, grouped: DataFrame, sets: DataFrame, rule: Similar) -> DataFrame:
    """Pairs of classes in different components and families that share enough first shingles or pass the tree.

    Groups of few classes count what each pair shares in them.  A similar pair that
    shares too little there also shares a shingle of many classes, and is found by its tree.
    """
    rows = meeting.select("shingle", "node", "n").join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rows = rows.join(family, "node")
    groups = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
                                         F.min("family").alias("from"), F.max("family").alias("to"),
                                         F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"))
    groups = groups.where("low < high and `from` < `to`").groupBy("size", "members").agg(F.min("shingle").alias("shingle"), F.count("*").alias("times"))
    rows = rows.join(groups.drop("members"), "shingle")  # equal groups once
    few = rows.where(F.col("size") <= FEW).select("shingle", "times", F.struct("node", "component", "family", "n").alias("a"))
    pairs = few.join(few.select("shingle", F.col("a").alias("b")), "shingle")
    pairs = pairs.where("a.node < b.node and a.component <> b.component and a.family <> b.family")
    pairs = pairs.groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.least("a.n", "b.n").alias("n")).agg(F.sum("times").alias("shared"))
    pairs = pairs.where(F.col("shared") >= rule.common(F.col("n"))).select("a", "b")

    rows = rows.where(F.col("size") > FEW).withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    own = F.pmod(F.xxhash64("node"), "blocks")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("shingle", "node", "component", "family", "n", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"))
    searched = rows.join(sets.select("node", "counts", "fine"), "node").groupBy("shingle", "i", "j").applyInPandas(tree_pairs(rule), "a long, b long")
    return not_ruled_out(pairs, sets, rule).union(searched).distinct()


def near_duplicates(docs: DataFrame, rule: Similar = Similar()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over similar texts."""
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(path := output_dir(spark, f"shingle_join_{name}"))
        return spark.read.schema(rows.schema).parquet(path)

    scanned = stored(classes_and_sketch(docs, rule), "classes")
    levels = frequency_levels(scanned.where("n is null"))
    known = scanned.where("n is not null")
    classes = known.where("n > 0").groupBy("n", "x", "y").agg(F.min("doc_id").alias("node"))

    met = first_shingles(docs, rule, levels).withColumn("together", F.count("*").over(Window.partitionBy("shingle", "salt")))
    met = stored(met.where("together > 1 or salt > 0").drop("together"), "met")
    node_of = known.join(classes, ["n", "x", "y"]).select("doc_id", "n", "node")
    meeting = met.join(node_of, "doc_id").groupBy("shingle", "node").agg(F.min("salt").alias("salt"), F.first("n").alias("n"))
    others = F.count("*").over(Window.partitionBy("shingle", "salt"))
    shared = F.count("*").over(Window.partitionBy("node"))
    meeting = meeting.withColumn("others", others).where("others > 1 or salt > 0").withColumn("shared", shared)
    smallest = F.ceil(F.col("n") * rule.percent / 100)  # of the sets that can be similar
    meeting = meeting.where(F.col("shared") >= rule.common(smallest))
    meeting = stored(meeting.select("shingle", "salt", "node", "n", (F.col("shared") / F.col("n")).alias("weight")), "meeting")
    nodes = meeting.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(full_sets(docs.join(nodes, "doc_id", "left_semi"), rule), "sets")

    stars = star_pairs(meeting).where("best").select(F.col("a").alias("node"), F.col("b").alias("family"))
    family = stored(stars, "families")
    centres = family.select(F.col("family").alias("node"), "family").distinct()
    links = family_links(family.union(centres).distinct(), sets, rule, stored)
    home = meeting.select("node").distinct().join(family, "node", "left").withColumn("family", F.coalesce("family", "node"))
    more = verified(remaining_pairs(meeting, home, components(links), sets, rule), sets, rule)
    grouped = components(links.union(more))
    named = node_of.join(grouped, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component_id"))
    alone = known.where("n = 0").select("doc_id", F.col("doc_id").alias("component_id"))
    sizes = known.select("doc_id", F.col("n").alias("n_shingles"))
    return sizes.join(named.union(alone).distinct(), "doc_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
