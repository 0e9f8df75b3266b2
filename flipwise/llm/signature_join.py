"""Near-duplicate documents from colliding MinHash signatures, confirmed on full shingle sets.

Texts are sets of hashed word shingles; equal sets are one class.  A class has a
signature of a few smallest hashes, and is posted under every coordinate and its value.
Similar sets agree in most coordinates, so pairs that agree in fewer than a threshold
are no candidates.  A pair above it must meet in a list that is not among the longest of
either class; only those shorter lists are merged (the prefix), and the long ones, which
hold passages that many documents share, are skipped: there the signatures themselves
are compared.

In each list one class, met often elsewhere too, is the centre.  A class joins the family
of the centre that it meets most.  The sets of a family are compared in blocks of bounded
size, each giving at most a tree of links.  What meets outside its own family is compared
by signature and then by set.

A pair of exactly the least similarity is no candidate in about one of a million cases;
more similar pairs are missed less.  Every reported link is exact.

Defined results: null and empty texts have an empty set and stay alone; a text of fewer
words than a shingle is one shingle; documents with equal sets are in one component; rows
that repeat an id are kept; very long texts count whole; other columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flipwise.llm.components import components
from flipwise.llm.shingle_join import Similar, digest, sets_of, verified
from flipwise.llm.words import Powers
from flipwise.session import output_dir

#: Sets are similar from four fifths of all their four-word shingles.
RULE = Similar(percent=80, width=4)
#: Coordinates of a signature, and how many of them candidates have in common.
COORDINATES, MATCHES = 32, 14
#: Shingles of one family, and classes of one list, that a task compares at once.
BLOCK_SHINGLES, BLOCK_CLASSES = 4_000_000, 4096

FACTORS = np.random.default_rng(7).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each set (none is empty) its smallest 32-bit hash under every factor."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(flat * factor >> np.uint64(32), starts) for factor in FACTORS], axis=1).astype(np.uint32)


def signed_documents(docs: DataFrame, rule: Similar) -> DataFrame:
    """Per document its set's size ``n`` and digest ``x``, ``y``, and its signature (null for an empty set)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            ids, rows, sets, size = [], [], [], 0

            def packed() -> pa.RecordBatch:
                found = signatures(sets).view(np.int32).tolist() if sets else []
                signs = iter(found)
                columns = [pa.array(ids, pa.int64()), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)),
                           pa.array([next(signs) if r[0] else None for r in rows], pa.list_(pa.int32()))]
                return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "x", "y", "signature"])

            for doc, shingles in sets_of(batch, powers, rule.width):
                ids.append(doc)
                rows.append((len(shingles), *digest(shingles)))
                if len(shingles):
                    sets.append(shingles)
                if (size := size + len(shingles)) > 1 << 18:
                    yield packed()
                    ids, rows, sets, size = [], [], [], 0
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n long, x long, y long, signature array<int>")


def packed_sets(docs: DataFrame, rule: Similar) -> DataFrame:
    """``node``, the size ``n`` of its set, and its hashes in ``shingles``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            rows = [(doc, len(s), s.tobytes()) for doc, s in sets_of(batch, powers, rule.width)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                                             ["node", "n", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(scan, "node long, n long, shingles binary")


def short_lists(classes: DataFrame) -> DataFrame:
    """``list`` and ``node``: where classes must meet to agree in enough coordinates.

    Lists are ordered by length.  Two classes with ``MATCHES`` lists in common share one
    that is not among the last ``MATCHES - 1`` lists of either.  ``met`` is the number of
    classes in all the lists that are kept for a node.
    """
    place = F.col("i").cast("long") * (1 << 32) + F.col("value").cast("long")
    posted = classes.select("node", F.posexplode("signature").alias("i", "value")).select("node", place.alias("list"))
    lengths = posted.groupBy("list").agg(F.count("*").alias("length")).where("length > 1")
    own = posted.join(lengths, "list").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("length", "list"))).alias("lists"))
    kept = F.slice("lists", 1, F.size("lists") - MATCHES + 1)  # at most one per coordinate
    own = own.where(F.size("lists") >= MATCHES).select("node", kept.alias("lists"))
    met = F.aggregate("lists", F.lit(0).cast("long"), lambda total, x: total + x["length"])
    return own.select("node", met.alias("met"), F.explode("lists.list").alias("list"))


def families(lists: DataFrame) -> DataFrame:
    """``node`` and ``family``: the centre that the node meets in most lists; centres are in their own family too."""
    centre = F.max(F.struct("met", (-F.col("node")).alias("order")))
    centres = lists.groupBy("list").agg(centre.alias("centre"), F.count("*").alias("length")).where("length > 1")
    shared = lists.join(centres, "list").where("node <> -centre.order").groupBy("node", "centre").agg(F.count("*").alias("times"))
    best = shared.groupBy("node").agg(F.max(F.struct("times", "centre")).alias("best"))
    found = best.select("node", (-F.col("best.centre.order")).alias("family"))
    return found.union(found.select("family", "family")).distinct()


def tree_of_links(rule: Similar):
    """Links between the sets of a block that join different components, as few as join them all.

    ``searched`` sets are compared with all others of the block.  Once the family's centre
    has been, members of its component need no search: what they are linked to finds them.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["searched", "node"], ascending=[False, True], ignore_index=True)
        nodes, sizes, group = rows["node"].to_numpy(), rows["n"].to_numpy(), np.unique(rows["component"], return_inverse=True)[1]
        _, tokens = np.unique(np.frombuffer(b"".join(rows["shingles"]), np.uint64), return_inverse=True)
        first = np.concatenate([[0], np.cumsum(sizes)])
        order = np.argsort(tokens, kind="stable")
        holder = np.repeat(np.arange(len(rows)), sizes)[order]  # of every shingle in turn
        begin = np.concatenate([[0], np.cumsum(np.bincount(tokens))])
        centre = np.flatnonzero(nodes == rows["family"].iloc[0])
        searched = np.flatnonzero(rows["searched"].to_numpy())
        links = []
        for row in np.concatenate([centre[rows["searched"].to_numpy()[centre]], searched]):
            if len(centre) and row != centre[0] and group[row] == group[centre[0]]:
                continue
            own = tokens[first[row]:first[row + 1]]
            counts = begin[own + 1] - begin[own]
            at = np.arange(counts.sum()) + np.repeat(begin[own] - np.cumsum(counts) + counts, counts)
            overlap = np.bincount(holder[at], minlength=len(rows))
            similar = np.flatnonzero(rule.linked(overlap, sizes, sizes[row]) & (group != group[row]))
            for other in similar[np.unique(group[similar], return_index=True)[1]]:
                links.append((nodes[row], nodes[other]))
                group[group == group[other]] = group[row]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return search


def family_links(members: DataFrame, sets: DataFrame, rule: Similar) -> DataFrame:
    """Links within blocks of a family; ``members`` has ``family``, ``block``, ``node``, ``component`` and ``searched``."""
    return members.join(sets, "node").groupBy("family", "block").applyInPandas(tree_of_links(rule), "a long, b long")


def agreeing_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one list that agree in enough coordinates and are neither in one family nor in one component."""
    signs = np.stack(rows["signature"].to_numpy())
    nodes, family, component, side = (rows[c].to_numpy() for c in ("node", "family", "component", "side"))
    names, members = np.unique(family, return_counts=True)
    found = [np.zeros((0, 2), np.int64)]
    for row in np.flatnonzero(family != names[members.argmax()]):
        others = np.flatnonzero((component != component[row]) & (family != family[row]) & ((side != side[row]) | (side == 2)))
        others = nodes[others[(signs[others] == signs[row]).sum(axis=1) >= MATCHES]]
        found.append(np.stack([np.minimum(others, nodes[row]), np.maximum(others, nodes[row])], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()


def with_components(rows: DataFrame, grouped: DataFrame) -> DataFrame:
    return rows.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame, rule: Similar = RULE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over similar texts."""
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(path := output_dir(spark, f"signature_join_{name}"))
        return spark.read.schema(rows.schema).parquet(path)

    known = stored(signed_documents(docs, rule), "signed")
    classes = known.where("n > 0").groupBy("n", "x", "y").agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    classes = stored(classes, "classes")
    lists = stored(short_lists(classes), "lists")
    family = stored(families(lists), "families")
    sets = stored(packed_sets(docs.join(family.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), rule), "sets")

    blocks = family.join(sets.select("node", "n"), "node").groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    members = family.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    everywhere = F.when(F.col("node") == F.col("family"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = members.select("family", F.explode(everywhere).alias("block"), "node", F.col("node").alias("component"), F.lit(True).alias("searched"))
    links = stored(family_links(first, sets, rule), "links")

    # what is still apart from a large family's centre is compared with its other blocks
    grouped = components(links)
    members = with_components(members.where("blocks > 1"), grouped)
    centres = members.where("node = family").select("family", F.col("component").alias("central"))
    apart = members.join(centres, "family").where("component <> central").drop("central")
    visits = apart.withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("to <> block")
    columns = "family", "block", "node", "component"
    second = members.select(*columns, F.lit(False).alias("searched")).union(visits.select("family", "to", "node", "component", F.lit(True)))
    links = links.union(stored(family_links(second, sets, rule), "links"))

    grouped = components(links)
    home = family.groupBy("node").agg(F.max(F.when(F.col("family") != F.col("node"), F.col("family"))).alias("family"))
    rows = with_components(lists.join(home, "node").withColumn("family", F.coalesce("family", "node")), grouped)
    mixed = rows.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("family").alias("from"),
                                     F.max("family").alias("to"), F.count("*").alias("length")).where("low < high and `from` < `to`")
    rows = rows.join(mixed.select("list", F.ceil(F.col("length") / BLOCK_CLASSES).alias("blocks")), "list")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    rows = rows.select("list", "node", "family", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), side.alias("side"))
    pairs = rows.join(classes.select("node", "signature"), "node").groupBy("list", "i", "j").applyInPandas(agreeing_pairs, "a long, b long")
    links = links.union(verified(stored(pairs.distinct(), "pairs"), sets, rule))

    grouped = components(links)
    named = known.join(classes.select("n", "x", "y", "node"), ["n", "x", "y"], "left").join(grouped, "node", "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node", "doc_id").alias("component_id"))


def documents_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates; the first of each group is kept."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
