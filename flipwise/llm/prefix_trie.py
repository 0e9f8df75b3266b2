"""Prefix trie over conversations: which ones begin alike, and how much text they share.

Two conversations share a node for every number of first turns (role and text) that
they have in common.  A conversation's path is one digest per turn, so in sorted
order the members of a node are neighbours.  The paths are range partitioned, and
only nodes on the paths at the partition borders can have members in more than one
partition.  These border paths form a small trie, the skeleton, which is broadcast.
Each partition reads its sorted paths once, keeps the open path on a stack, and
finishes every node outside the skeleton itself.  For skeleton nodes it gives partial
sums, which are added up.

Defined results: a null role or text counts as empty, null turns as none; a
conversation without turns is a member of the root only; each row is a member, also
one that repeats an id; equal conversations, however many, are spread over partitions
by their ids; other columns are ignored; an empty table gives no node.  The turns of
one conversation are held in one row, so its texts must fit a task; the texts of
different conversations are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipwise.session import cut_lineage, output_dir

#: Hexadecimal digits that stand for a turn in a path.
KEY = 32
#: Rows in a batch that a task gives back, and conversation ids in one row of ends.
BATCH = 8192

NODE_COLUMNS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
FOUND = pa.schema([("node", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("n_convs", pa.int64()),
                   ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                   ("size", pa.int64()), ("skeleton", pa.int64()), ("below", pa.int64()), ("ends", pa.list_(pa.int64())), ("place", pa.int64())])
FOUND_COLUMNS = ("node binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
                 "size long, skeleton long, below long, ends array<long>, place long")


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (a digest per turn, joined) and ``sizes`` (code points per text)."""
    empty = F.lit("")
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))

    def key(turn):
        role, text = (F.coalesce(turn[c], empty) for c in ("role", "text"))
        return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, KEY)

    return conversations.select("conv_id", F.array_join(F.transform(turns, key), "").alias("path"),
                                F.transform(turns, lambda t: F.length(F.coalesce(t["text"], empty))).alias("sizes"))


class Skeleton:
    """The trie of the paths that go on across a partition border; node 0 is the root."""

    def __init__(self):
        self.children: dict[tuple[int, str], int] = {}
        self.parents: list[int | None] = [None]

    def add(self, before: str, after: str) -> None:
        """Add what the last path before a border and the first one after it share."""
        at = 0
        for i in range(0, min(len(before), len(after)), KEY):
            key = after[i:i + KEY]
            if before[i:i + KEY] != key:
                break
            if (at, key) not in self.children:
                self.children[at, key] = len(self.parents)
                self.parents.append(at)
            at = self.children[at, key]


def skeleton_of(paths: DataFrame) -> Skeleton:
    """The skeleton of sorted partitions; two paths per partition reach the driver."""
    row = F.struct("path", "conv_id")
    borders = paths.groupBy(F.spark_partition_id().alias("at")).agg(F.min(row).alias("first"), F.max(row).alias("last")).orderBy("at").collect()
    skeleton = Skeleton()
    for before, after in zip(borders, borders[1:]):
        skeleton.add(before["last"]["path"], after["first"]["path"])
    return skeleton


class Node:
    """A node on the open path; ``skeleton`` is its number there, if it has one."""

    __slots__ = ("key", "size", "name", "skeleton", "conv_id", "n_convs", "children", "leaves", "saved")

    def __init__(self, key: str, size: int, name: bytes, skeleton: int | None):
        self.key, self.size, self.name, self.skeleton = key, size, name, skeleton
        self.conv_id, self.n_convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0

    def count(self, conv_id: int, n: int) -> None:
        self.n_convs += n
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)


def local_nodes(skeleton: Skeleton):
    """For sorted paths: every node as its last member has passed, with its place in that order, and all ends.

    A skeleton node's sums are partial, and count neither its skeleton children nor itself as a leaf.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, stack, ended = [], [], []
        place = 0

        def close() -> None:
            nonlocal place
            node = stack.pop()
            above = stack[-1] if stack else None
            place += 1
            if node.skeleton is None:
                node.leaves += not node.children
                node.saved += (node.n_convs - 1) * node.size
                above.children += 1
            else:
                node.saved += node.n_convs * node.size
            if above:
                above.count(node.conv_id, node.n_convs)
                above.leaves += node.leaves
                above.saved += node.saved
            rows.append((node.name, node.conv_id, len(stack), node.n_convs, node.children, node.leaves, node.saved,
                         node.size, node.skeleton, above.skeleton if above else None, None, place))

        def flush_ends() -> None:
            if ended:
                rows.append((stack[-1].name, ended[0], None, None, None, None, None, None, None, None, ended.copy(), None))
                ended.clear()

        def packed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FOUND.types)], schema=FOUND)
            rows.clear()
            return batch

        last = None
        for batch in batches:
            for conv_id, path, sizes in zip(*(batch.column(c) for c in ("conv_id", "path", "sizes"))):
                conv_id, path = conv_id.as_py(), path.as_py()
                if path != last:
                    flush_ends()
                    shared, depth = 1, len(path) // KEY
                    while shared < len(stack) and shared <= depth and stack[shared].key == path[(shared - 1) * KEY:shared * KEY]:
                        shared += 1
                    while len(stack) > max(shared, 1):
                        close()
                        if len(rows) >= BATCH:
                            yield packed()
                    if not stack:
                        stack.append(Node("", 0, b"", 0))
                    if len(stack) <= depth:
                        sizes = sizes.as_py()
                    while len(stack) <= depth:
                        above, key = stack[-1], path[(len(stack) - 1) * KEY:len(stack) * KEY]
                        name = hashlib.blake2b(above.name + bytes.fromhex(key), digest_size=16).digest()
                        in_skeleton = None if above.skeleton is None else skeleton.children.get((above.skeleton, key))
                        stack.append(Node(key, sizes[len(stack) - 1], name, in_skeleton))
                    last = path
                stack[-1].count(conv_id, 1)
                ended.append(conv_id)
                if len(ended) >= BATCH:
                    flush_ends()
            if len(rows) >= BATCH:
                yield packed()
        flush_ends()
        while stack:
            close()
            if len(rows) >= BATCH:
                yield packed()
        if rows:
            yield packed()

    return scan


def with_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``parent_conv_id`` to nodes that come after their parents; it stays null below skeleton nodes."""
    at: list[int | None] = []
    for batch in batches:
        parents = []
        for conv_id, depth, below in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "below"))):
            if depth is None:
                parents.append(None)
                continue
            at.extend([None] * (depth + 1 - len(at)))
            at[depth] = conv_id
            parents.append(at[depth - 1] if depth and below is None else None)
        yield batch.append_column("parent_conv_id", pa.array(parents, pa.int64()))


def finished_skeleton(partial: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """The skeleton's nodes with their whole sums: number, name, and the columns of a node.

    Spark adds up what the partitions found; one row per skeleton node is left.
    """
    sums = [F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    added = partial.groupBy("skeleton", "node", "depth", "size").agg(F.min("conv_id"), *sums).collect()
    found = {number: [name, depth, size, *rest] for number, name, depth, size, *rest in added}
    more = {number: [0, 0, 0] for number in found}  # children, leaves and size of text that the partitions did not count
    for number in sorted(found, reverse=True):  # children come after their parents
        more[number][1] += found[number][5] + more[number][0] == 0
        more[number][2] += found[number][2]
        if (above := skeleton.parents[number]) is not None:
            more[above] = [more[above][0] + 1, more[above][1] + more[number][1], more[above][2] + more[number][2]]
    rows = []
    for number, (name, depth, _, conv_id, n_convs, children, leaves, saved) in found.items():
        above = skeleton.parents[number]
        rows.append((number, name, conv_id, depth, None if above is None else found[above][3], n_convs,
                     children + more[number][0], leaves + more[number][1], saved - more[number][2]))
    return rows


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of ``conversations`` (``conv_id``, ``turns``: array of role and text, in order).

    First its nodes: ``node`` (a name), ``conv_id`` (smallest member) and ``depth``, which
    say where to find the node's turns; ``parent_conv_id`` (the parent's ``conv_id``),
    ``n_convs`` (members), ``n_children``, and over the node and all below it ``n_leaves``
    and ``saved_tokens`` (code points of text that need no second copy).
    Then its ends: ``node`` and ``ends``, the conversations that end there, in rows of
    bounded length; ids ascend within a row, and rows of one node do not overlap.
    """
    spark = conversations.sparkSession
    keys = "path", "conv_id"
    paths = cut_lineage(conversation_paths(conversations).repartitionByRange(*keys).sortWithinPartitions(*keys))
    skeleton = skeleton_of(paths)
    found = paths.mapInArrow(local_nodes(skeleton), FOUND_COLUMNS).sortWithinPartitions(F.desc("place"))
    found = found.mapInArrow(with_parents, FOUND_COLUMNS + ", parent_conv_id long")
    found.write.parquet(path := output_dir(spark, "prefix_trie"))
    found = spark.read.schema(found.schema).parquet(path)

    border = spark.createDataFrame(finished_skeleton(found.where("skeleton is not null"), skeleton), f"skeleton long, node binary, {NODE_COLUMNS}")
    above = border.select(F.col("skeleton").alias("below"), F.col("conv_id").alias("above"))
    own = found.where("depth is not null and skeleton is null").join(F.broadcast(above), "below", "left")
    own = own.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = border.columns[1:]
    return own.select(columns).union(border.select(columns)), found.where("ends is not null").select("node", "ends")


def ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows of ends sorted by node and first id: SHA-256 of each node's ids, joined by commas."""
    node = digest = None
    for batch in batches:
        done = []
        for name, ends in zip(*(batch.column(c).to_pylist() for c in ("node", "ends"))):
            text = ",".join(map(str, ends)).encode()
            if name == node:
                digest.update(b"," + text)
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def trie_report(conversations: DataFrame) -> DataFrame:
    """All nodes, with a digest of the conversations that end at each."""
    nodes, ends = prefix_trie(conversations)
    ends = ends.repartition("node").sortWithinPartitions("node", F.col("ends")[0])
    digests = ends.mapInArrow(ends_digests, "node binary, ends_sha256 string")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    return nodes.join(digests, "node", "left").withColumn("ends_sha256", digest).drop("node")
