"""Positions and prefix sums over a global order, without a single-task window.

``Window.orderBy`` with no partition (or partitioned by a key that holds a third
of the rows) sends everything to one task.  Instead the rows are range
partitioned and sorted by the order (``orderBy``), tagged with the partition id
and the in-partition sequence from ``monotonically_increasing_id``, and
checkpointed so the boundaries stay fixed.  A small per-(group, partition)
table then gives each partition its offset; the result is joined back by
partition id.  Every step is parallel in the number of partitions, and the only
table that is broadcast has at most (partitions + groups) rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .joins import broadcast_checked


def sorted_chunks(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = ()) -> DataFrame:
    """``df`` sorted by (groups, order), tagged with ``_pid`` and ``_mid``, checkpointed."""
    keyed = (df.orderBy(*[F.col(g).asc_nulls_last() for g in groups], *order)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_mid", F.monotonically_increasing_id()))
    return cut_lineage(keyed)


def chunk_offsets(keyed: DataFrame, groups: Sequence[str] = (),
                  sums: Mapping[str, Column] | None = None) -> DataFrame:
    """Per (group, partition): row count, first ``_mid``, and totals before it.

    Columns: groups, ``_pid``, ``_n``, ``_first``, ``_before_n`` and for each
    entry of ``sums`` the chunk total ``{name}`` and ``_before_{name}``.
    """
    sums = dict(sums or {})
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")]
    aggs += [F.sum(c).alias(name) for name, c in sums.items()]
    chunks = keyed.groupBy(*groups, "_pid").agg(*aggs)
    w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = {"_before_n": F.coalesce(F.sum("_n").over(w), F.lit(0))}
    for name in sums:
        before[f"_before_{name}"] = F.coalesce(F.sum(name).over(w), F.lit(0))
    return chunks.withColumns(before)


def with_positions(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (),
                   name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order`` within its group.

    Ties are broken arbitrarily but consistently; pass a unique last key for a
    deterministic result.
    """
    keyed = sorted_chunks(df, order, groups)
    chunks = chunk_offsets(keyed, groups).select(*groups, "_pid", "_first", "_before_n")
    out = keyed.join(broadcast_checked(chunks), [*groups, "_pid"], "inner")
    out = out.withColumn(name, F.col("_before_n") + (F.col("_mid") - F.col("_first")) + F.lit(1))
    return out.drop("_pid", "_mid", "_first", "_before_n")
