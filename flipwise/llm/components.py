"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flipwise.session import cut_lineage


def both_ways(rows: DataFrame, first: tuple[str, str], second: tuple[str, str]) -> DataFrame:
    """Two links ``a``, ``b`` of every row, from the named columns, in one pass over the rows."""
    ends = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (first, second)]
    return rows.select(F.inline(F.array(*ends)))


def settled(links: DataFrame) -> bool:
    """Whether every node either has one link, to a smaller node, or is the smallest of all it is linked with."""
    both = both_ways(links, ("a", "b"), ("b", "a"))
    ties = F.count_if(F.col("b") < F.col("a")) + F.max((F.col("b") > F.col("a")).cast("int"))
    return both.groupBy("a").agg(ties.alias("ties")).where("ties > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes in ``a``, ``b``.

    Links are rewritten until every node points at its component's smallest node:
    in turn, larger neighbours and smaller neighbours of a node are tied to the
    smallest one around it.  The number of turns grows with the logarithm of the size.
    Each exchange writes files for every partition, however few the links: a turn makes few.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while not settled(links):
        both = both_ways(links, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = both_ways(larger.join(least, "a"), ("b", "m"), ("a", "m"))
        links = cut_lineage(tied.where("a > b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
