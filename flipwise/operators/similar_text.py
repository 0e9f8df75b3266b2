"""Equi-join of texts that differ by a few typing errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(text: str, length: Column, part: Column, parts: int, shift: Column) -> Column:
    """The part of ``text`` where a text of ``length`` has its piece number ``part``, moved by ``shift``."""
    begin, end = F.floor(length * part / parts), F.floor(length * (part + 1) / parts)
    found = F.substr(F.col(text), (begin + shift + 1).cast("int"), (end - begin).cast("int"))
    return F.when((begin + shift >= 0) & (end + shift <= F.length(text)), found)


def similar_pairs(left: DataFrame, right: DataFrame, on: Sequence[str], left_text: str, right_text: str, edits: int) -> DataFrame:
    """Pairs of rows equal in ``on`` whose texts are at most ``edits`` single-letter edits apart.

    The right texts are cut into one piece more than there may be edits, so at least
    one piece is unchanged in a similar text, at most ``edits`` letters away from its
    place.  Rows meet on such pieces only, and the distance is checked then.  Give
    distinct rows: each pair of rows comes back once, with the columns of both and
    ``edits``.  Rows with a NULL text or key meet nothing.
    """
    parts = edits + 1
    pieces = right.withColumn("_part", F.explode(F.array(*map(F.lit, range(parts))))).withColumn("_length", F.length(right_text))
    pieces = pieces.withColumn("_piece", _piece(right_text, F.col("_length"), F.col("_part"), parts, F.lit(0)))
    near = F.sequence(F.length(left_text) - edits, F.length(left_text) + edits)
    probes = left.withColumn("_length", F.explode(near)).withColumn("_part", F.explode(F.array(*map(F.lit, range(parts)))))
    shifted = F.array(*[_piece(left_text, F.col("_length"), F.col("_part"), parts, F.lit(shift)) for shift in range(-edits, edits + 1)])
    probes = probes.withColumn("_piece", F.explode(F.array_distinct(F.array_compact(shifted))))
    # Spark judges a table by its size before it is cut into pieces, and would take many times that for small enough to broadcast
    met = probes.join(pieces.hint("merge"), [*on, "_length", "_part", "_piece"]).drop("_length", "_part", "_piece")
    distance = F.levenshtein(left_text, right_text, edits)
    return met.withColumn("edits", distance).where(F.col("edits") >= 0).distinct()
