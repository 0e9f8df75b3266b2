"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_checked
from .ordering import with_positions


def group_medians(rows: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group its number of known values, ``n``, and their median.

    Rows are ranked within their group and the one or two in the middle averaged,
    so no task holds a whole group.  Rows with a NULL group or value are left out.
    """
    known = rows.select(*groups, value).dropna()
    ranked = with_positions(known, [F.col(value).asc()], groups)
    counts = ranked.groupBy(*groups).agg(F.max("position").alias("n"))
    middle = ranked.join(broadcast_checked(counts), list(groups)).where("position in ((n + 1) div 2, n div 2 + 1)")
    return middle.groupBy(*groups).agg(F.first("n").alias("n"), F.avg(value).alias(name))
