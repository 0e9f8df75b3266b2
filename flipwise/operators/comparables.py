"""The few most similar rows near each point: nearest first, then closest in one measure.

Rows at one place are equally near, and a large building can hold a tenth of them, so
places and rows are searched apart:

1. Places are searched in growing rings.  A point leaves once its ring holds enough
   rows, so the places it meets depend on how close buildings stand, not on the number
   of rows, and it keeps only the nearest places that together hold enough.
2. At a place, rows are kept in the order of the measure, a few per distinct value.  Each
   distinct value that is asked for reads its neighbours in that order, so no point
   meets all rows of a building.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .nearest import pairs_within

#: Radii of the rings as parts of the whole radius.
RINGS = (1 / 64, 1 / 16, 1 / 4, 1)
PLACE = ["_tlat", "_tlon"]


def nearest_places(points: DataFrame, places: DataFrame, radius_m: float, equal: list[str], k: int) -> DataFrame:
    """For each distinct point the nearest places whose rows ``n`` add up to ``k``, or all within the radius."""
    key = ["_plat", "_plon", *equal]
    nearer = Window.partitionBy(*key).orderBy("distance_m", *PLACE)
    left, found = points.select(*key).distinct(), None
    for ring in RINGS:
        pairs = pairs_within(left, places, radius_m * ring, equal)
        before = F.sum("n").over(nearer.rowsBetween(Window.unboundedPreceding, -1))
        pairs = pairs.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < k)
        pairs = cut_lineage(pairs.select(*key, *PLACE, "distance_m", (F.col("before") + F.col("n")).alias("upto")))
        done = pairs.groupBy(*key).agg(F.max("upto").alias("upto")).where((F.col("upto") >= k) | F.lit(ring == RINGS[-1])).select(*key)
        pairs = pairs.join(done, key).drop("upto")
        found = pairs if found is None else found.union(pairs)
        left = left.join(done, key, "left_anti")
    return found


def few_per_value(rows: DataFrame, place: list[str], id_col: str, measure: str, k: int) -> DataFrame:
    """The first ``k`` rows of each place and value of ``measure``: no question needs more of them."""
    same = Window.partitionBy(*place, measure).orderBy(id_col)
    return rows.withColumn("_nth", F.row_number().over(same)).where(F.col("_nth") <= k).drop("_nth")


def closest_rows(asked: DataFrame, few: DataFrame, place: list[str], id_col: str, measure: str, k: int) -> DataFrame:
    """For each row of ``asked`` (``place`` and ``_asked``, distinct) the ``k`` rows there closest in ``measure``.

    ``few`` holds the rows that :func:`few_per_value` keeps.
    Differences count to 0.01, unknown ones last, ties by ``id_col``.  Rows are numbered
    by ranges of 0.01; since the k + 1 next filled ranges on either side hold all that can
    be among the closest, each question reads these only.  Rows and questions meet by blocks
    of ranges; what a question reads lies in two neighbouring ones at most.
    """
    cell = F.floor(F.col(measure) * 100)
    known = few.where(F.col(measure).isNotNull()).withColumn("_q", cell)
    known = known.withColumn("_range", F.dense_rank().over(Window.partitionBy(*place).orderBy("_q")))
    unknown = few.where(F.col(measure).isNull()).withColumn("_range", F.lit(-1))
    first = few.withColumn("_nth", F.row_number().over(Window.partitionBy(*place).orderBy(id_col))).where(F.col("_nth") <= k)
    first = first.drop("_nth").withColumn("_range", F.lit(-2))  # for questions without a measure
    shelves = known.drop("_q").union(unknown).union(first)

    ranges = known.select(*place, "_q", "_range").distinct().withColumn("_asked", F.lit(None).cast("double"))
    both = asked.select(*place, F.floor(F.col("_asked") * 100).alias("_q"), F.lit(None).cast("int").alias("_range"), "_asked").where("_asked is not null")
    order = Window.partitionBy(*place).orderBy("_q", F.col("_range").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    at = F.coalesce(F.last("_range", ignorenulls=True).over(order), F.lit(0))
    placed = ranges.union(both).withColumn("_at", at).where("_asked is not null")
    low, high = F.greatest(F.col("_at") - k - 1, F.lit(1)), F.greatest(F.col("_at"), F.lit(0)) + k + 2

    def block(number: Column) -> Column:
        return F.when(number < 0, number).otherwise(F.floor(number / (2 * k + 4))).cast("int")

    blocks = F.array_distinct(F.array(F.lit(-1), block(low), block(high)))
    reads = placed.select(*place, "_asked", low.alias("_low"), high.alias("_high"), F.explode(blocks).alias("_block"))
    reads = reads.union(asked.where("_asked is null").select(*place, "_asked", F.lit(-2), F.lit(-2), F.lit(-2)))
    difference = F.round(F.abs(F.col(measure) - F.col("_asked")), 2)
    met = reads.join(shelves.withColumn("_block", block(F.col("_range"))), [*place, "_block"])
    met = met.where("_range < 0 or _range between _low and _high").drop("_low", "_high", "_block").withColumn("difference", difference)
    closest = Window.partitionBy(*place, "_asked").orderBy(F.col("difference").asc_nulls_last(), id_col)
    return met.withColumn("_nth", F.row_number().over(closest)).where(F.col("_nth") <= k).drop("_nth", "_range")


def comparables(points: DataFrame, rows: DataFrame, radius_m: float, equal: list[str], point_id: str, id_col: str,
                measure: str, k: int, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Per point up to ``k`` rows within the radius that agree in ``equal``, and their ``place`` from 1.

    Both tables have coordinates, ``equal`` and ``measure``; all coordinates must be known.
    Ranked by distance, difference in ``measure`` to 0.01 (unknown last), then ``id_col``.
    """
    points = points.select(point_id, F.col(lat).alias("_plat"), F.col(lon).alias("_plon"), *equal, F.col(measure).alias("_asked"))
    rows = rows.withColumnsRenamed({lat: "_tlat", lon: "_tlon"})
    place = [*PLACE, *equal]
    rows = cut_lineage(few_per_value(rows, place, id_col, measure, k))  # read many times below
    places = cut_lineage(rows.groupBy(*place).agg(F.count("*").alias("n")))
    near = points.join(nearest_places(points, places, radius_m, equal, k), ["_plat", "_plon", *equal])
    near = cut_lineage(near.select(point_id, *place, "_asked", "distance_m"))
    best = closest_rows(near.select(*place, "_asked").distinct(), rows, place, id_col, measure, k)
    met = near.join(best.withColumnRenamed("_asked", "_for"), [near[c] == best[c] for c in place] + [near["_asked"].eqNullSafe(F.col("_for"))])
    met = met.select(near[point_id], "distance_m", "difference", *[best[c] for c in rows.columns if c not in place])
    order = Window.partitionBy(point_id).orderBy("distance_m", F.col("difference").asc_nulls_last(), id_col)
    return met.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("difference")
