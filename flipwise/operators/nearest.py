"""Nearest target point within a radius (reverse geocoding as a join).

Equal coordinates are settled by an equi-join.  The other points search a square
grid, first with cells a sixteenth of the radius tall, then coarser ones: a point
leaves once it has a match, so crowded places are settled in small cells.  Each
target is copied into every cell its disc can reach (a handful), also across the
180th meridian, so every search is an equi-join on the cell followed by an exact
haversine filter and a minimum per point.

Scale: searches carry coordinates and the tie key only; other target columns are
attached to the matches.  Callers should pass distinct coordinates and join
results back, as the jobs do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import cell_of, cell_size_deg, haversine_m, lon_half_width_deg
from ..session import cut_lineage
from ..sources.tables import located

#: The searches' radii as parts of the whole radius.
STEPS = (1 / 16, 1 / 4, 1)


def pairs_within(points: DataFrame, sites: DataFrame, radius_m: float, equal: Sequence[str] = ()) -> DataFrame:
    """Points (``_plat``, ``_plon``) with all sites (``_tlat``, ``_tlon``) within the radius, and ``distance_m``.

    Only rows with the same values in the columns ``equal`` meet.
    """
    reach = cell_size_deg(radius_m)
    size = 2 * reach  # a site's disc reaches four such cells at most, but nine of half the size
    half = lon_half_width_deg(F.col("_tlat"), radius_m)
    around = F.array(F.lit(0.0), F.when(F.col("_tlon") + half > 180, -360.0), F.when(F.col("_tlon") - half < -180, 360.0))
    t = sites.withColumn("_turn", F.explode(F.array_compact(around)))
    lon = F.col("_tlon") + F.col("_turn")
    t = t.withColumn("_cy", F.explode(F.sequence(cell_of(F.col("_tlat") - F.lit(reach), size),
                                                 cell_of(F.col("_tlat") + F.lit(reach), size))))
    t = t.withColumn("_cx", F.explode(F.sequence(cell_of(lon - half, size), cell_of(lon + half, size)))).drop("_turn")
    p = points.withColumns({"_cy": cell_of(F.col("_plat"), size), "_cx": cell_of(F.col("_plon"), size)})
    pairs = p.join(t, ["_cy", "_cx", *equal]).withColumn(
        "distance_m", haversine_m(F.col("_plat"), F.col("_plon"), F.col("_tlat"), F.col("_tlon")))
    return pairs.where(F.col("distance_m") <= F.lit(float(radius_m))).drop("_cy", "_cx")


def _within(points: DataFrame, sites: DataFrame, radius_m: float, point_key: Sequence[str]) -> DataFrame:
    """Per point that has a site within the radius: ``distance_m`` and the site's coordinates."""
    best = pairs_within(points, sites, radius_m).groupBy(*point_key).agg(
        F.min(F.struct("distance_m", "_tie", "_tlat", "_tlon")).alias("_m"))
    return best.select(*point_key, "_m.distance_m", "_m._tlat", "_m._tlon")


def nearest_within(points: DataFrame, targets: DataFrame, radius_m: float, point_key: Sequence[str],
                   target_cols: Sequence[str], tie_col: str,
                   lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """For each point (unique ``point_key``), the nearest target within ``radius_m``.

    Returns ``point_key`` columns, ``distance_m`` and ``target_cols`` of the
    match, for points that have one (inner result; left-join it back for NULLs).
    Ties on distance are broken by the smaller ``tie_col``.
    """
    placed = targets.where(located(lat, lon)).groupBy(F.col(lat).alias("_tlat"), F.col(lon).alias("_tlon"))
    sites = placed.agg(F.min(tie_col).alias("_tie"))
    left = points.where(located(lat, lon)).select(*point_key, F.col(lat).alias("_plat"), F.col(lon).alias("_plon"))
    same = (F.col("_plat") == F.col("_tlat")) & (F.col("_plon") == F.col("_tlon"))
    found = left.join(sites, same).select(*point_key, F.lit(0.0).alias("distance_m"), "_tlat", "_tlon")
    left = cut_lineage(left.join(sites, same, "left_anti"))
    for step in STEPS:
        matches = cut_lineage(_within(left, sites, radius_m * step, point_key))
        found = found.unionByName(matches)
        left = left.join(matches, list(point_key), "left_anti")
    rows = placed.agg(F.min_by(F.struct(*target_cols), tie_col).alias("_row"))
    return found.join(rows, ["_tlat", "_tlon"]).select(*point_key, "distance_m", *[F.col(f"_row.{c}").alias(c) for c in target_cols])
