"""Reverse geocoding: nearest address points and address tables built from
stored geocoder responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import neighbourhood
from ..functions.geocoder import neighbourhood_from_components
from ..operators.enrichment import COORDS
from ..operators.nearest import nearest_within
from ..session import output_dir
from ..sources import tables

DEFAULT_RADIUS_M = 150.0


def nearest_address_lookup(spark: SparkSession, base: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Nearest address (within ``radius_m``) of every GPS point."""
    points = tables.gps_points(spark, base)
    addr = tables.addresses(spark, base)
    # search once per distinct coordinate pair, then fan back out to the points
    coords = points.select(*COORDS).distinct()
    found = nearest_within(coords, addr, radius_m, COORDS, ["row_index", "endereco", "new_bairro"], "row_index")
    return points.join(found, COORDS, "left").select("point_id", "row_index", "distance_m", "endereco",
                                                     "new_bairro")


def unmatched_listing_nearest_address(spark: SparkSession, base: str,
                                      radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Address and neighbourhood for listing rows whose coordinates match no address."""
    listings = tables.listings(spark, base).where(tables.located())
    addr = tables.addresses(spark, base)
    unmatched = listings.join(addr.select(*COORDS).distinct(), COORDS, "left_anti")
    coords = unmatched.select(*COORDS).distinct()
    found = nearest_within(coords, addr, radius_m, COORDS, ["row_index", "endereco"], "row_index")
    return unmatched.join(found, COORDS, "left").select(
        "listing_id", "scraped_at", "row_index", "distance_m", neighbourhood(F.col("endereco")).alias("bairro"))


def geocode_neighbourhood_pick(spark: SparkSession, base: str) -> DataFrame:
    """Neighbourhood named by each stored geocoder response."""
    g = tables.geocodes(spark, base)
    return g.select("response_id", "point_id",
                    neighbourhood_from_components(F.col("address_components")).alias("bairro"))


def latest_ok_responses(geocodes: DataFrame) -> DataFrame:
    """Per point, its 'OK' response with the greatest (requested_at, response_id)."""
    ok = geocodes.where(F.col("status") == "OK")
    return ok.groupBy("point_id").agg(F.max_by(
        F.struct("response_id", "formatted_address", "address_components", "location"),
        F.struct("requested_at", "response_id")).alias("r")).select("point_id", "r.*")


def address_rows(points: DataFrame, responses: DataFrame) -> DataFrame:
    """Address table rows: one per point that has a chosen response."""
    return points.join(responses, "point_id", "inner").select(
        "point_id", "latitude", "longitude",
        F.col("formatted_address").alias("endereco"),
        neighbourhood_from_components(F.col("address_components")).alias("bairro"),
        F.col("location.lat").alias("point_lat"), F.col("location.lng").alias("point_lng"))


def geocode_address_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the address table built from stored geocoder responses; return it."""
    rows = address_rows(tables.gps_points(spark, base), latest_ok_responses(tables.geocodes(spark, base)))
    return tables.write_table(rows, out or output_dir(spark, "geocode_address_table"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# brute force: every point against every address
NEAREST_ADDRESS_LOOKUP_SQL = """
WITH pairs AS (
  SELECT p.point_id, a.row_index, a.endereco, a.new_bairro,
         2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(a.latitude - p.latitude) / 2), 2) +
           cos(radians(p.latitude)) * cos(radians(a.latitude)) *
           pow(sin(radians(a.longitude - p.longitude) / 2), 2)))) AS distance_m
  FROM gps_points p, addresses a),
best AS (
  SELECT point_id, arg_min(row_index, (distance_m, row_index)) AS row_index, min(distance_m) AS distance_m
  FROM pairs WHERE distance_m <= 150 GROUP BY point_id)
SELECT p.point_id, b.row_index, b.distance_m, a.endereco, a.new_bairro
FROM gps_points p LEFT JOIN best b USING (point_id) LEFT JOIN addresses a ON a.row_index = b.row_index"""

_PICK = """
CASE WHEN len(list_filter(address_components, lambda c: list_contains(c.types, 'sublocality'))) > 0
     THEN list_filter(address_components, lambda c: list_contains(c.types, 'sublocality'))[-1].long_name
     ELSE address_components[1].long_name END"""

GEOCODE_NEIGHBOURHOOD_PICK_SQL = "SELECT response_id, point_id, " + _PICK + " AS bairro FROM geocodes"

GEOCODE_ADDRESS_TABLE_SQL = """
WITH ok AS (
  SELECT g.*, row_number() OVER (PARTITION BY point_id ORDER BY requested_at DESC, response_id DESC) AS rn
  FROM geocodes g WHERE status = 'OK' AND point_id IN (SELECT point_id FROM gps_points))
SELECT p.point_id, p.latitude, p.longitude, ok.formatted_address AS endereco, """ + _PICK + """ AS bairro,
       ok.location.lat AS point_lat, ok.location.lng AS point_lng
FROM ok JOIN gps_points p USING (point_id) WHERE rn = 1"""

UNMATCHED_LISTING_NEAREST_ADDRESS_SQL = """
WITH unmatched AS (
  SELECT l.listing_id, l.scraped_at, l.latitude, l.longitude FROM listings l
  WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND NOT isnan(l.latitude) AND NOT isnan(l.longitude)
    AND NOT EXISTS (SELECT 1 FROM addresses a WHERE a.latitude = l.latitude AND a.longitude = l.longitude)),
coords AS (SELECT DISTINCT latitude, longitude FROM unmatched),
pairs AS (
  SELECT c.latitude, c.longitude, a.row_index, a.endereco,
         2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(a.latitude - c.latitude) / 2), 2) +
           cos(radians(c.latitude)) * cos(radians(a.latitude)) *
           pow(sin(radians(a.longitude - c.longitude) / 2), 2)))) AS distance_m
  FROM coords c, addresses a),
best AS (
  SELECT latitude, longitude, arg_min(row_index, (distance_m, row_index)) AS row_index, min(distance_m) AS distance_m
  FROM pairs WHERE distance_m <= 150 GROUP BY latitude, longitude)
SELECT u.listing_id, u.scraped_at, b.row_index, b.distance_m,
       string_split(string_split(a.endereco, ',')[-4], '-')[-1] AS bairro
FROM unmatched u LEFT JOIN best b ON u.latitude = b.latitude AND u.longitude = b.longitude
LEFT JOIN addresses a ON a.row_index = b.row_index"""
