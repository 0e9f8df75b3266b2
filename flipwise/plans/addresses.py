"""Address parsing, audits and coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.address import cleaned, neighbourhood, postcode, rstrip_unicode, street
from ..operators.enrichment import COORDS
from ..operators.ordering import with_positions
from ..session import output_dir
from ..sources import tables
from .common import enriched_candidates, enriched_listings
from .sql_views import ENRICHED_CANDIDATES, ENRICHED_LISTINGS

PART_NAMES = ("cep", "bairro", "rua")


def address_parts(spark: SparkSession, base: str) -> DataFrame:
    """Street, postcode and neighbourhood parsed from every address text."""
    a = tables.addresses(spark, base)
    e = F.col("endereco")
    return a.select("row_index", street(e).alias("rua"), postcode(e).alias("cep"),
                    neighbourhood(e).alias("bairro"))


def address_neighbourhood_audit(spark: SparkSession, base: str, trim: bool = False) -> DataFrame:
    """Enriched listing rows whose parsed and geocoded neighbourhoods differ.

    Trailing white space (any Unicode kind) is ignored on both sides; a NULL on
    either side counts as a difference.  Parsed names keep a leading space, so
    most rows differ; ``trim=True`` ignores all extra white space and the Unicode
    form, and leaves the rows that name different places.
    """
    rows = enriched_listings(spark, base, keep=["new_bairro"])
    plain = cleaned if trim else rstrip_unicode
    differs = F.coalesce(plain("bairro") != plain("new_bairro"), F.lit(True))
    return rows.where(differs).select("listing_id", "scraped_at", "bairro", "new_bairro")


def _joined_parts(spark: SparkSession, base: str) -> DataFrame:
    """(part, value) for each enriched listing row and each of its three parts."""
    rows = enriched_listings(spark, base, keep=["endereco"])
    e = F.col("endereco")
    parts = F.array(
        F.struct(F.lit("cep").alias("part"), postcode(e).alias("value")),
        F.struct(F.lit("bairro").alias("part"), neighbourhood(e).alias("value")),
        F.struct(F.lit("rua").alias("part"), street(e).alias("value")),
    )
    return rows.select(F.inline(parts)).where(F.col("value").isNotNull())


def address_part_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each postcode, neighbourhood and street over enriched listing rows."""
    return _joined_parts(spark, base).groupBy("part", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def address_part_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct values of each address part."""
    distinct = _joined_parts(spark, base).select("part", "value").distinct()
    return distinct.groupBy("part").agg(F.count(F.lit(1)).alias("n_distinct"))


def address_part_distinct_approx(spark: SparkSession, base: str, log_entries: int = 16) -> DataFrame:
    """Approximate distinct counts of each address part, in one aggregation.

    A theta sketch per part keeps up to ``2 ** log_entries`` hashes: counts below
    that are exact, larger ones are off by a fraction of a percent.
    """
    sketch = F.theta_sketch_agg("value", log_entries)
    return _joined_parts(spark, base).groupBy("part").agg(F.theta_sketch_estimate(sketch).alias("n_distinct_approx"))


def distinct_postcodes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct postcodes of enriched listing rows in code-point order, NULL last."""
    rows = enriched_listings(spark, base, keep=["endereco"])
    ceps = rows.select(postcode(F.col("endereco")).alias("cep")).distinct()
    return with_positions(ceps, [F.col("cep").asc_nulls_last()]).select("position", "cep")


def address_master(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """A clean address table with one row per coordinate pair, written to ``out``.

    Joins with it never fan out.  ``agrees`` tells whether text and geocoder name
    the same neighbourhood, whatever their case; NULL if one of them names none.
    """
    first = F.min_by(F.struct("row_index", "endereco", "new_bairro"), "row_index").alias("row")
    rows = tables.addresses(spark, base).groupBy(*COORDS).agg(first, F.count("*").alias("n_rows"))
    rows = rows.select(*COORDS, "row.row_index", "n_rows", cleaned("row.endereco").alias("endereco"), cleaned("row.new_bairro").alias("bairro_geocoder"))
    district = F.try_element_at(F.split("endereco", ",", -1), F.lit(-4))
    name = F.nullif(F.trim(F.get(F.split(district, " - ", 2), F.lit(1))), F.lit(""))  # hyphenated names stay whole
    rows = rows.withColumn("bairro_text", name)
    rows = rows.select(*COORDS, "row_index", "n_rows", "endereco", "bairro_text", "bairro_geocoder", F.coalesce("bairro_text", "bairro_geocoder").alias("bairro"),
                       (F.lower("bairro_text") == F.lower("bairro_geocoder")).alias("agrees"))
    return tables.write_table(rows, out or output_dir(spark, "address_master"))


def duplicate_address_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates held by more than one address row (they make joins fan out)."""
    a = tables.addresses(spark, base)
    return (a.groupBy(*COORDS)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_index").alias("min_row_index"))
            .where(F.col("n_rows") >= 2))


def unmatched_listing_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Listing coordinates with no exactly equal address coordinates."""
    listings = tables.listings(spark, base).where(tables.located())
    coords = tables.addresses(spark, base).select(*COORDS).distinct()
    missing = listings.join(coords, COORDS, "left_anti")
    return missing.groupBy(*COORDS).agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count_distinct("listing_id").alias("n_listings"))


def candidate_unseen_neighbourhoods(spark: SparkSession, base: str) -> DataFrame:
    """Enriched candidates whose neighbourhood no enriched listing has."""
    seen = enriched_listings(spark, base).select("bairro").where(F.col("bairro").isNotNull()).distinct()
    cands = enriched_candidates(spark, base)
    return cands.join(seen, "bairro", "left_anti").select("candidate_id", "bairro")


def address_csv_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export the address table as headed CSV and read it back with its schema."""
    from ..sources.csv_io import read_csv, write_csv
    path = out or output_dir(spark, "addresses_csv")
    write_csv(tables.addresses(spark, base), path)
    return read_csv(spark, path, tables.ADDRESSES)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ADDRESS_PARTS_SQL = """
SELECT row_index,
       string_split(string_split(endereco, ',')[1], '-')[-1] AS rua,
       CASE WHEN len(string_split(endereco, ',')) >= 2 THEN string_split(endereco, ',')[-2] END AS cep,
       string_split(string_split(endereco, ',')[-4], '-')[-1] AS bairro
FROM addresses"""

_PARTS = "WITH " + ENRICHED_LISTINGS + """,
parts AS (
  SELECT 'cep' AS part, CASE WHEN len(string_split(endereco, ',')) >= 2
                             THEN string_split(endereco, ',')[-2] END AS value FROM enriched_listings
  UNION ALL SELECT 'bairro', bairro FROM enriched_listings
  UNION ALL SELECT 'rua', string_split(string_split(endereco, ',')[1], '-')[-1] FROM enriched_listings)
"""

ADDRESS_PART_COUNTS_SQL = _PARTS + """
SELECT part, value, count(*) AS n_rows FROM parts WHERE value IS NOT NULL GROUP BY part, value"""

ADDRESS_PART_DISTINCT_COUNTS_SQL = _PARTS + """
SELECT part, count(DISTINCT value) AS n_distinct FROM parts WHERE value IS NOT NULL GROUP BY part"""

DISTINCT_POSTCODES_SQL = _PARTS + """
SELECT row_number() OVER (ORDER BY cep ASC NULLS LAST) AS position, cep
FROM (SELECT DISTINCT value AS cep FROM parts WHERE part = 'cep')"""

DUPLICATE_ADDRESS_COORDINATES_SQL = """
SELECT latitude, longitude, count(*) AS n_rows, min(row_index) AS min_row_index
FROM addresses GROUP BY latitude, longitude HAVING count(*) >= 2"""

UNMATCHED_LISTING_COORDINATES_SQL = """
SELECT l.latitude, l.longitude, count(*) AS n_rows, count(DISTINCT l.listing_id) AS n_listings
FROM listings l
WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
  AND NOT isnan(l.latitude) AND NOT isnan(l.longitude)
  AND NOT EXISTS (SELECT 1 FROM addresses a WHERE a.latitude = l.latitude AND a.longitude = l.longitude)
GROUP BY l.latitude, l.longitude"""

CANDIDATE_UNSEEN_NEIGHBOURHOODS_SQL = "WITH " + ENRICHED_LISTINGS + "," + ENRICHED_CANDIDATES + """
SELECT candidate_id, bairro FROM enriched_candidates c
WHERE bairro IS NULL
   OR NOT EXISTS (SELECT 1 FROM enriched_listings l WHERE l.bairro = c.bairro)"""
