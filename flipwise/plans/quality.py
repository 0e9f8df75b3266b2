"""Input checks with quarantine, and the current-listings snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.quality import candidate_rules, listing_rules, with_checks
from ..operators.upsert import CurrentTable
from ..session import output_dir
from ..sources import tables


def split_write(checked: DataFrame, out: str) -> None:
    """Write checked rows once, as ``outcome=clean`` and ``outcome=quarantine``
    partitions of ``out`` (the clean part without the check columns' reason)."""
    outcome = F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)


def listing_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every raw listing row checked: valid rows to clean, the rest to quarantine."""
    rows = tables.listings(spark, base, keep_nan=True)
    out = out or output_dir(spark, "listing_validation")
    split_write(with_checks(rows, listing_rules(rows)), out)
    back = spark.read.parquet(out)
    return back.select("listing_id", "scraped_at", "valid", "reason")


def candidate_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Candidates checked before scoring: located and priced rows pass."""
    rows = tables.candidates(spark, base, keep_nan=True)
    out = out or output_dir(spark, "candidate_validation")
    split_write(with_checks(rows, candidate_rules(rows)), out)
    return spark.read.parquet(out).select("candidate_id", "valid", "reason")


def listing_latest_snapshot(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Current state of every listing: its most recently scraped row.

    The rows are merged into a current-listings table keyed by listing_id;
    merging again (a rerun) leaves the same table.
    """
    rows = tables.listings(spark, base, keep_nan=True)
    current = CurrentTable(spark, table or output_dir(spark, "current_listings"), tables.LISTINGS,
                           ["listing_id"], ["scraped_at"])
    current.merge(rows)
    return current.read()


# ---------------------------------------------------------------- reference SQL (DuckDB)

LISTING_VALIDATION_SQL = """
SELECT listing_id, scraped_at, reason IS NULL AS valid, reason FROM (
  SELECT listing_id, scraped_at, CASE
    WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'missing_coordinates'
    WHEN sold IS NOT NULL AND sold NOT IN (0, 1) THEN 'bad_sold'
    WHEN interior_quality IS NOT NULL AND interior_quality NOT IN (1, 2, 3) THEN 'bad_quality'
    WHEN coalesce(rooms < 0, false) OR coalesce(garages < 0, false)
      OR coalesce(useful_area < 0 OR isnan(useful_area), false) OR coalesce(value < 0 OR isnan(value), false)
      OR coalesce(time_on_market < 0 OR isnan(time_on_market), false) THEN 'bad_number'
  END AS reason FROM listings)"""

CANDIDATE_VALIDATION_SQL = """
SELECT candidate_id, reason IS NULL AS valid, reason FROM (
  SELECT candidate_id, CASE
    WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'missing_coordinates'
    WHEN value IS NULL OR isnan(value) OR value <= 0 THEN 'missing_cost'
    WHEN interior_quality IS NOT NULL AND interior_quality NOT IN (1, 2, 3) THEN 'bad_quality'
    WHEN coalesce(rooms < 0, false) OR coalesce(garages < 0, false)
      OR coalesce(useful_area < 0 OR isnan(useful_area), false) THEN 'bad_number'
  END AS reason FROM candidates)"""

LISTING_LATEST_SNAPSHOT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) AS rn FROM listings)
WHERE rn = 1"""


def listing_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Per listing: scrapes seen, first and latest known asking price, price cuts.

    Exact copies of a scrape count once; scrapes without a price do not set
    the first or latest price.  A cut is a scrape whose price is
    below the previous scrape's price (both known).  The window is partitioned
    by listing, and a listing has only a handful of scrapes, so no task holds
    more than a few rows of one key.
    """
    rows = tables.listings(spark, base).select("listing_id", "scraped_at", "value") \
        .dropDuplicates(["listing_id", "scraped_at"])
    order = Window.partitionBy("listing_id").orderBy("scraped_at")
    prev = F.lag("value").over(order)
    marked = rows.withColumn("_cut", F.coalesce((F.col("value") < prev).cast("int"), F.lit(0)))
    return marked.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_scrapes"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
        F.min_by("value", F.when(F.col("value").isNotNull(), F.col("scraped_at"))).alias("first_value"),
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("scraped_at"))).alias("last_value"),
        F.sum("_cut").cast("long").alias("n_price_cuts"))


LISTING_PRICE_HISTORY_SQL = """
WITH s AS (
  SELECT DISTINCT ON (listing_id, scraped_at) listing_id, scraped_at,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM listings ORDER BY listing_id, scraped_at),
m AS (SELECT *, coalesce(CAST(value < lag(value) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS INTEGER), 0)
                AS cut FROM s)
SELECT listing_id, count(*) AS n_scrapes, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
       arg_min(value, scraped_at) AS first_value, arg_max(value, scraped_at) AS last_value,
       CAST(sum(cut) AS BIGINT) AS n_price_cuts
FROM m GROUP BY listing_id"""
