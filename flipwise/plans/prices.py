"""What prices say about each other: suspect asking prices, what a renovation is
worth, past valuations against later sales, and a price index within buildings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.encoding import OTHERS, rare_grouping
from ..operators.joins import broadcast_checked
from ..operators.medians import group_medians
from ..session import cut_lineage, output_dir
from ..sources import tables
from ..sources.tables import located
from .common import RARE_THRESHOLD, enriched_candidates, enriched_listings
from .sql_views import ENRICHED_CANDIDATES, ENRICHED_LISTINGS, LISTINGS_CLEAN

PRICED = "value > 0 and useful_area > 0"
#: A modified z-score beyond this is suspect; the factor makes it a standard score for normal data.
SUSPECT_SCORE, NORMAL_FACTOR = 3.5, 0.6745


def _with_category(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their neighbourhood's category, and the lookup it comes from."""
    groups = broadcast_checked(rare_grouping(rows, "bairro", RARE_THRESHOLD).select("bairro", "bairro_categ"))
    return rows.join(groups, "bairro", "left"), groups


def suspect_listing_prices(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Listings whose price per m2 is far out of line for their neighbourhood.

    Prices are compared by ratio with the median, in units of the median deviation,
    so the outliers themselves hardly move the yardstick.  Suspect rows are written
    to the quarantine part of ``out`` and all other enriched rows to its clean part.
    """
    rows, _ = _with_category(enriched_listings(spark, base))
    rows = cut_lineage(rows.withColumn("y", F.expr(f"CASE WHEN {PRICED} THEN ln(value / useful_area) END")))
    centres = broadcast_checked(group_medians(rows, ["bairro_categ"], "y", "centre").drop("n"))
    rows = rows.join(centres, "bairro_categ", "left").withColumn("distance", F.abs(F.col("y") - F.col("centre")))
    spreads = broadcast_checked(group_medians(rows, ["bairro_categ"], "distance", "spread").where("spread >= 1e-9").drop("n"))
    score = NORMAL_FACTOR * (F.col("y") - F.col("centre")) / F.col("spread")
    rows = rows.join(spreads, "bairro_categ", "left").withColumns({"score": score, "usual_value": F.exp("centre") * F.col("useful_area")})
    outcome = F.when(F.abs("score") > SUSPECT_SCORE, F.lit("quarantine")).otherwise(F.lit("clean"))
    out = out or output_dir(spark, "suspect_listing_prices")
    rows.drop("y", "centre", "distance", "spread").withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out)
    suspects = spark.read.parquet(out).where("outcome = 'quarantine'")
    return suspects.select("listing_id", "scraped_at", "bairro_categ", "value", "usual_value", "score")


def renovation_budget(spark: SparkSession, base: str) -> DataFrame:
    """The most that bringing each candidate to a better interior quality may cost.

    That is the difference between what both qualities fetch per m2 in its
    neighbourhood, times its floor area; it is negative where renovating loses money.
    """
    rows, groups = _with_category(enriched_listings(spark, base))
    price = F.expr("CASE WHEN useful_area > 0 THEN value / useful_area END")
    medians = broadcast_checked(group_medians(rows.withColumn("price_m2", price), ["bairro_categ", "interior_quality"], "price_m2").drop("n"))
    offers = enriched_candidates(spark, base).where("interior_quality in (1, 2)").join(groups, "bairro", "left").fillna(OTHERS, ["bairro_categ"])
    offers = offers.withColumnRenamed("interior_quality", "quality_before").withColumn(
        "quality_after", F.explode(F.sequence(F.col("quality_before") + 1, F.lit(3))))
    for moment in ("before", "after"):
        side = medians.toDF("bairro_categ", f"quality_{moment}", f"price_m2_{moment}")
        offers = offers.join(side, ["bairro_categ", f"quality_{moment}"], "left")
    gain = F.when(F.col("useful_area") > 0, (F.col("price_m2_after") - F.col("price_m2_before")) * F.col("useful_area"))
    return offers.select("candidate_id", "bairro_categ", "quality_before", "quality_after", "price_m2_before", "price_m2_after", gain.alias("budget"))


def valuation_hindsight(spark: SparkSession, base: str) -> DataFrame:
    """Past valuations beside what apartments in the same building sold for later.

    Sales are gathered once per run and building, not per valuation, so a large
    building costs no more than its sales.
    """
    valued = tables.valuations(spark, base, keep_nan=False).dropDuplicates(["valuation_id"])
    places = tables.candidates(spark, base).select("candidate_id", "latitude", "longitude", F.col("useful_area").alias("area"))
    valued = cut_lineage(valued.join(places, "candidate_id", "left"))
    building = ["latitude", "longitude"]
    sale = F.struct(*building, "value", "useful_area", "time_on_market")
    sales = tables.listings(spark, base).where("sold = 1").groupBy("listing_id").agg(F.min("scraped_at").alias("sold_at"), F.min_by(sale, "scraped_at").alias("s"))
    sales = sales.select("sold_at", "s.*").where(PRICED).withColumn("price_m2", F.col("value") / F.col("useful_area"))
    runs = valued.groupBy("run_id").agg(F.max("valued_at").alias("run_end"))
    wanted = valued.where(located()).select("run_id", *building).distinct().join(broadcast_checked(runs), "run_id")
    later = cut_lineage(sales.join(broadcast_checked(wanted), building).where("sold_at > run_end"))
    keys = ["run_id", *building]
    prices = group_medians(later, keys, "price_m2", "median_m2").withColumnRenamed("n", "n_sales")
    days = group_medians(later, keys, "time_on_market", "actual_days").drop("n")
    rows = valued.join(prices, keys, "left").join(days, keys, "left")
    actual = F.when(F.col("area") > 0, F.col("median_m2") * F.col("area"))
    return rows.select("valuation_id", "run_id", F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"), actual.alias("actual_price"),
                       (F.col("price_prediction") / actual).alias("price_ratio"), "actual_days", "market_prediction")


def utc_month(moment: str) -> Column:
    """First day of the calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.to_utc_timestamp(moment, F.current_timezone()), "month")


def month_effects(pairs: dict[tuple, float], sums: dict) -> dict:
    """Least-squares effect of each month linked to the earliest one, which has 0.

    ``pairs`` and ``sums`` are the normal equations with the buildings eliminated.
    """
    linked, fresh = {min(sums)}, [min(sums)]
    while fresh:
        month = fresh.pop()
        for other in sums:
            if other not in linked and (month, other) in pairs:
                linked.add(other)
                fresh.append(other)
    first, *rest = sorted(linked)
    matrix = np.array([[pairs.get((a, b), 0.0) for b in rest] for a in rest]).reshape(len(rest), len(rest))
    effects = np.linalg.solve(matrix, np.array([sums[m] for m in rest])) if rest else []
    return {first: 0.0, **dict(zip(rest, map(float, effects)))}


def building_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Monthly index of asking prices, each apartment compared only within its building.

    Every building and every month has one effect on the logarithm of the price per
    m2.  Sums by building and month give the equations of the months alone: only one
    number per pair of months reaches the driver.
    """
    building = ["latitude", "longitude"]
    first = tables.listings(spark, base).groupBy("listing_id").agg(
        F.min("scraped_at").alias("at"), F.min_by(F.struct(*building, "value", "useful_area"), "scraped_at").alias("s"))
    rows = first.select(utc_month("at").alias("month"), "s.*").where(PRICED).where(located())
    cells = rows.groupBy(*building, "month").agg(F.count("*").alias("n"), F.sum(F.ln(F.col("value") / F.col("useful_area"))).alias("s"))
    totals = cells.groupBy(*building).agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    cells = cut_lineage(cells.join(totals, building))
    months = cells.groupBy("month").agg(F.sum("n").alias("n"), F.sum(F.expr("s - n * all_s / all_n")).alias("s")).collect()
    if not months:
        return spark.createDataFrame([], "month date, n_listings long, price_index double")
    others = cells.select(*building, F.col("month").alias("other"), F.col("n").alias("other_n"))
    share = F.expr("IF(month = other, n, 0) - n * other_n / all_n")
    pairs = cells.join(others, building).groupBy("month", "other").agg(F.sum(share)).collect()
    effects = month_effects({(a, b): x for a, b, x in pairs}, {r["month"]: r["s"] for r in months})
    index = [(r["month"], r["n"], 100 * float(np.exp(effects[r["month"]])) if r["month"] in effects else None) for r in months]
    return spark.createDataFrame(index, "month date, n_listings long, price_index double")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CATEGORIES = """
categories AS (
  SELECT bairro, CASE WHEN count(sold) > 50 THEN bairro ELSE 'outros' END AS bairro_categ
  FROM enriched_listings WHERE bairro IS NOT NULL GROUP BY bairro)"""

SUSPECT_LISTING_PRICES_SQL = "WITH " + ENRICHED_LISTINGS + "," + _CATEGORIES + """,
priced AS (
  SELECT *, ln(value / useful_area) AS y FROM enriched_listings JOIN categories USING (bairro)
  WHERE value > 0 AND useful_area > 0),
centred AS (SELECT *, median(y) OVER (PARTITION BY bairro_categ) AS centre FROM priced),
spread AS (SELECT *, median(abs(y - centre)) OVER (PARTITION BY bairro_categ) AS spread FROM centred)
SELECT listing_id, scraped_at, bairro_categ, value, exp(centre) * useful_area AS usual_value, 0.6745 * (y - centre) / spread AS score
FROM spread WHERE spread >= 1e-9 AND abs(0.6745 * (y - centre) / spread) > 3.5"""

RENOVATION_BUDGET_SQL = "WITH " + ENRICHED_LISTINGS + "," + ENRICHED_CANDIDATES + "," + _CATEGORIES + """,
prices AS (
  SELECT bairro_categ, interior_quality, median(value / useful_area) AS price_m2
  FROM enriched_listings JOIN categories USING (bairro) WHERE useful_area > 0 AND value IS NOT NULL GROUP BY ALL),
offers AS (
  SELECT candidate_id, useful_area, interior_quality, coalesce(bairro_categ, 'outros') AS bairro_categ
  FROM enriched_candidates LEFT JOIN categories USING (bairro))
SELECT candidate_id, o.bairro_categ, o.interior_quality AS quality_before, q AS quality_after, b.price_m2 AS price_m2_before,
       a.price_m2 AS price_m2_after, CASE WHEN useful_area > 0 THEN (a.price_m2 - b.price_m2) * useful_area END AS budget
FROM offers o JOIN (VALUES (2), (3)) t(q) ON q > o.interior_quality AND o.interior_quality >= 1
LEFT JOIN prices b ON b.bairro_categ = o.bairro_categ AND b.interior_quality = o.interior_quality
LEFT JOIN prices a ON a.bairro_categ = o.bairro_categ AND a.interior_quality = q"""

VALUATION_HINDSIGHT_SQL = "WITH " + LISTINGS_CLEAN + """,
sales AS (
  SELECT * FROM (SELECT DISTINCT ON (listing_id) * FROM listings_clean WHERE sold = 1 ORDER BY listing_id, scraped_at)
  WHERE value > 0 AND useful_area > 0),
runs AS (SELECT run_id, max(valued_at) AS run_end FROM valuations GROUP BY run_id),
valued AS (
  SELECT DISTINCT ON (valuation_id) valuation_id, run_id, run_end, latitude, longitude,
         CASE WHEN isnan(price_prediction) THEN NULL ELSE price_prediction END AS price_prediction,
         CASE WHEN isnan(market_prediction) THEN NULL ELSE market_prediction END AS market_prediction,
         CASE WHEN useful_area > 0 AND NOT isnan(useful_area) THEN useful_area END AS area
  FROM valuations v JOIN runs USING (run_id) LEFT JOIN candidates c USING (candidate_id) ORDER BY valuation_id)
SELECT valuation_id, run_id, count(s.value) AS n_sales, median(s.value / s.useful_area) * any_value(area) AS actual_price,
       any_value(price_prediction) / actual_price AS price_ratio, median(s.time_on_market) AS actual_days,
       any_value(market_prediction) AS market_prediction
FROM valued v LEFT JOIN sales s ON s.latitude = v.latitude AND s.longitude = v.longitude AND s.scraped_at > run_end
GROUP BY valuation_id, run_id"""
