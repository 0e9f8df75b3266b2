"""Reports that judge offers and purchases: price gaps, sales curves, changes between
valuation runs, and the cash flow of the purchase decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.address import comma_field_from_end, neighbourhood, plain_words
from ..functions.numeric import trunc_bin
from ..operators.comparables import comparables
from ..operators.encoding import rare_grouping
from ..operators.joins import broadcast_checked
from ..operators.medians import group_medians
from ..operators.similar_text import similar_pairs
from ..operators.upsert import latest_per_key
from ..session import cut_lineage, output_dir
from ..sources import tables
from ..sources.tables import located
from .common import RARE_THRESHOLD, enriched_candidates, enriched_listings
from .models import FittedModels, fit_models, price_rows, score_rows
from .portfolio import WEEK, decide_portfolio, run_selection
from .sql_views import ENRICHED_CANDIDATES, ENRICHED_LISTINGS


def _price_m2() -> Column:
    return F.when(F.col("useful_area") > 0, F.col("value") / F.col("useful_area"))


def candidate_price_gap(spark: SparkSession, base: str) -> DataFrame:
    """Each candidate's cost per m2 against the median listing price per m2 of its neighbourhood."""
    prices = enriched_listings(spark, base).select("bairro", _price_m2().alias("price_m2"))
    medians = group_medians(prices, ["bairro"], "price_m2", "median_price_m2").withColumnRenamed("n", "n_listings")
    offers = enriched_candidates(spark, base).select("candidate_id", "bairro", _price_m2().alias("cost_m2"))
    gap = F.try_divide("cost_m2", "median_price_m2") - 1
    rows = offers.join(broadcast_checked(medians), "bairro", "left").withColumn("gap", F.when(F.abs(gap) < 1e-9, 0.0).otherwise(gap))
    return rows.select("candidate_id", "bairro", "cost_m2", F.coalesce("n_listings", F.lit(0)).alias("n_listings"),
                       "median_price_m2", "gap", (F.col("gap") < 0).alias("underpriced"))


def days_to_sell_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of apartments still unsold after each number of days, per neighbourhood category.

    A Kaplan-Meier curve over each listing's latest row: an unsold listing counts
    as at risk up to its time on market and is never taken for a sale.
    """
    rows = enriched_listings(spark, base).where(F.col("bairro").isNotNull())
    groups = broadcast_checked(rare_grouping(rows, "bairro", RARE_THRESHOLD).select("bairro", "bairro_categ"))
    latest = F.max("scraped_at").over(Window.partitionBy("listing_id"))
    rows = rows.withColumn("latest", latest).where("scraped_at = latest").join(groups, "bairro")
    rows = rows.dropDuplicates(["listing_id", "bairro_categ"]).where("sold in (0, 1) and time_on_market >= 0")
    days = rows.groupBy("bairro_categ", F.col("time_on_market").alias("day")).agg(F.count("*").alias("n"), F.sum("sold").alias("n_sold"))
    by_day = Window.partitionBy("bairro_categ").orderBy("day")  # one row per category and day
    days = days.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    left = F.product(1 - F.col("n_sold") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("unsold_share", left).where("n_sold > 0").select("bairro_categ", "day", "at_risk", "n_sold", "unsold_share")


def run_selection_drift(spark: SparkSession, base: str) -> DataFrame:
    """Candidates bought in one valuation run and not in the next, or the other way round."""
    items, selection = run_selection(spark, base)
    bought = cut_lineage(selection.flags.where("portfolio = 1 and lucro_por_dia > 0").select("run_id", "candidate_id").distinct())
    following = F.lead("run_id").over(Window.orderBy("run_id"))  # one row per run
    pairs = items.select("run_id").distinct().select(F.col("run_id").alias("run_from"), following.alias("run_to")).where("run_to is not null")
    pairs = broadcast_checked(pairs)
    sides = [pairs.join(bought.withColumnRenamed("run_id", run), run).select("run_from", "run_to", "candidate_id", F.lit(change).alias("change"))
             for run, change in (("run_from", "dropped"), ("run_to", "added"))]
    changed = sides[0].union(sides[1]).groupBy("run_from", "run_to", "candidate_id").agg(F.count("*").alias("n"), F.first("change").alias("change"))
    rows = changed.where("n = 1").drop("n")
    best = items.groupBy("run_id", "candidate_id").agg(F.max("lucro_por_dia").alias("best"))
    for end in ("from", "to"):
        rows = rows.join(best.toDF(f"run_{end}", "candidate_id", f"profit_per_day_{end}"), [f"run_{end}", "candidate_id"], "left")
    return rows.select("run_from", "run_to", "candidate_id", "change", "profit_per_day_from", "profit_per_day_to",
                       (F.col("profit_per_day_to") - F.col("profit_per_day_from")).alias("profit_per_day_change"))


def purchase_cash_flow(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Weekly sales, cost and cumulative profit of the apartments that the purchase decision buys.

    The purchases are written as a table first; ``stored_cost`` sums their prices
    as offered, ``cost`` as the budget saw them.
    """
    decided, _ = decide_portfolio(spark, base, validate=False)
    offered = tables.candidates(spark, base).select("candidate_id", F.col("value").alias("stored_value"))
    bought = decided.where("portfolio = 1").drop("portfolio", "objective").join(offered, "candidate_id", "left")
    bought = tables.write_table(bought, out or output_dir(spark, "purchases"))
    weekly = bought.groupBy(trunc_bin(F.col("market_prediction"), WEEK).alias("week_bin")).agg(
        F.count("*").alias("n_sales"), F.sum("value").alias("cost"), F.coalesce(F.sum("stored_value"), F.lit(0.0)).alias("stored_cost"),
        F.sum("lucro").alias("profit"), F.sum("lucro_por_dia").alias("profit_per_day"))
    so_far = Window.orderBy("week_bin").rowsBetween(Window.unboundedPreceding, 0)  # one row per week
    return weekly.withColumn("cumulative_profit", F.sum("profit").over(so_far))


NEARBY_M, N_COMPARABLES = 1000.0, 5


def candidate_comparables(spark: SparkSession, base: str) -> DataFrame:
    """For each candidate the five nearest sold apartments with as many rooms, as evidence for its resale price."""
    columns = ["listing_id", "scraped_at", "latitude", "longitude", "rooms", "useful_area", "value", "sold"]
    latest = latest_per_key(tables.listings(spark, base).select(columns), ["listing_id"], ["scraped_at"])
    sold = latest.where("sold = 1 and value is not null and rooms is not null").where(located()).drop("scraped_at", "sold")
    wanted = tables.candidates(spark, base).where("rooms is not null").where(located())
    found = comparables(wanted, sold, NEARBY_M, ["rooms"], "candidate_id", "listing_id", "useful_area", N_COMPARABLES)
    return found.select("candidate_id", "place", "listing_id", "distance_m", "value", _price_m2().alias("price_m2"))


TYPING_ERRORS = 2


def matched_offers(offers: DataFrame, addresses: DataFrame) -> DataFrame:
    """For each typed address that can be told, the most similar address row of the same number.

    Returns ``offer_id``, ``edits``, ``row_index`` and ``endereco``.  Equal texts are
    compared once, however many offers or address rows have them.
    """
    def key(street: Column, bairro: Column) -> Column:
        return F.concat(plain_words(street), F.lit(" "), plain_words(bairro))

    place = F.split(comma_field_from_end("endereco", 4), " - ", 2)
    known = addresses.select(F.trim(place[0]).try_cast("int").alias("number"), "row_index", "endereco",
                             key(F.substring_index("endereco", ",", 1), F.try_element_at(place, F.lit(2))).alias("known"))
    known = known.dropna().groupBy("number", "known").agg(F.min_by(F.struct("row_index", "endereco"), "row_index").alias("row"))
    typed = cut_lineage(offers.select("offer_id", "number", key(F.col("street"), F.col("bairro")).alias("typed")).dropna())
    pairs = similar_pairs(typed.select("number", "typed").distinct(), known, ["number"], "typed", "known", TYPING_ERRORS)
    best = pairs.groupBy("number", "typed").agg(F.min(F.struct("edits", "row.row_index", "row.endereco")).alias("best"))
    return typed.join(best.hint("merge"), ["number", "typed"]).select("offer_id", "best.*")


def offer_valuation(spark: SparkSession, base: str, models: FittedModels | None = None) -> DataFrame:
    """Resale price and days to sell of apartments whose address was typed by hand.

    Each offer takes the neighbourhood of the address most similar to what was
    typed.  Offers without such an address, or from a neighbourhood without
    listings, have no prediction.
    """
    offers, models = tables.offers(spark, base), models or fit_models(spark, base)
    found = matched_offers(offers, tables.addresses(spark, base)).withColumn("found", neighbourhood("endereco")).drop("endereco")
    rows = cut_lineage(offers.drop("bairro").join(found, "offer_id", "left"))
    enriched = rows.withColumnsRenamed({"offer_id": "candidate_id", "found": "bairro"})
    scored = score_rows(price_rows(enriched.where("bairro is not null"), models, unseen=True), models).where("seen")
    scored = scored.select(F.col("candidate_id").alias("offer_id"), "price_prediction", "market_prediction")
    return rows.join(scored, "offer_id", "left").select("offer_id", "row_index", "edits", F.col("found").alias("bairro"),
                                                        "price_prediction", "market_prediction")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CANDIDATE_PRICE_GAP_SQL = "WITH " + ENRICHED_LISTINGS + "," + ENRICHED_CANDIDATES + """,
medians AS (
  SELECT bairro, count(*) AS n_listings, median(value / useful_area) AS median_price_m2
  FROM enriched_listings WHERE useful_area > 0 AND value IS NOT NULL GROUP BY bairro),
gaps AS (
  SELECT candidate_id, c.bairro, CASE WHEN useful_area > 0 THEN value / useful_area END AS cost_m2,
         coalesce(n_listings, 0) AS n_listings, median_price_m2, cost_m2 / nullif(median_price_m2, 0) - 1 AS raw
  FROM enriched_candidates c LEFT JOIN medians m ON c.bairro = m.bairro)
SELECT candidate_id, bairro, cost_m2, n_listings, median_price_m2,
       CASE WHEN abs(raw) < 1e-9 THEN 0 ELSE raw END AS gap, gap < 0 AS underpriced
FROM gaps"""

DAYS_TO_SELL_CURVE_SQL = "WITH " + ENRICHED_LISTINGS + """,
categories AS (
  SELECT bairro, CASE WHEN count(sold) > 50 THEN bairro ELSE 'outros' END AS bairro_categ
  FROM enriched_listings WHERE bairro IS NOT NULL GROUP BY bairro),
latest AS (
  SELECT DISTINCT listing_id, bairro_categ, time_on_market, sold
  FROM (SELECT *, max(scraped_at) OVER (PARTITION BY listing_id) AS last FROM enriched_listings WHERE bairro IS NOT NULL)
  JOIN categories USING (bairro)
  WHERE scraped_at = last AND sold IN (0, 1) AND time_on_market >= 0),
days AS (
  SELECT d.bairro_categ, d.day, count(*) AS at_risk,
         count(*) FILTER (WHERE l.sold = 1 AND l.time_on_market = d.day) AS n_sold
  FROM (SELECT DISTINCT bairro_categ, time_on_market AS day FROM latest WHERE sold = 1) d
  JOIN latest l ON l.bairro_categ = d.bairro_categ AND l.time_on_market >= d.day
  GROUP BY 1, 2)
SELECT *, product(1 - n_sold / at_risk) OVER (PARTITION BY bairro_categ ORDER BY day) AS unsold_share
FROM days"""

CANDIDATE_COMPARABLES_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (listing_id) * FROM listings ORDER BY listing_id, scraped_at DESC),
sold AS (
  SELECT listing_id, latitude, longitude, rooms, value, CASE WHEN isnan(useful_area) THEN NULL ELSE useful_area END AS useful_area
  FROM latest WHERE sold = 1 AND rooms IS NOT NULL AND NOT isnan(value) AND NOT isnan(latitude) AND NOT isnan(longitude)),
pairs AS (
  SELECT c.candidate_id, s.*, round(abs(s.useful_area - CASE WHEN isnan(c.useful_area) THEN NULL ELSE c.useful_area END), 2) AS difference,
         2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(s.latitude - c.latitude) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(s.longitude - c.longitude) / 2), 2)))) AS distance_m
  FROM candidates c JOIN sold s ON c.rooms = s.rooms AND s.latitude BETWEEN c.latitude - 0.01 AND c.latitude + 0.01)
SELECT candidate_id, row_number() OVER nearest AS place, listing_id, distance_m, value,
       CASE WHEN useful_area > 0 THEN value / useful_area END AS price_m2
FROM pairs WHERE distance_m <= 1000
WINDOW nearest AS (PARTITION BY candidate_id ORDER BY round(distance_m, 4), difference NULLS LAST, listing_id)
QUALIFY place <= 5"""
