"""Row sets and configuration shared by the jobs.

The default configuration of the purchase-decision pipeline: feature lists,
caps applied before each model, the rare-category threshold, the Lasso
penalty and the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.numeric import apply_caps
from ..operators.encoding import LocationEncoder
from ..operators.enrichment import enrich_candidates, enrich_listings
from ..session import output_dir
from ..sources import tables

# caps seen by the price model and by the days-to-sell model
PRICE_CAPS = {"rooms": 5, "garages": 5, "useful_area": 400}
TIME_CAPS = {"rooms": 4, "garages": 4, "useful_area": 300, "value": 2_500_000}

PRICE_FEATURES = ["garages", "useful_area", "value_bairro_categ"]
TIME_FEATURES = ["rooms", "garages", "useful_area", "interior_quality", "value",
                 "room_bairro_categ", "garages_bairro_categ", "useful_area_bairro_categ",
                 "value_bairro_categ", "time_on_market_bairro_categ"]
# when scoring candidates the predicted resale price takes the slot of value
TIME_SCORING_BINDING = {"value": "price_prediction"}

RARE_THRESHOLD = 50
LASSO_ALPHA = 10.0
BUDGET = 150_000_000.0


def enriched_listings(spark: SparkSession, base: str, keep=()) -> DataFrame:
    """Listings joined to addresses by exact coordinates, with ``bairro``."""
    return enrich_listings(tables.listings(spark, base), tables.addresses(spark, base), keep)


def enriched_candidates(spark: SparkSession, base: str, keep=()) -> DataFrame:
    """Candidates joined to addresses by exact coordinates, with ``bairro``."""
    return enrich_candidates(tables.candidates(spark, base), tables.addresses(spark, base), keep)


def price_capped_listings(spark: SparkSession, base: str, keep=()) -> DataFrame:
    return apply_caps(enriched_listings(spark, base, keep), PRICE_CAPS)


def stored_listings(spark: SparkSession, base: str) -> DataFrame:
    """Price-capped listings, written once for jobs that read them many times: a large join to addresses is not repeated."""
    return tables.write_table(price_capped_listings(spark, base), output_dir(spark, "capped_listings"))


def location_encoder() -> LocationEncoder:
    return LocationEncoder("bairro", RARE_THRESHOLD, "sold")
