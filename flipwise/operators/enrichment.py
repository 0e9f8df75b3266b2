"""Attach listings and candidates to geocoded addresses (exact coordinates).

The join key is the pair of doubles (latitude, longitude), compared exactly;
NULL never matches.  Coordinates that appear in several address rows fan out,
so an input row matching k addresses gives k output rows.  The neighbourhood
``bairro`` is parsed from the address text.

Scale: the address table is broadcast when its row count is under the checked
limit, so listings are never shuffled for the join.  Otherwise both sides
shuffle on the coordinates, and coordinates holding a large share of the rows
(one building can hold a tenth of all listings) are salted: their rows are
spread over many buckets and their few address rows copied into each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.address import neighbourhood
from ..sources.tables import located
from .joins import skew_aware_join

COORDS = ["latitude", "longitude"]

LISTING_FIELDS = ["listing_id", "scraped_at", "rooms", "garages", "useful_area", "value",
                  "interior_quality", "time_on_market", "sold"]
CANDIDATE_FIELDS = ["candidate_id", "rooms", "garages", "useful_area", "interior_quality", "value"]


def match_addresses(rows: DataFrame, addresses: DataFrame,
                    address_cols: Sequence[str] = ("row_index", "endereco"),
                    max_broadcast_rows: int = 1_000_000, spread_by: Sequence[str] | None = None) -> DataFrame:
    """Inner join of ``rows`` to every address row at exactly the same coordinates."""
    side = addresses.select(*COORDS, *address_cols)
    return skew_aware_join(rows.where(located()), side, COORDS, "inner", max_broadcast_rows,
                           spread_by=list(spread_by) if spread_by else None)


def enrich(rows: DataFrame, addresses: DataFrame, fields: Sequence[str],
           keep: Sequence[str] = (), max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Join to addresses, parse ``bairro`` and keep ``fields`` plus ``keep``.

    ``keep`` may name address columns (``row_index``, ``endereco``,
    ``new_bairro``) or coordinates to carry along.
    """
    address_cols = ["bairro"] + [c for c in keep if c in ("row_index", "endereco", "new_bairro", "point_location")]
    kept = [c for c in [*fields, *keep] if c in rows.columns]
    named = addresses.withColumn("bairro", neighbourhood(F.col("endereco")))  # shorter than the text, and parsed once per address
    joined = match_addresses(rows, named, address_cols, max_broadcast_rows, spread_by=kept)
    extra = [c for c in keep if c not in fields]
    return joined.select(*fields, "bairro", *extra)


def enrich_listings(listings: DataFrame, addresses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Listing rows with their address neighbourhood; one row per address match."""
    return enrich(listings, addresses, LISTING_FIELDS, keep)


def enrich_candidates(candidates: DataFrame, addresses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Candidate rows with their address neighbourhood; one row per address match."""
    return enrich(candidates, addresses, CANDIDATE_FIELDS, keep)
