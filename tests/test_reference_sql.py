"""Each job equals its reference SQL (run in DuckDB) on the small and the odd tables."""

from __future__ import annotations

import pytest

from flipwise.plans import addresses as A
from flipwise.plans import geo as G
from flipwise.plans import market as M
from flipwise.plans import portfolio as P
from flipwise.plans import quality as Q
from flipwise.streaming import jobs as S

from .conftest import data_dir
from .oracle import assert_same_rows, duck

CASES = [
    (A.address_parts, A.ADDRESS_PARTS_SQL),
    (A.address_part_counts, A.ADDRESS_PART_COUNTS_SQL),
    (A.address_part_distinct_counts, A.ADDRESS_PART_DISTINCT_COUNTS_SQL),
    (A.distinct_postcodes, A.DISTINCT_POSTCODES_SQL),
    (A.duplicate_address_coordinates, A.DUPLICATE_ADDRESS_COORDINATES_SQL),
    (A.unmatched_listing_coordinates, A.UNMATCHED_LISTING_COORDINATES_SQL),
    (A.candidate_unseen_neighbourhoods, A.CANDIDATE_UNSEEN_NEIGHBOURHOODS_SQL),
    (A.address_csv_roundtrip, "SELECT * FROM addresses"),
    (M.listing_enrichment, M.LISTING_ENRICHMENT_SQL),
    (M.candidate_enrichment, M.CANDIDATE_ENRICHMENT_SQL),
    (M.rare_neighbourhood_grouping, M.RARE_NEIGHBOURHOOD_GROUPING_SQL),
    (M.street_rare_grouping, M.STREET_RARE_GROUPING_SQL),
    (M.neighbourhood_shares, M.NEIGHBOURHOOD_SHARES_SQL),
    (M.rare_share_grouping, M.RARE_SHARE_GROUPING_SQL),
    (M.neighbourhood_price_bands, M.NEIGHBOURHOOD_PRICE_BANDS_SQL),
    (M.location_target_encoding, M.LOCATION_TARGET_ENCODING_SQL),
    (M.neighbourhood_profile, M.NEIGHBOURHOOD_PROFILE_SQL),
    (M.neighbourhood_extended_profile, M.NEIGHBOURHOOD_EXTENDED_PROFILE_SQL),
    (M.neighbourhood_profile_by_month, M.NEIGHBOURHOOD_PROFILE_BY_MONTH_SQL),
    (M.street_extended_profile, M.STREET_EXTENDED_PROFILE_SQL),
    (M.price_by_area_bin, M.PRICE_BY_AREA_BIN_SQL),
    (M.time_by_area_bin_sold_status, M.TIME_BY_AREA_BIN_SOLD_STATUS_SQL),
    (M.sold_time_by_price_bin, M.SOLD_TIME_BY_PRICE_BIN_SQL),
    (M.sold_time_by_price_bin_quality, M.SOLD_TIME_BY_PRICE_BIN_QUALITY_SQL),
    (M.value_time_means_by_quality, M.VALUE_TIME_MEANS_BY_QUALITY_SQL),
    (M.quality_lift, M.QUALITY_LIFT_SQL),
    (M.listing_caps, M.LISTING_CAPS_SQL),
    (M.listing_duplicate_rows, M.LISTING_DUPLICATE_ROWS_SQL),
    (P.valuation_profit_per_day, P.VALUATION_PROFIT_PER_DAY_SQL),
    (P.valuations_by_predicted_days, P.VALUATIONS_BY_PREDICTED_DAYS_SQL),
    (P.weekly_projected_sales, P.WEEKLY_PROJECTED_SALES_SQL),
    (P.weekly_projected_profit, P.WEEKLY_PROJECTED_PROFIT_SQL),
    (G.nearest_address_lookup, G.NEAREST_ADDRESS_LOOKUP_SQL),
    (G.unmatched_listing_nearest_address, G.UNMATCHED_LISTING_NEAREST_ADDRESS_SQL),
    (G.geocode_neighbourhood_pick, G.GEOCODE_NEIGHBOURHOOD_PICK_SQL),
    (G.geocode_address_table, G.GEOCODE_ADDRESS_TABLE_SQL),
    (Q.listing_validation, Q.LISTING_VALIDATION_SQL),
    (Q.candidate_validation, Q.CANDIDATE_VALIDATION_SQL),
    (Q.listing_latest_snapshot, Q.LISTING_LATEST_SNAPSHOT_SQL),
    (Q.listing_price_history, Q.LISTING_PRICE_HISTORY_SQL),
    (S.valuation_stream_dedup, "SELECT DISTINCT * FROM valuations"),
    (S.geocode_stream_ingest, G.GEOCODE_ADDRESS_TABLE_SQL),
    (S.listing_stream_neighbourhood_profile, M.NEIGHBOURHOOD_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), duck(base, sql))
