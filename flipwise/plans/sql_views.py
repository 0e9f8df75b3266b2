"""DuckDB row sets shared by the reference SQL of the jobs.

Each job module keeps the reference SQL of its jobs as a constant named for
what it computes; tests run it in DuckDB over the same Parquet tables
(registered as views under their names) and compare with the Spark job.
"""

LISTINGS_CLEAN = """
listings_clean AS (
  SELECT listing_id, scraped_at, source, latitude, longitude, rooms, garages,
         CASE WHEN isnan(useful_area) THEN NULL ELSE useful_area END AS useful_area,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         interior_quality,
         CASE WHEN isnan(time_on_market) THEN NULL ELSE time_on_market END AS time_on_market,
         sold
  FROM listings)"""

ENRICHED_LISTINGS = LISTINGS_CLEAN + """,
enriched_listings AS (
  SELECT l.listing_id, l.scraped_at, l.rooms, l.garages, l.useful_area, l.value,
         l.interior_quality, l.time_on_market, l.sold,
         string_split(string_split(a.endereco, ',')[-4], '-')[-1] AS bairro,
         a.endereco, a.new_bairro, a.row_index
  FROM listings_clean l JOIN addresses a
    ON l.latitude = a.latitude AND l.longitude = a.longitude)"""

ENRICHED_CANDIDATES = """
candidates_clean AS (
  SELECT candidate_id, latitude, longitude, rooms, garages,
         CASE WHEN isnan(useful_area) THEN NULL ELSE useful_area END AS useful_area,
         interior_quality,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM candidates),
enriched_candidates AS (
  SELECT c.candidate_id, c.rooms, c.garages, c.useful_area, c.interior_quality, c.value,
         string_split(string_split(a.endereco, ',')[-4], '-')[-1] AS bairro, a.row_index
  FROM candidates_clean c JOIN addresses a
    ON c.latitude = a.latitude AND c.longitude = a.longitude)"""

DISTINCT_VALUATIONS = """
distinct_valuations AS (
  SELECT DISTINCT ON (valuation_id) * FROM valuations ORDER BY valuation_id)"""
