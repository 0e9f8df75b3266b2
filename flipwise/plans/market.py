"""Market reports over listings: enrichment, neighbourhood and street profiles,
binned price and time statistics, quality means, caps and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.address import street
from ..functions.numeric import apply_caps, trunc_bin
from ..operators.bands import category_means, decile_bands
from ..operators.encoding import (PriceBandEncoder, indicators, location_profile, rare_grouping,
                                  share_merge_lookup, share_table, shared_levels)
from ..operators.joins import broadcast_checked
from ..operators.ordering import with_positions
from ..session import output_dir
from ..sources import tables
from .common import (PRICE_CAPS, RARE_THRESHOLD, TIME_CAPS, enriched_candidates,
                     enriched_listings, location_encoder, price_capped_listings)
from .sql_views import ENRICHED_CANDIDATES, ENRICHED_LISTINGS, LISTINGS_CLEAN


# ---------------------------------------------------------------- enrichment

def listing_enrichment(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the enriched listing table and return it read back."""
    return tables.write_table(enriched_listings(spark, base), out or output_dir(spark, "listing_enrichment"))


def candidate_enrichment(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the enriched candidate table and return it read back."""
    return tables.write_table(enriched_candidates(spark, base), out or output_dir(spark, "candidate_enrichment"))


# ---------------------------------------------------------------- categories

def rare_neighbourhood_grouping(spark: SparkSession, base: str) -> DataFrame:
    """Per neighbourhood: counted listings and its group (itself or 'outros')."""
    return rare_grouping(enriched_listings(spark, base), "bairro", RARE_THRESHOLD)


def _street_rows(spark: SparkSession, base: str) -> DataFrame:
    rows = enriched_listings(spark, base, keep=["endereco"]).where(F.col("bairro").isNotNull())
    return rows.withColumn("rua", street(F.col("endereco")))


def street_rare_grouping(spark: SparkSession, base: str) -> DataFrame:
    """Per street: counted listings and its group (itself or 'outros')."""
    return rare_grouping(_street_rows(spark, base), "rua", RARE_THRESHOLD)


def neighbourhood_shares(spark: SparkSession, base: str) -> DataFrame:
    """Share of each neighbourhood among enriched listing rows that have one."""
    return share_table(enriched_listings(spark, base), "bairro")


def rare_share_grouping(spark: SparkSession, base: str) -> DataFrame:
    """Candidates mapped onto neighbourhoods merged by listing share (< 1 % -> 'Other')."""
    lookup = share_merge_lookup(enriched_listings(spark, base), "bairro", 0.01)
    cands = enriched_candidates(spark, base)
    return cands.join(broadcast_checked(lookup), "bairro", "left") \
        .select("candidate_id", "bairro", "bairro_merged")


def neighbourhood_price_bands(spark: SparkSession, base: str) -> DataFrame:
    """Price-per-m2 decile band of each neighbourhood."""
    rows = enriched_listings(spark, base).withColumn(
        "price_m2", F.try_divide(F.col("value"), F.col("useful_area")))
    means = category_means(rows, "bairro", "price_m2", "mean_price_m2")
    return decile_bands(means, "mean_price_m2", "band")


def location_target_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Neighbourhood group and profile learned on listings, attached to candidates."""
    model = location_encoder().fit(price_capped_listings(spark, base))
    cands = enriched_candidates(spark, base)
    return model.transform(cands).select("candidate_id", *model.output_columns)


# ---------------------------------------------------------------- profiles

def neighbourhood_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean size, price and time on market per neighbourhood group."""
    return location_profile(enriched_listings(spark, base), "bairro", RARE_THRESHOLD)


def neighbourhood_profile_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Neighbourhood-group profile per calendar month of scraping (UTC).

    Groups are learned once on all enriched listings (as in the profile
    report), so a neighbourhood keeps one group across months.  One pass:
    rows are joined to the small group lookup and aggregated by (month, group).
    """
    rows = enriched_listings(spark, base).where(F.col("bairro").isNotNull())
    groups = rare_grouping(rows, "bairro", RARE_THRESHOLD).select("bairro", "bairro_categ")
    monthly = rows.join(broadcast_checked(groups), "bairro", "inner") \
        .withColumn("month", F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86_400).cast("int")), "month"))
    return monthly.groupBy("month", "bairro_categ").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("rooms").alias("room_bairro_categ"),
        F.avg("garages").alias("garages_bairro_categ"),
        F.avg("useful_area").alias("useful_area_bairro_categ"),
        F.avg("value").alias("value_bairro_categ"),
        F.avg("time_on_market").alias("time_on_market_bairro_categ"))


def _extended(rows: DataFrame, categ: str) -> DataFrame:
    return rows.groupBy(categ).agg(
        F.avg("rooms").alias("rooms_mean"),
        F.avg("garages").alias("garages_mean"),
        F.avg("useful_area").alias("useful_area_mean"),
        F.avg("value").alias("value_mean"),
        F.stddev_samp("value").alias("value_std"),
        F.avg("interior_quality").alias("interior_quality_mean"),
        F.avg("time_on_market").alias("time_mean"),
        F.stddev_samp("time_on_market").alias("time_std"),
        F.count("sold").alias("n_sold_known"),
    )


def neighbourhood_extended_profile(spark: SparkSession, base: str) -> DataFrame:
    """Means, spreads and counts per neighbourhood group, ranked by price and by time."""
    rows = enriched_listings(spark, base).where(F.col("bairro").isNotNull())
    groups = rare_grouping(rows, "bairro", RARE_THRESHOLD).select("bairro", "bairro_categ")
    report = _extended(rows.join(broadcast_checked(groups), "bairro", "inner"), "bairro_categ")
    # one row per neighbourhood group: a bounded table, ranked in one task
    by_value = Window.orderBy(F.col("value_mean").asc_nulls_last(), F.col("bairro_categ"))
    by_time = Window.orderBy(F.col("time_mean").asc_nulls_last(), F.col("bairro_categ"))
    return report.withColumn("value_position", F.row_number().over(by_value).cast("long")) \
        .withColumn("time_position", F.row_number().over(by_time).cast("long"))


def street_extended_profile(spark: SparkSession, base: str) -> DataFrame:
    """Means, spreads and counts per street group, ranked by mean price."""
    rows = _street_rows(spark, base).where(F.col("rua").isNotNull())
    groups = rare_grouping(rows, "rua", RARE_THRESHOLD).select("rua", "rua_categ")
    report = _extended(rows.join(broadcast_checked(groups), "rua", "inner"), "rua_categ")
    return with_positions(report, [F.col("value_mean").asc_nulls_last(), F.col("rua_categ")],
                          name="value_position")


# ---------------------------------------------------------------- binned reports

def price_by_area_bin(spark: SparkSession, base: str) -> DataFrame:
    """Mean and spread of price per 50 m2 band of floor area."""
    rows = tables.listings(spark, base).where(F.col("useful_area").isNotNull())
    return (rows.withColumn("area_bin", trunc_bin(F.col("useful_area"), 50))
            .groupBy("area_bin")
            .agg(F.coalesce(F.avg("value"), F.lit(0.0)).alias("value_mean"),
                 F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("value_std"),
                 F.count("sold").alias("n_sold_known")))


def _side(flag: int, prefix: str) -> list:
    t = F.when(F.col("sold") == flag, F.col("time_on_market"))
    n = F.count(F.when(F.col("sold") == flag, F.lit(1)))

    def filled(agg):
        return F.when(n > 0, F.coalesce(agg, F.lit(0.0)))

    return [filled(F.avg(t)).alias(f"{prefix}_mean"), filled(F.stddev_samp(t)).alias(f"{prefix}_std"),
            n.alias(f"n_{prefix}")]


def time_by_area_bin_sold_status(spark: SparkSession, base: str) -> DataFrame:
    """Time on market per 25 m2 band, for sold and unsold listings side by side."""
    rows = tables.listings(spark, base).where(
        F.col("useful_area").isNotNull() & F.col("sold").isin(0, 1))
    out = (rows.withColumn("area_bin", trunc_bin(F.col("useful_area"), 25))
           .groupBy("area_bin").agg(*_side(1, "sold"), *_side(0, "unsold")))
    return out.withColumn("n_total", F.col("n_sold") + F.col("n_unsold"))


PRICE_BIN_WIDTHS = (200_000, 30_000, 1_000)
UNFILLED_WIDTHS = (30_000,)


def sold_time_by_price_bin(spark: SparkSession, base: str) -> DataFrame:
    """Time on market of sold listings per price band, three band widths in one pass."""
    rows = tables.listings(spark, base).where((F.col("sold") == 1) & F.col("value").isNotNull())
    widths = F.array(*[F.lit(w).cast("long") for w in PRICE_BIN_WIDTHS])
    binned = rows.withColumn("width", F.explode(widths)).withColumn(
        "value_bin", (F.col("value") / F.col("width")).try_cast("long") * F.col("width"))
    out = binned.groupBy("width", "value_bin").agg(
        F.avg("time_on_market").alias("time_mean"), F.stddev_samp("time_on_market").alias("time_std"),
        F.count(F.lit(1)).alias("n_rows"))
    fill = ~F.col("width").isin(*UNFILLED_WIDTHS)
    return out.withColumns({
        "time_mean": F.when(fill, F.coalesce("time_mean", F.lit(0.0))).otherwise(F.col("time_mean")),
        "time_std": F.when(fill, F.coalesce("time_std", F.lit(0.0))).otherwise(F.col("time_std")),
    })


def sold_time_by_price_bin_quality(spark: SparkSession, base: str) -> DataFrame:
    """Time on market of sold listings per 200,000 price band and interior quality."""
    rows = tables.listings(spark, base).where(
        (F.col("sold") == 1) & F.col("value").isNotNull() & F.col("interior_quality").isin(1, 2, 3))
    aggs = []
    for q in (1, 2, 3):
        t = F.when(F.col("interior_quality") == q, F.col("time_on_market"))
        aggs += [F.avg(t).alias(f"time_mean_{q}"), F.stddev_samp(t).alias(f"time_std_{q}"),
                 F.count(F.when(F.col("interior_quality") == q, F.lit(1))).alias(f"n_{q}")]
    return rows.withColumn("value_bin", trunc_bin(F.col("value"), 200_000)).groupBy("value_bin").agg(*aggs)


# ---------------------------------------------------------------- quality means

def value_time_means_by_quality(spark: SparkSession, base: str) -> DataFrame:
    """Mean price and time, overall and per quality, for all and for sold listings."""
    rows = tables.listings(spark, base)
    pops = F.when(F.col("sold") == 1, F.array(F.lit("all"), F.lit("sold"))).otherwise(F.array(F.lit("all")))
    out = (rows.withColumn("population", F.explode(pops))
           .rollup("population", "interior_quality")
           .agg(F.avg("value").alias("value_mean"), F.avg("time_on_market").alias("time_mean"),
                F.count(F.lit(1)).alias("n_rows"),
                F.grouping("population").alias("_gp"), F.grouping("interior_quality").alias("_gq")))
    out = out.where((F.col("_gp") == 0) & ((F.col("_gq") == 1) | F.col("interior_quality").isNotNull()))
    return out.select("population",
                      F.when(F.col("_gq") == 1, F.lit("overall")).otherwise(F.lit("quality")).alias("grouping"),
                      "interior_quality", "value_mean", "time_mean", "n_rows")


def quality_lift(spark: SparkSession, base: str) -> DataFrame:
    """Relative difference of each quality's means from the overall means."""
    means = value_time_means_by_quality(spark, base)
    overall = means.where(F.col("grouping") == "overall").select(
        "population", F.col("value_mean").alias("_ov"), F.col("time_mean").alias("_ot"))
    quality = means.where(F.col("grouping") == "quality")
    return quality.join(overall, "population", "inner").select(
        "population", "interior_quality",
        F.try_divide(F.col("value_mean") - F.col("_ov"), F.col("_ov")).alias("value_lift"),
        F.try_divide(F.col("time_mean") - F.col("_ot"), F.col("_ot")).alias("time_lift"))


# ---------------------------------------------------------------- caps and duplicates

def listing_caps(spark: SparkSession, base: str) -> DataFrame:
    """Every listing row with the price-model and time-model caps applied."""
    rows = tables.listings(spark, base)
    price = {c: v for c, v in PRICE_CAPS.items()}
    time = {c: v for c, v in TIME_CAPS.items()}
    capped = apply_caps(rows, price, rename={c: f"{c}_p" for c in price})
    capped = apply_caps(capped, time, rename={c: f"{c}_t" for c in time})
    return capped.select("listing_id", "scraped_at", "rooms_p", "garages_p", "useful_area_p",
                         "rooms_t", "garages_t", "useful_area_t", "value_t")


def listing_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Scraped rows delivered more than once, with their number of copies.

    Rows equal in (listing_id, scraped_at) are equal in every column, so only
    those two columns are shuffled.
    """
    rows = tables.listings(spark, base, keep_nan=True)
    return (rows.groupBy("listing_id", "scraped_at").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


# ---------------------------------------------------------------- share-merged indicators

def _merged(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    return rows.join(broadcast_checked(lookup), "bairro", "left")


def neighbourhood_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Indicator columns per merged neighbourhood level, for listings and candidates.

    Levels come from listing shares (< 1 % -> 'Other'); only levels present in
    both tables get a column.  A NULL or unseen neighbourhood gives all zeros.
    """
    listings = enriched_listings(spark, base, keep=["row_index"])
    lookup = share_merge_lookup(listings, "bairro", 0.01)
    lrows = _merged(listings, lookup)
    crows = _merged(enriched_candidates(spark, base, keep=["row_index"]), lookup)
    levels = shared_levels(lrows, crows, "bairro_merged")
    ind = indicators("bairro_merged", levels)
    left = lrows.select(F.lit("listing").alias("table"), F.col("listing_id").alias("row_id"),
                        "scraped_at", "row_index", "bairro", "bairro_merged", *ind)
    right = crows.select(F.lit("candidate").alias("table"), F.col("candidate_id").alias("row_id"),
                         F.lit(None).cast("timestamp").alias("scraped_at"), "row_index", "bairro",
                         "bairro_merged", *ind)
    return left.unionByName(right)


def price_band_encoder(spark: SparkSession, base: str, unseen_band: int | None = None) -> DataFrame:
    """Fit on listings, apply to candidates: price band, merged level and indicators.

    The band of a neighbourhood is its price-per-m2 decile among listing
    neighbourhoods; candidates from neighbourhoods unseen in listings get
    ``unseen_band`` (NULL by default) and all-zero indicators.  Indicator
    columns exist for the merged levels present in both tables.
    """
    listings = enriched_listings(spark, base)
    model = PriceBandEncoder("bairro", unseen_band=unseen_band).fit(listings)
    cands = enriched_candidates(spark, base, keep=["row_index"])
    _, encoded = model.transform_pair(listings, cands)
    ind = [c for c in encoded.columns if c.startswith("bairro_merged_")]
    return encoded.select("candidate_id", "row_index", "rooms", "garages", "useful_area", "interior_quality",
                          "value", "bairro", "bairro_faixa", "bairro_merged", *ind)
# ---------------------------------------------------------------- reference SQL (DuckDB)

_CATEG = "WITH " + ENRICHED_LISTINGS + """,
groups AS (
  SELECT bairro, count(sold) AS bairro_count,
         CASE WHEN count(sold) > 50 THEN bairro ELSE 'outros' END AS bairro_categ
  FROM enriched_listings WHERE bairro IS NOT NULL GROUP BY bairro),
grouped AS (SELECT e.*, g.bairro_categ FROM enriched_listings e JOIN groups g USING (bairro))
"""

LISTING_ENRICHMENT_SQL = "WITH " + ENRICHED_LISTINGS + """
SELECT listing_id, scraped_at, rooms, garages, useful_area, value, interior_quality,
       time_on_market, sold, bairro FROM enriched_listings"""

CANDIDATE_ENRICHMENT_SQL = "WITH " + ENRICHED_CANDIDATES + """
SELECT candidate_id, rooms, garages, useful_area, interior_quality, value, bairro FROM enriched_candidates"""

RARE_NEIGHBOURHOOD_GROUPING_SQL = _CATEG + "SELECT bairro, bairro_count, bairro_categ FROM groups"

STREET_RARE_GROUPING_SQL = "WITH " + ENRICHED_LISTINGS + """,
streets AS (SELECT *, string_split(string_split(endereco, ',')[1], '-')[-1] AS rua
            FROM enriched_listings WHERE bairro IS NOT NULL)
SELECT rua, count(sold) AS rua_count, CASE WHEN count(sold) > 50 THEN rua ELSE 'outros' END AS rua_categ
FROM streets WHERE rua IS NOT NULL GROUP BY rua"""

NEIGHBOURHOOD_SHARES_SQL = "WITH " + ENRICHED_LISTINGS + """
SELECT bairro, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM enriched_listings WHERE bairro IS NOT NULL GROUP BY bairro"""

RARE_SHARE_GROUPING_SQL = "WITH " + ENRICHED_LISTINGS + "," + ENRICHED_CANDIDATES + """,
shares AS (SELECT bairro, count(*) / sum(count(*)) OVER () AS share
           FROM enriched_listings WHERE bairro IS NOT NULL GROUP BY bairro)
SELECT c.candidate_id, c.bairro,
       CASE WHEN s.share IS NULL THEN NULL WHEN s.share >= 0.01 THEN c.bairro ELSE 'Other' END AS bairro_merged
FROM enriched_candidates c LEFT JOIN shares s ON c.bairro = s.bairro"""

NEIGHBOURHOOD_PRICE_BANDS_SQL = "WITH " + ENRICHED_LISTINGS + """,
means AS (SELECT bairro, avg(CASE WHEN useful_area <> 0 THEN value / useful_area END) AS mean_price_m2
          FROM enriched_listings WHERE bairro IS NOT NULL GROUP BY bairro),
edges AS (SELECT quantile_cont(mean_price_m2, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM means)
SELECT bairro, mean_price_m2,
       CASE WHEN mean_price_m2 IS NULL THEN NULL
            ELSE CAST(len(list_filter(q, lambda e: e < mean_price_m2)) AS INTEGER) END AS band
FROM means, edges"""

LOCATION_TARGET_ENCODING_SQL = "WITH " + ENRICHED_LISTINGS + "," + ENRICHED_CANDIDATES + """,
fit AS (SELECT bairro, least(rooms, 5) AS rooms, least(garages, 5) AS garages,
               least(coalesce(useful_area, 400), 400) AS useful_area, value, time_on_market, sold
        FROM enriched_listings WHERE bairro IS NOT NULL),
fit_fixed AS (SELECT bairro, coalesce(rooms, 5) AS rooms, coalesce(garages, 5) AS garages,
                     useful_area, value, time_on_market, sold FROM fit),
groups AS (SELECT bairro, CASE WHEN count(sold) > 50 THEN bairro ELSE 'outros' END AS bairro_categ
           FROM fit_fixed GROUP BY bairro),
profile AS (SELECT g.bairro_categ, avg(rooms) AS room_bairro_categ, avg(garages) AS garages_bairro_categ,
                   avg(useful_area) AS useful_area_bairro_categ, avg(value) AS value_bairro_categ,
                   avg(time_on_market) AS time_on_market_bairro_categ
            FROM fit_fixed f JOIN groups g USING (bairro) GROUP BY g.bairro_categ)
SELECT c.candidate_id, p.*
FROM enriched_candidates c JOIN groups g ON c.bairro = g.bairro JOIN profile p USING (bairro_categ)"""

NEIGHBOURHOOD_PROFILE_SQL = _CATEG + """
SELECT bairro_categ, avg(rooms) AS room_bairro_categ, avg(garages) AS garages_bairro_categ,
       avg(useful_area) AS useful_area_bairro_categ, avg(value) AS value_bairro_categ,
       avg(time_on_market) AS time_on_market_bairro_categ
FROM grouped GROUP BY bairro_categ"""

NEIGHBOURHOOD_PROFILE_BY_MONTH_SQL = _CATEG + """
SELECT CAST(date_trunc('month', scraped_at) AS DATE) AS month, bairro_categ, count(*) AS n_rows,
       avg(rooms) AS room_bairro_categ, avg(garages) AS garages_bairro_categ,
       avg(useful_area) AS useful_area_bairro_categ, avg(value) AS value_bairro_categ,
       avg(time_on_market) AS time_on_market_bairro_categ
FROM grouped GROUP BY 1, 2"""

NEIGHBOURHOOD_EXTENDED_PROFILE_SQL = _CATEG + """,
report AS (
  SELECT bairro_categ, avg(rooms) AS rooms_mean, avg(garages) AS garages_mean,
         avg(useful_area) AS useful_area_mean, avg(value) AS value_mean, stddev_samp(value) AS value_std,
         avg(interior_quality) AS interior_quality_mean, avg(time_on_market) AS time_mean,
         stddev_samp(time_on_market) AS time_std, count(sold) AS n_sold_known
  FROM grouped GROUP BY bairro_categ)
SELECT *, row_number() OVER (ORDER BY value_mean ASC NULLS LAST, bairro_categ) AS value_position,
          row_number() OVER (ORDER BY time_mean ASC NULLS LAST, bairro_categ) AS time_position
FROM report"""

STREET_EXTENDED_PROFILE_SQL = "WITH " + ENRICHED_LISTINGS + """,
streets AS (SELECT *, string_split(string_split(endereco, ',')[1], '-')[-1] AS rua
            FROM enriched_listings WHERE bairro IS NOT NULL),
groups AS (SELECT rua, CASE WHEN count(sold) > 50 THEN rua ELSE 'outros' END AS rua_categ
           FROM streets WHERE rua IS NOT NULL GROUP BY rua),
report AS (
  SELECT rua_categ, avg(rooms) AS rooms_mean, avg(garages) AS garages_mean,
         avg(useful_area) AS useful_area_mean, avg(value) AS value_mean, stddev_samp(value) AS value_std,
         avg(interior_quality) AS interior_quality_mean, avg(time_on_market) AS time_mean,
         stddev_samp(time_on_market) AS time_std, count(sold) AS n_sold_known
  FROM streets JOIN groups USING (rua) GROUP BY rua_categ)
SELECT *, row_number() OVER (ORDER BY value_mean ASC NULLS LAST, rua_categ) AS value_position FROM report"""

PRICE_BY_AREA_BIN_SQL = "WITH " + LISTINGS_CLEAN + """
SELECT CAST(trunc(useful_area / 50) AS BIGINT) * 50 AS area_bin,
       coalesce(avg(value), 0) AS value_mean, coalesce(stddev_samp(value), 0) AS value_std,
       count(sold) AS n_sold_known
FROM listings_clean WHERE useful_area IS NOT NULL GROUP BY 1"""

TIME_BY_AREA_BIN_SOLD_STATUS_SQL = "WITH " + LISTINGS_CLEAN + """,
b AS (SELECT CAST(trunc(useful_area / 25) AS BIGINT) * 25 AS area_bin, sold, time_on_market
      FROM listings_clean WHERE useful_area IS NOT NULL AND sold IN (0, 1))
SELECT area_bin,
  CASE WHEN count(*) FILTER (sold = 1) > 0 THEN coalesce(avg(time_on_market) FILTER (sold = 1), 0) END AS sold_mean,
  CASE WHEN count(*) FILTER (sold = 1) > 0 THEN coalesce(stddev_samp(time_on_market) FILTER (sold = 1), 0) END AS sold_std,
  count(*) FILTER (sold = 1) AS n_sold,
  CASE WHEN count(*) FILTER (sold = 0) > 0 THEN coalesce(avg(time_on_market) FILTER (sold = 0), 0) END AS unsold_mean,
  CASE WHEN count(*) FILTER (sold = 0) > 0 THEN coalesce(stddev_samp(time_on_market) FILTER (sold = 0), 0) END AS unsold_std,
  count(*) FILTER (sold = 0) AS n_unsold,
  count(*) AS n_total
FROM b GROUP BY area_bin"""

SOLD_TIME_BY_PRICE_BIN_SQL = "WITH " + LISTINGS_CLEAN + """,
w AS (SELECT * FROM (VALUES (200000), (30000), (1000)) t(width)),
b AS (SELECT CAST(w.width AS BIGINT) AS width, CAST(trunc(value / w.width) AS BIGINT) * w.width AS value_bin,
             time_on_market
      FROM listings_clean, w WHERE sold = 1 AND value IS NOT NULL)
SELECT width, value_bin,
       CASE WHEN width = 30000 THEN avg(time_on_market) ELSE coalesce(avg(time_on_market), 0) END AS time_mean,
       CASE WHEN width = 30000 THEN stddev_samp(time_on_market)
            ELSE coalesce(stddev_samp(time_on_market), 0) END AS time_std,
       count(*) AS n_rows
FROM b GROUP BY width, value_bin"""

SOLD_TIME_BY_PRICE_BIN_QUALITY_SQL = "WITH " + LISTINGS_CLEAN + """,
b AS (SELECT CAST(trunc(value / 200000) AS BIGINT) * 200000 AS value_bin, interior_quality AS q, time_on_market AS t
      FROM listings_clean WHERE sold = 1 AND value IS NOT NULL AND interior_quality IN (1, 2, 3))
SELECT value_bin,
  avg(t) FILTER (q = 1) AS time_mean_1, stddev_samp(t) FILTER (q = 1) AS time_std_1, count(*) FILTER (q = 1) AS n_1,
  avg(t) FILTER (q = 2) AS time_mean_2, stddev_samp(t) FILTER (q = 2) AS time_std_2, count(*) FILTER (q = 2) AS n_2,
  avg(t) FILTER (q = 3) AS time_mean_3, stddev_samp(t) FILTER (q = 3) AS time_std_3, count(*) FILTER (q = 3) AS n_3
FROM b GROUP BY value_bin"""

_MEANS = "WITH " + LISTINGS_CLEAN + """,
pop AS (SELECT 'all' AS population, * FROM listings_clean
        UNION ALL SELECT 'sold', * FROM listings_clean WHERE sold = 1),
means AS (
  SELECT population, 'overall' AS grouping, CAST(NULL AS INTEGER) AS interior_quality,
         avg(value) AS value_mean, avg(time_on_market) AS time_mean, count(*) AS n_rows
  FROM pop GROUP BY population
  UNION ALL
  SELECT population, 'quality', interior_quality, avg(value), avg(time_on_market), count(*)
  FROM pop WHERE interior_quality IS NOT NULL GROUP BY population, interior_quality)
"""

VALUE_TIME_MEANS_BY_QUALITY_SQL = _MEANS + "SELECT * FROM means"

QUALITY_LIFT_SQL = _MEANS + """
SELECT q.population, q.interior_quality,
       (q.value_mean - o.value_mean) / nullif(o.value_mean, 0) AS value_lift,
       (q.time_mean - o.time_mean) / nullif(o.time_mean, 0) AS time_lift
FROM means q JOIN means o ON q.population = o.population AND o.grouping = 'overall'
WHERE q.grouping = 'quality'"""

LISTING_CAPS_SQL = """
SELECT listing_id, scraped_at,
       CAST(coalesce(least(rooms, 5), 5) AS INTEGER) AS rooms_p, CAST(coalesce(least(garages, 5), 5) AS INTEGER) AS garages_p,
       CASE WHEN useful_area IS NULL OR isnan(useful_area) THEN 400 ELSE least(useful_area, 400) END AS useful_area_p,
       CAST(coalesce(least(rooms, 4), 4) AS INTEGER) AS rooms_t, CAST(coalesce(least(garages, 4), 4) AS INTEGER) AS garages_t,
       CASE WHEN useful_area IS NULL OR isnan(useful_area) THEN 300 ELSE least(useful_area, 300) END AS useful_area_t,
       CASE WHEN value IS NULL OR isnan(value) THEN 2500000 ELSE least(value, 2500000) END AS value_t
FROM listings"""

LISTING_DUPLICATE_ROWS_SQL = """
SELECT listing_id, scraped_at, count(*) AS copies FROM listings
GROUP BY ALL HAVING count(*) >= 2"""
