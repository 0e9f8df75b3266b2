"""The streaming jobs.  Each ``*_stream`` function starts the query and returns
it; the job functions run it until the available input is consumed
(``availableNow``) and return the resulting table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.encoding import assign_groups, partial_sums, profile_from_sums, profile_names
from ..operators.enrichment import LISTING_FIELDS, enrich, enrich_candidates
from ..operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from ..operators.quality import listing_rules, with_checks
from ..operators.upsert import CurrentTable, PublishedTable, latest_per_key
from ..plans.common import RARE_THRESHOLD
from ..plans.geo import address_rows
from ..plans.models import SCORE_OUTPUT, fit_models, load_models, price_rows, save_models, score_rows
from ..session import output_dir
from ..sources import tables


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    sink: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        root = output_dir(spark, name)
        return cls(f"{root}/sink", f"{root}/checkpoint")


# files per micro-batch: large enough to keep a cluster busy, small enough to
# bound the work one batch redoes after a failure
MAX_FILES_PER_BATCH = 64


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """Parquet files at ``source`` (a folder, or one ``.parquet`` file) as an
    append-only stream, a few files per batch."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    source = source.rstrip("/")
    if source.endswith(".parquet"):
        # the file source treats a plain path as a folder; a one-file glob
        # makes it list exactly that file
        source = source[:-1] + "[t]"
    return reader.parquet(source)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- listings

def current_listings(spark: SparkSession, paths: StreamPaths) -> CurrentTable:
    return CurrentTable(spark, f"{paths.sink}/current", tables.LISTINGS, ["listing_id"], ["scraped_at"])


COMPACT_EVERY = 10


def listing_ingest_stream(spark: SparkSession, source: str, paths: StreamPaths,
                          compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Validate each micro-batch; quarantine failures; upsert valid rows by listing_id.

    Quarantined rows of batch N go to ``quarantine/batch_id=N`` and the batch's
    latest valid row per listing to the current table's log (both overwritten
    on replay); every ``compact_every`` batches the log is folded into a new
    snapshot.  The latest-row merge is idempotent and order-insensitive, so
    late or replayed rows never win over newer ones.
    """
    current = current_listings(spark, paths)
    quarantine = f"{paths.sink}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = with_checks(batch, listing_rules(batch)).persist()
        checked.where(~F.col("valid")).drop("valid") \
            .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        valid = checked.where(F.col("valid")).drop("valid", "reason")
        current.append(valid, batch_id)
        if batch_id % compact_every == compact_every - 1:
            current.compact(batch_id)
        checked.unpersist()

    stream = file_stream(spark, source, tables.LISTINGS)
    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{paths.checkpoint}/ingest")
            .trigger(availableNow=True).start())


def listing_stream_ingest(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                          source: str | None = None) -> DataFrame:
    """Stream every listing row through validation into the current-listings table."""
    paths = paths or StreamPaths.fresh(spark, "listing_stream_ingest")
    _run(listing_ingest_stream(spark, source or tables.table_path(base, "listings"), paths))
    return current_listings(spark, paths).read()


HISTORY = T.StructType([
    T.StructField("listing_id", T.LongType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("value", T.DoubleType()),
    T.StructField("sold", T.IntegerType()), T.StructField("scrapes", T.ArrayType(T.TimestampType())),
])


class ListingHistory(CurrentTable):
    """The states each listing went through, with the times of the scrapes that showed them.

    A state is a longest run of scrapes with the same price and sale status.  The
    times are kept so that a late scrape can split a state or join two; merging is
    order-free and idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HISTORY, ["listing_id"], [])

    def combine(self, rows: DataFrame) -> DataFrame:
        scrapes = rows.select("listing_id", F.explode("scrapes").alias("at"), "value", "sold").dropDuplicates(["listing_id", "at"])
        by_time = Window.partitionBy("listing_id").orderBy("at")
        changed = [~F.col(c).eqNullSafe(F.lag(c).over(by_time)) for c in ("value", "sold")]
        scrapes = scrapes.withColumn("changed", changed[0] | changed[1]).withColumn("state", F.sum(F.col("changed").cast("int")).over(by_time))
        states = scrapes.groupBy("listing_id", "state").agg(F.min("at").alias("valid_from"), F.first("value").alias("value"),
                                                            F.first("sold").alias("sold"), F.array_sort(F.collect_list("at")).alias("scrapes"))
        following = F.lead("valid_from").over(Window.partitionBy("listing_id").orderBy("valid_from"))
        return states.withColumn("valid_to", following).select(*HISTORY.fieldNames())


def listing_history_stream(spark: SparkSession, source: str, paths: StreamPaths, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Add each batch's scrapes to the history table; a replayed batch changes nothing."""
    history = ListingHistory(spark, f"{paths.sink}/history")

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = tables.with_nan_as_null(batch).select("listing_id", F.col("scraped_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
                                                     "value", "sold", F.array("scraped_at").alias("scrapes"))
        history.append(rows, batch_id)
        if batch_id % compact_every == compact_every - 1:
            history.compact(batch_id)

    return (file_stream(spark, source, tables.LISTINGS).writeStream.foreachBatch(add)
            .option("checkpointLocation", f"{paths.checkpoint}/history")
            .trigger(availableNow=True).start())


def listing_history(spark: SparkSession, base: str, paths: StreamPaths | None = None, source: str | None = None) -> DataFrame:
    """Each listing's price and sale status with the period they held, so any past moment can be restored."""
    paths = paths or StreamPaths.fresh(spark, "listing_history")
    _run(listing_history_stream(spark, source or tables.table_path(base, "listings"), paths))
    states = ListingHistory(spark, f"{paths.sink}/history").read()
    return states.select("listing_id", "valid_from", "valid_to", "value", "sold", F.size("scrapes").cast("long").alias("n_scrapes"))


LISTING_HISTORY_SQL = """
WITH scrapes AS (
  SELECT DISTINCT ON (listing_id, scraped_at) listing_id, scraped_at, CASE WHEN NOT isnan(value) THEN value END AS value, sold
  FROM listings ORDER BY listing_id, scraped_at),
changes AS (
  SELECT *, value IS DISTINCT FROM lag(value) OVER w OR sold IS DISTINCT FROM lag(sold) OVER w AS changed
  FROM scrapes WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)),
states AS (
  SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS state FROM changes)
SELECT listing_id, min(scraped_at) AS valid_from, lead(min(scraped_at)) OVER (PARTITION BY listing_id ORDER BY min(scraped_at)) AS valid_to,
       any_value(value) AS value, any_value(sold) AS sold, count(*) AS n_scrapes
FROM states GROUP BY listing_id, state"""


PROFILE_SCHEMA = T.StructType([T.StructField("bairro_categ", T.StringType())] +
                              [T.StructField(c, T.DoubleType()) for c in profile_names("bairro_categ")])


def neighbourhood_profile_stream(spark: SparkSession, source: str, addresses: DataFrame,
                                 paths: StreamPaths,
                                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> StreamingQuery:
    """Running sums per neighbourhood; the profile is republished from them after every batch.

    Batch N writes the sums of all batches up to N, made of its own rows and the
    sums of batch N - 1, so a replayed batch counts once.  Each batch is joined to
    the addresses as a static table, whatever their number.
    """
    published = PublishedTable(spark, f"{paths.sink}/profile", PROFILE_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = enrich(tables.with_nan_as_null(batch), addresses, LISTING_FIELDS, max_broadcast_rows=max_broadcast_rows)
        sums = partial_sums(rows, "bairro", "sold")
        if batch_id:
            earlier = spark.read.schema(sums.schema).parquet(f"{paths.sink}/sums/{batch_id - 1}")
            added = [F.sum(c).alias(c) for c in sums.columns if c != "bairro"]
            sums = sums.unionByName(earlier).groupBy("bairro").agg(*added)
        sums = tables.write_table(sums, f"{paths.sink}/sums/{batch_id}")
        published.publish(profile_from_sums(assign_groups(sums, "bairro", RARE_THRESHOLD), "bairro"))

    return (file_stream(spark, source, tables.LISTINGS).writeStream.foreachBatch(publish)
            .option("checkpointLocation", f"{paths.checkpoint}/profile")
            .trigger(availableNow=True).start())


def listing_stream_neighbourhood_profile(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                                         source: str | None = None) -> DataFrame:
    """Neighbourhood profile kept current while listing rows stream in."""
    paths = paths or StreamPaths.fresh(spark, "listing_stream_neighbourhood_profile")
    _run(neighbourhood_profile_stream(spark, source or tables.table_path(base, "listings"),
                                      tables.addresses(spark, base), paths))
    return PublishedTable(spark, f"{paths.sink}/profile", PROFILE_SCHEMA).read()


# ---------------------------------------------------------------- geocoder responses

ADDRESS_STATE = T.StructType([
    T.StructField("point_id", T.LongType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("endereco", T.StringType()),
    T.StructField("bairro", T.StringType()), T.StructField("point_lat", T.DoubleType()),
    T.StructField("point_lng", T.DoubleType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
])
ADDRESS_COLUMNS = [f.name for f in ADDRESS_STATE.fields][:7]


def current_addresses(spark: SparkSession, paths: StreamPaths) -> CurrentTable:
    return CurrentTable(spark, f"{paths.sink}/addresses", ADDRESS_STATE, ["point_id"],
                        ["requested_at", "response_id"])


def geocode_ingest_stream(spark: SparkSession, source: str, points: DataFrame,
                          paths: StreamPaths, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Non-OK responses to a side table; the newest OK response per point upserted."""
    current = current_addresses(spark, paths)
    rejected = f"{paths.sink}/rejected"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("status") != "OK").write.mode("overwrite").parquet(f"{rejected}/batch_id={batch_id}")
        ok = batch.where(F.col("status") == "OK")
        newest = latest_per_key(ok, ["point_id"], ["requested_at", "response_id"])
        rows = address_rows(points, newest).join(newest.select("point_id", "requested_at", "response_id"),
                                                 "point_id", "inner")
        current.append(rows, batch_id)
        if batch_id % compact_every == compact_every - 1:
            current.compact(batch_id)
        batch.unpersist()

    stream = file_stream(spark, source, tables.GEOCODES)
    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{paths.checkpoint}/geocodes")
            .trigger(availableNow=True).start())


def geocode_stream_ingest(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                          source: str | None = None) -> DataFrame:
    """Address table kept current from streamed geocoder responses."""
    paths = paths or StreamPaths.fresh(spark, "geocode_stream_ingest")
    _run(geocode_ingest_stream(spark, source or tables.table_path(base, "geocodes"),
                               tables.gps_points(spark, base), paths))
    return current_addresses(spark, paths).read().select(*ADDRESS_COLUMNS)


# ---------------------------------------------------------------- valuations

def valuation_dedup_stream(spark: SparkSession, source: str, paths: StreamPaths) -> StreamingQuery:
    """Drop re-exported valuations (state keyed by valuation_id) and append the
    rest to a Parquet table; the file sink commits each batch exactly once."""
    stream = file_stream(spark, source, tables.VALUATIONS).dropDuplicates(["valuation_id"])
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("path", f"{paths.sink}/valuations")
            .option("checkpointLocation", f"{paths.checkpoint}/valuations")
            .trigger(availableNow=True).start())


def valuation_stream_dedup(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                           source: str | None = None) -> DataFrame:
    """Clean valuation table loaded from a stream of exports."""
    paths = paths or StreamPaths.fresh(spark, "valuation_stream_dedup")
    _run(valuation_dedup_stream(spark, source or tables.table_path(base, "valuations"), paths))
    return spark.read.schema(tables.VALUATIONS).parquet(f"{paths.sink}/valuations")


# ---------------------------------------------------------------- candidates

SCORED_COLUMNS = ["candidate_id", "seen", "bairro_categ", *SCORE_OUTPUT]
SCORED = ("candidate_id long, seen boolean, bairro_categ string, price_prediction double, market_prediction double, "
          "value double, lucro double, lucro_por_dia double, batch_id long")


def candidate_scoring_stream(spark: SparkSession, source: str, addresses: DataFrame, models_path: str,
                             paths: StreamPaths) -> StreamingQuery:
    """Score arriving candidates with stored models and append them to ``scored``.

    Batch N is the folder ``batch_id=N``, overwritten if the batch is replayed, so
    a stop at any point neither loses nor repeats a candidate.
    """
    models = load_models(spark, models_path)

    def score(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_candidates(tables.with_nan_as_null(batch), addresses)
        scored = score_rows(price_rows(enriched, models, unseen=True), models)
        scored.select(*SCORED_COLUMNS).write.mode("overwrite").parquet(f"{paths.sink}/scored/batch_id={batch_id}")

    return (file_stream(spark, source, tables.CANDIDATES).writeStream.foreachBatch(score)
            .option("checkpointLocation", f"{paths.checkpoint}/scoring")
            .trigger(availableNow=True).start())


def candidate_stream_scoring(spark: SparkSession, base: str, paths: StreamPaths | None = None,
                             source: str | None = None, models_path: str | None = None) -> DataFrame:
    """Scored candidates, also from neighbourhoods without listings, as they arrive.

    The models are fitted and stored first unless ``models_path`` holds some already.
    """
    paths = paths or StreamPaths.fresh(spark, "candidate_stream_scoring")
    models_path = models_path or save_models(spark, fit_models(spark, base), output_dir(spark, "scoring_models"))
    _run(candidate_scoring_stream(spark, source or tables.table_path(base, "candidates"), tables.addresses(spark, base), models_path, paths))
    return spark.read.schema(SCORED).parquet(f"{paths.sink}/scored").select(*SCORED_COLUMNS)
