"""Explicit schemas and readers for the six property-market tables.

All reads use an explicit schema (no inference).  Parquet is the storage
format; the readers also accept CSV folders written by :mod:`csv_io`.  Double
columns may hold NaN in the raw files; most jobs treat NaN as missing, so the
readers turn NaN into NULL unless asked to keep values as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType(), False),
    T.StructField("scraped_at", T.TimestampType(), False),
    T.StructField("source", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("garages", T.IntegerType()),
    T.StructField("useful_area", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("interior_quality", T.IntegerType()),
    T.StructField("time_on_market", T.DoubleType()),
    T.StructField("sold", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

CANDIDATES = T.StructType([
    T.StructField("candidate_id", T.LongType(), False),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("garages", T.IntegerType()),
    T.StructField("useful_area", T.DoubleType()),
    T.StructField("interior_quality", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

ADDRESSES = T.StructType([
    T.StructField("row_index", T.LongType(), False),
    T.StructField("endereco", T.StringType(), False),
    T.StructField("new_bairro", T.StringType()),
    T.StructField("point_location", T.StringType()),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
])

GPS_POINTS = T.StructType([
    T.StructField("point_id", T.LongType(), False),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
])

ADDRESS_COMPONENT = T.StructType([
    T.StructField("long_name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("types", T.ArrayType(T.StringType())),
])

GEOCODES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("point_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("formatted_address", T.StringType()),
    T.StructField("address_components", T.ArrayType(ADDRESS_COMPONENT)),
    T.StructField("location", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ])),
])

VALUATIONS = T.StructType([
    T.StructField("valuation_id", T.LongType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("candidate_id", T.LongType(), False),
    T.StructField("valued_at", T.TimestampType(), False),
    T.StructField("value", T.DoubleType()),
    T.StructField("price_prediction", T.DoubleType()),
    T.StructField("market_prediction", T.DoubleType()),
    T.StructField("lucro", T.DoubleType()),
])

OFFERS = T.StructType([
    T.StructField("offer_id", T.LongType(), False),
    T.StructField("offered_at", T.TimestampType(), False),
    T.StructField("street", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("bairro", T.StringType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("garages", T.IntegerType()),
    T.StructField("useful_area", T.DoubleType()),
    T.StructField("interior_quality", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS = {
    "listings": LISTINGS,
    "candidates": CANDIDATES,
    "addresses": ADDRESSES,
    "gps_points": GPS_POINTS,
    "geocodes": GEOCODES,
    "valuations": VALUATIONS,
    "offers": OFFERS,
}


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.nanvl(col, F.lit(None).cast("double"))


# Coordinates stay as stored: every consumer filters them with ``located``,
# which tests NULL on the raw column so the scan can skip rows early.
COORDINATES = ("latitude", "longitude")


def located(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both coordinates present: not NULL and not NaN."""
    return (F.col(lat).isNotNull() & F.col(lon).isNotNull()
            & ~F.isnan(F.col(lat)) & ~F.isnan(F.col(lon)))


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every top-level double column but the coordinates."""
    doubles = [f.name for f in df.schema.fields
               if isinstance(f.dataType, T.DoubleType) and f.name not in COORDINATES]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in doubles})


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, *, keep_nan: bool = False) -> DataFrame:
    """Read one of the tables from ``base`` with its explicit schema.

    ``keep_nan=False`` (the default) turns NaN into NULL at load, which is what
    means, joins and models expect.  Jobs that must return rows as stored pass
    ``keep_nan=True``.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return df if keep_nan else with_nan_as_null(df)


def listings(spark: SparkSession, base: str, *, keep_nan: bool = False) -> DataFrame:
    return read_table(spark, base, "listings", keep_nan=keep_nan)


def candidates(spark: SparkSession, base: str, *, keep_nan: bool = False) -> DataFrame:
    return read_table(spark, base, "candidates", keep_nan=keep_nan)


def addresses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "addresses", keep_nan=True)


def gps_points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "gps_points", keep_nan=True)


def geocodes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "geocodes", keep_nan=True)


def valuations(spark: SparkSession, base: str, *, keep_nan: bool = True) -> DataFrame:
    return read_table(spark, base, "valuations", keep_nan=keep_nan)


def offers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "offers")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
