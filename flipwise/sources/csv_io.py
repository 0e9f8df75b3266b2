"""Loss-free CSV export and import.

Quoting every field keeps commas, quotes (doubled), tabs and line breaks
inside values; white space is never trimmed; NULL is written as a reserved
token of two Unicode noncharacters, so it stays distinct from the empty
string (the only text that cannot round-trip is that token itself).  Doubles are written
with their shortest round-trip decimal form, so they read back bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# NULL is written and read as two Unicode noncharacters, which interchange
# text does not contain, so no real value is mistaken for NULL.
NULL_TOKEN = "\ufdd0\ufdd1"
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": "",
                "nullValue": NULL_TOKEN}


def write_csv(df: DataFrame, path: str) -> None:
    options = {**CSV_OPTIONS, "nullValue": NULL_TOKEN}
    df.write.mode("overwrite").options(quoteAll="true", **options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


# How portals write files: a field without quotes and characters is missing, "" is an empty text.
RAW, EMPTY_TOKEN = "raw_record", "\ufdd0"
DELIVERED_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE", "nullValue": "", "emptyValue": EMPTY_TOKEN,
                     "columnNameOfCorruptRecord": RAW, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def import_csv(spark: SparkSession, source: str, schema: T.StructType, path: str) -> tuple[DataFrame, DataFrame]:
    """Load headed CSV files into a table at ``path`` (a new folder), and keep damaged records aside.

    A record with too few or too many fields, or with one that does not fit its
    type, is not loaded; ``raw_record`` of the second table returned has its
    text.  The files are parsed once, each by one task, because quoted texts may
    hold line breaks; NaN becomes NULL.
    """
    columns = schema.fieldNames()
    parsed = spark.read.schema(T.StructType([*schema.fields, T.StructField(RAW, T.StringType())])).options(**DELIVERED_OPTIONS).csv(source)
    texts = {f.name: F.when(F.col(f.name) == EMPTY_TOKEN, "").otherwise(F.col(f.name)) for f in schema if isinstance(f.dataType, T.StringType)}
    numbers = {f.name: F.nanvl(f.name, F.lit(None).cast("double")) for f in schema if isinstance(f.dataType, T.DoubleType)}
    parsed = parsed.withColumns({**texts, **numbers, "damaged": F.col(RAW).isNotNull()})
    parsed.write.partitionBy("damaged").parquet(path)
    stored = spark.read.schema(T.StructType([*parsed.schema.fields])).parquet(path)
    return stored.where("not damaged").select(columns), stored.where("damaged").select(RAW)
