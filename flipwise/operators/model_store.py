"""Fitted linear models kept as tables, so that scoring loads them instead of fitting again.

A stored table has one row per model and term; coefficients come back bit for bit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .regression import LinearFit

SCHEMA = "model string, place int, term string, coefficient double, n_rows long"


def save_fits(spark: SparkSession, fits: Mapping[str, LinearFit], path: str) -> None:
    """Write named models to ``path``, which must not exist yet."""
    rows = [(name, place, term, w, fit.n_rows) for name, fit in fits.items() for place, (term, w) in enumerate(fit.terms())]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)


def load_fits(spark: SparkSession, path: str) -> dict[str, LinearFit]:
    """The models stored at ``path`` by name."""
    stored: dict[str, list] = {}
    for row in stored_terms(spark, path).orderBy("model", "place").collect():
        stored.setdefault(row["model"], []).append(row)
    return {name: LinearFit([r["term"] for r in rows[1:]], rows[0]["coefficient"], [r["coefficient"] for r in rows[1:]], rows[0]["n_rows"])
            for name, rows in stored.items()}


def stored_terms(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)
