"""Row-level domain checks with a reason for the first failing rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing(c: str) -> Column:
    """NULL or NaN."""
    return F.col(c).isNull() | F.isnan(F.col(c))


def negative_or_nan(c: str, is_double: bool) -> Column:
    cond = F.coalesce(F.col(c) < 0, F.lit(False))
    return cond | F.isnan(F.col(c)) if is_double else cond


def any_of(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else NULL."""
    expr = None
    for name, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def not_in_or_null(c: str, allowed: Sequence[int]) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*allowed)


def doubles(df: DataFrame) -> set[str]:
    return {n for n, t in df.dtypes if t == "double"}


def listing_rules(df: DataFrame) -> list[tuple[str, Column]]:
    d = doubles(df)
    numbers = ["rooms", "garages", "useful_area", "value", "time_on_market"]
    return [
        ("missing_coordinates", missing("latitude") | missing("longitude")),
        ("bad_sold", not_in_or_null("sold", [0, 1])),
        ("bad_quality", not_in_or_null("interior_quality", [1, 2, 3])),
        ("bad_number", any_of([negative_or_nan(c, c in d) for c in numbers])),
    ]


def candidate_rules(df: DataFrame) -> list[tuple[str, Column]]:
    d = doubles(df)
    return [
        ("missing_coordinates", missing("latitude") | missing("longitude")),
        ("missing_cost", missing("value") | F.coalesce(F.col("value") <= 0, F.lit(False))),
        ("bad_quality", not_in_or_null("interior_quality", [1, 2, 3])),
        ("bad_number", any_of([negative_or_nan(c, c in d) for c in ["rooms", "garages", "useful_area"]])),
    ]


def with_checks(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reason`` (first failing rule or NULL) and ``valid``."""
    return df.withColumn("reason", first_failure(rules)).withColumn("valid", F.col("reason").isNull())
