"""Numeric column helpers: caps, truncating bins and guarded ratios."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cap(col: Column, limit: float) -> Column:
    """Upper cap.  NULL and NaN become the cap; values at or below it stay.

    ``least`` skips NULL and orders NaN above every number, which gives
    exactly this rule without a Python UDF.
    """
    return F.least(col, F.lit(limit))


def apply_caps(df: DataFrame, caps: Mapping[str, float], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Cap each column in ``caps`` (a cap <= -1 leaves the column unchanged).

    The result keeps each column's type: integer columns capped by an integer
    stay integers.  ``rename`` writes the capped value to another column.
    """
    rename = rename or {}
    types = dict(df.dtypes)
    out = {}
    for name, limit in caps.items():
        if limit <= -1:
            continue
        c = F.col(name)
        capped = F.least(c, F.lit(limit))
        if types[name] in ("int", "bigint"):
            capped = F.least(c, F.lit(int(limit)).cast(types[name]))
        elif types[name] == "double":
            capped = F.least(c, F.lit(float(limit)))
        out[rename.get(name, name)] = capped
    return df.withColumns(out)


def trunc_bin(col: Column, width: float) -> Column:
    """``trunc(col / width) * width`` as a long, truncating toward zero.

    ``try_cast`` keeps ANSI mode from failing on values that cannot be cast;
    such values give NULL.
    """
    return (col / F.lit(float(width))).try_cast("long") * F.lit(int(width))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(num, den)
