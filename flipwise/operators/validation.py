"""Fold assignment and error metrics for model validation.

* hash folds: the first 8 hex digits of ``md5('<seed>:<id>')`` modulo k, so
  every copy of a listing lands in the same fold and the split is reproducible
  in any engine;
* contiguous folds over a global order (positions computed without a
  single-task window, see :mod:`ordering`);
* absolute percentage error and the one-sided error for censored durations;
* censored residuals of a days-to-sell prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPSILON = 2.220446049250313e-16  # machine epsilon of a double, the floor of |y| in MAPE


def md5_fold(key: Column, k: int, seed: int = 0) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(k)).cast("int")


def contiguous_fold(position: Column, n: int, k: int) -> Column:
    """Fold of a 1-based position when n rows are cut into k contiguous folds,
    the first ``n mod k`` folds holding one row more."""
    q, r = divmod(n, k)
    pos = position - F.lit(1)
    big = F.lit(r * (q + 1))
    head = (pos / F.lit(q + 1)).cast("long")
    tail = F.lit(r) + ((pos - big) / F.lit(max(q, 1))).cast("long")
    return F.when(pos < big, head).otherwise(tail).cast("int")


def relative_error(y: Column, pred: Column) -> Column:
    """(y - pred) / |y|; NULL when y is 0 or either side is NULL."""
    return F.try_divide(y - pred, F.abs(y))


def absolute_percentage_error(y: Column, pred: Column) -> Column:
    return F.abs(relative_error(y, pred))


def one_sided_error(y: Column, pred: Column, sold: Column) -> Column:
    """Sold rows count only over-prediction, unsold rows only under-prediction."""
    e = relative_error(y, pred)
    return (F.when(e.isNull(), F.lit(None).cast("double"))
            .when(sold == 1, F.greatest(-e, F.lit(0.0)))
            .when(sold == 0, F.greatest(e, F.lit(0.0)))
            .otherwise(e))


def censored_residuals(df: DataFrame, target: str, prediction: str) -> DataFrame:
    """Residuals that respect censoring: a listing still unsold has a lower
    bound as target, so only under-predictions count there."""
    y, p = F.col(target), F.col(prediction)
    under = F.coalesce(y > p, F.lit(False))
    sold = F.col("sold") == 1
    error = F.when(sold, y - p).when(under, y - p).otherwise(F.lit(0.0))
    rate = F.when(sold, F.try_divide(y - p, y)).when(under, F.try_divide(y - p, y)).otherwise(F.lit(0.0))
    return df.where(F.col("sold").isin(0, 1)).withColumns({"error": error, "time_rate_error": rate})


def score_summary(df: DataFrame, fold: str, y: Column, pred: Column) -> DataFrame:
    """Per fold: rows, and negated mean absolute, squared and percentage errors."""
    err = y - pred
    return df.groupBy(F.col(fold).alias("fold")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (-F.avg(F.abs(err))).alias("neg_mae"),
        (-F.avg(err * err)).alias("neg_mse"),
        (-F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(EPSILON)))).alias("neg_mape"),
    )
