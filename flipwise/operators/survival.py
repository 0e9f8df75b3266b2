"""Time to an event where some rows only say that it took longer (Weibull times).

Model: ``ln(time) = b + w.x + s * e`` with ``exp(e)`` exponential of mean 1.  In terms of
``a = 1 / s`` and ``c = (b, w) / s`` the log-likelihood is concave, so Newton steps reach
its only maximum.  Each step needs one aggregation: the sums that make up gradient and
curvature are added up by Spark, and the driver solves a system of a dozen unknowns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .regression import LinearFit, complete_rows, moments

MAX_STEPS = 100


@dataclass
class WeibullFit:
    """``line`` predicts the logarithm of the time that ``exp(-1)`` of all rows exceed; ``scale`` is its spread."""

    line: LinearFit
    scale: float

    def median(self, mapping: Mapping[str, str] | None = None) -> Column:
        """The time that half of all rows exceed; NULL if a feature is NULL."""
        return F.exp(self.line.predict(mapping)) * F.lit(math.log(2) ** self.scale)


def fit_weibull(rows: DataFrame, features: Sequence[str], time: str, happened: str) -> WeibullFit:
    """Maximum likelihood over complete rows with a positive ``time``.

    ``happened`` is 1 where the event came at ``time`` and 0 where it had not come by then.
    Collinear features share their effect; without any event there is no maximum.
    """
    known = complete_rows(rows, features, time).where(F.col(happened).isin(0, 1) & (F.col(time) > 0))
    known = cut_lineage(known.select(*[F.col(f).cast("double") for f in features], F.ln(time).alias("_y"), F.col(happened).cast("double").alias("_d")))
    stats = moments(known, features, "_y").get(None)
    if stats is None or not known.where("_d = 1").head(1):
        raise ValueError("no event to fit")
    spread = np.sqrt(np.maximum(np.diag(stats.cross) / stats.n, 0.0))
    live = [i for i in range(len(features)) if spread[i] > 1e-12 * max(1.0, abs(stats.mean[i]))]
    unit = spread[-1] or 1.0
    terms = [(F.col("_y") - float(stats.mean[-1])) / float(unit), F.lit(-1.0)]
    terms += [(float(stats.mean[i]) - F.col(features[i])) / float(spread[i]) for i in live]
    known = known.select("_d", *[t.alias(f"_u{i}") for i, t in enumerate(terms)])
    k = len(terms)
    u = [F.col(f"_u{i}") for i in range(k)]

    def sums(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, gradient and curvature at ``at``; its first entry is ``a``, the others ``c``."""
        z = sum((u[i] * float(at[i]) for i in range(1, k)), u[0] * float(at[0]))
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        found = known.withColumns({"_z": z, "_e": F.exp(z)}).agg(
            F.sum(F.col("_d") * F.col("_z") - F.col("_e")), F.sum("_d"), *[F.sum((F.col("_d") - F.col("_e")) * x) for x in u],
            *[F.sum(F.col("_e") * u[i] * u[j]) for i, j in pairs]).first()
        events, curve = found[1], np.zeros((k, k))
        for (i, j), value in zip(pairs, found[2 + k:]):
            curve[i, j] = curve[j, i] = value
        slope = np.array(found[2:2 + k])
        slope[0] += events / at[0]
        curve[0, 0] += events / at[0] ** 2
        return found[0] + events * math.log(at[0]), slope, curve

    at = np.zeros(k)
    at[0] = 1.0
    value, slope, curve = sums(at)
    for _ in range(MAX_STEPS):
        step = np.linalg.lstsq(curve, slope, rcond=1e-12)[0]
        gain = float(slope @ step)
        if gain <= 1e-18 * stats.n:
            break
        size = 1.0 if at[0] + step[0] > 0 else 0.9 * at[0] / -step[0]
        while size > 1e-10:
            after = sums(at + size * step)
            if math.isfinite(after[0]) and after[0] >= value - 1e-12 * abs(value):
                break
            size /= 2
        else:
            break
        at = at + size * step
        value, slope, curve = after
        if gain <= 1e-13 * stats.n:  # steps shrink quadratically here: this was the last that matters
            break
    scale = unit / at[0]
    weights = np.zeros(len(features))
    weights[live] = at[2:] * scale / spread[live]
    intercept = stats.mean[-1] + at[1] * scale - weights @ stats.mean[:-1]
    return WeibullFit(LinearFit(list(features), float(intercept), [float(w) for w in weights], int(stats.n)), float(scale))
