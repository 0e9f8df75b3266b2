"""Linear models fitted from distributed sufficient statistics.

A linear model with p features needs only the count, the feature and label
means and the (p+1) x (p+1) matrix of centred cross products.  Those are sums,
so Spark computes them in one aggregation with map-side partial aggregation,
however many rows there are and however skewed any key is; only a few numbers
per group reach the driver.  The driver then solves the small problem exactly:

* least squares (minimum-norm when features are collinear, or a failure when
  the caller asks for a unique minimiser);
* L1-penalised least squares minimising ``(1/2n) SSE + alpha * |w|_1`` on
  unscaled features with an unpenalised intercept, by coordinate descent on
  the standardised Gram matrix followed by an exact active-set solve that is
  checked against the optimality conditions.

Fold-wise fits (cross validation) aggregate once grouped by fold and derive
each training set by subtraction, so k folds cost one scan instead of k.
Predictions are plain Column expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class CollinearFeaturesError(ValueError):
    """The least-squares minimiser is not unique."""


@dataclass
class Moments:
    """Sufficient statistics of (features..., label) for one group of rows."""

    n: float
    mean: np.ndarray          # length p + 1, label last
    cross: np.ndarray         # (p + 1) x (p + 1) centred cross products (sums, not means)

    def __sub__(self, other: "Moments") -> "Moments":
        # Combine shifted sums: convert both to raw-around-a-common-shift form.
        n = self.n - other.n
        if n <= 0:
            return Moments(0.0, np.zeros_like(self.mean), np.zeros_like(self.cross))
        s_tot = self.n * self.mean
        s_oth = other.n * other.mean
        mean = (s_tot - s_oth) / n
        # sum over the remaining rows of (z - mean)(z - mean)^T, using
        # sum zz^T = cross + n mean mean^T for each part (around each part's mean)
        d_tot = self.mean - mean
        d_oth = other.mean - mean
        cross = (self.cross + self.n * np.outer(d_tot, d_tot)) - (other.cross + other.n * np.outer(d_oth, d_oth))
        return Moments(n, mean, cross)


@dataclass
class LinearFit:
    """A fitted linear model: ``intercept + sum(coefficients[f] * f)``."""

    features: list[str]
    intercept: float
    coefficients: list[float]
    n_rows: int = 0
    info: dict = field(default_factory=dict)

    def predict(self, mapping: Mapping[str, str] | None = None) -> Column:
        """Prediction as a Column; ``mapping`` binds a feature to another column.

        A NULL feature gives a NULL prediction.
        """
        mapping = mapping or {}
        expr = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(w)) * F.col(mapping.get(name, name)).cast("double")
        return expr

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + \
            [(f, float(w)) for f, w in zip(self.features, self.coefficients)]

    def terms_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.terms(), "term string, coefficient double")


def complete_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rows where every feature and the label are not NULL."""
    cond = F.lit(True)
    for c in [*features, label]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _pilot(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Values of one complete row, used as the shift of the sums.

    Any value inside the data's range keeps the centred sums accurate (the
    shifted-data method), and fetching one row stops at the first partition
    that has one instead of scanning everything.
    """
    row = df.select(*[F.col(c).cast("double") for c in cols]).limit(1).collect()
    if not row:
        return np.zeros(len(cols))
    return np.array([float(v) for v in row[0]])


def moments(df: DataFrame, features: Sequence[str], label: str, by: str | None = None,
            shift: np.ndarray | None = None) -> dict:
    """Sufficient statistics of complete rows, per value of ``by`` (or one group).

    Sums are taken around ``shift`` (by default the values of one row of the
    data) so that centring does not lose precision on large-valued columns
    such as prices; the exact centring is then done on the driver.
    """
    cols = [*features, label]
    rows = complete_rows(df, features, label)
    if shift is None:
        shift = _pilot(rows, cols)
    z = [F.col(c).cast("double") - F.lit(float(shift[i])) for i, c in enumerate(cols)]
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(z[i]).alias(f"s{i}") for i in range(k)]
    aggs += [F.sum(z[i] * z[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    grouped = rows.groupBy(by).agg(*aggs) if by else rows.agg(*aggs)
    out = {}
    for r in grouped.collect():
        n = float(r["n"])
        if n == 0:
            continue
        s = np.array([float(r[f"s{i}"]) for i in range(k)])
        p = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                p[i, j] = p[j, i] = float(r[f"p{i}_{j}"])
        mean_shifted = s / n
        cross = p - n * np.outer(mean_shifted, mean_shifted)
        out[r[by] if by else None] = Moments(n, shift + mean_shifted, cross)
    return out


def total_moments(parts: Mapping) -> Moments:
    """Combine per-group moments into moments of all their rows."""
    items = [m for m in parts.values() if m.n > 0]
    n = sum(m.n for m in items)
    mean = sum(m.n * m.mean for m in items) / n
    cross = sum(m.cross + m.n * np.outer(m.mean - mean, m.mean - mean) for m in items)
    return Moments(n, mean, cross)


def _soft(x: float, t: float) -> float:
    if x > t:
        return x - t
    if x < -t:
        return x + t
    return 0.0


def _lasso_standardised(r_mat: np.ndarray, r_vec: np.ndarray, pen: np.ndarray,
                        max_sweeps: int = 200_000, tol: float = 1e-15) -> np.ndarray:
    p = len(r_vec)
    u = np.zeros(p)
    # warm start at the least-squares solution: the penalty is usually small
    try:
        u = np.linalg.solve(r_mat, r_vec)
    except np.linalg.LinAlgError:
        u = np.zeros(p)
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(p):
            rho = r_vec[j] - r_mat[j] @ u + r_mat[j, j] * u[j]
            new = _soft(rho, pen[j]) / r_mat[j, j]
            delta = max(delta, abs(new - u[j]))
            u[j] = new
        if delta <= tol * (1.0 + np.max(np.abs(u))):
            break
    return u


def _kkt_ok(r_mat, r_vec, pen, u, rel=1e-9) -> bool:
    grad = r_vec - r_mat @ u
    for j in range(len(u)):
        if u[j] != 0.0:
            if abs(grad[j] - pen[j] * np.sign(u[j])) > rel * (abs(pen[j]) + abs(r_vec[j]) + 1e-300) + 1e-12:
                return False
        elif abs(grad[j]) > pen[j] * (1 + rel) + 1e-12:
            return False
    return True


def _polish(r_mat, r_vec, pen, u):
    active = np.flatnonzero(u != 0.0)
    if active.size == 0:
        return u
    s = np.sign(u[active])
    try:
        ua = np.linalg.solve(r_mat[np.ix_(active, active)], r_vec[active] - pen[active] * s)
    except np.linalg.LinAlgError:
        return u
    if np.any(np.sign(ua) != s):
        return u
    out = np.zeros_like(u)
    out[active] = ua
    return out if _kkt_ok(r_mat, r_vec, pen, out) else u


def _scaled(m: Moments):
    p = len(m.mean) - 1
    cov = m.cross / m.n
    sxx = cov[:p, :p]
    sxy = cov[:p, p]
    d = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    live = d > 0
    return sxx, sxy, d, live


def solve_lasso(m: Moments, alpha: float) -> tuple[float, np.ndarray, dict]:
    """Exact minimiser of (1/2n)||y - b - Xw||^2 + alpha ||w||_1 from moments."""
    p = len(m.mean) - 1
    sxx, sxy, d, live = _scaled(m)
    w = np.zeros(p)
    info = {"converged": True}
    idx = np.flatnonzero(live)
    if idx.size:
        dd = d[idx]
        r_mat = sxx[np.ix_(idx, idx)] / np.outer(dd, dd)
        r_vec = sxy[idx] / dd
        pen = alpha / dd
        u = _lasso_standardised(r_mat, r_vec, pen)
        u = _polish(r_mat, r_vec, pen, u)
        info["converged"] = _kkt_ok(r_mat, r_vec, pen, u, rel=1e-6)
        w[idx] = u / dd
    b = m.mean[p] - m.mean[:p] @ w
    return float(b), w, info


def solve_ols(m: Moments, require_unique: bool = False) -> tuple[float, np.ndarray, dict]:
    """Least squares with intercept; minimum-norm solution when collinear."""
    p = len(m.mean) - 1
    sxx, sxy, d, live = _scaled(m)
    w = np.zeros(p)
    idx = np.flatnonzero(live)
    if require_unique and idx.size < p:
        raise CollinearFeaturesError("a feature is constant over the fit rows")
    if idx.size:
        dd = d[idx]
        r_mat = sxx[np.ix_(idx, idx)] / np.outer(dd, dd)
        if require_unique and np.linalg.cond(r_mat) > 1e12:
            raise CollinearFeaturesError("features are collinear; the minimiser is not unique")
        # solve in standardised units (well conditioned), then scale back
        sol, *_ = np.linalg.lstsq(r_mat, sxy[idx] / dd, rcond=1e-13)
        w[idx] = sol / dd
    b = m.mean[p] - m.mean[:p] @ w
    return float(b), w, {}


def _fit(m: Moments, features, alpha, require_unique=False) -> LinearFit:
    if alpha and alpha > 0:
        b, w, info = solve_lasso(m, alpha)
    else:
        b, w, info = solve_ols(m, require_unique)
    info = dict(info, feature_means=[float(x) for x in m.mean[:-1]])
    return LinearFit(list(features), b, [float(x) for x in w], int(m.n), info)


def fit_linear(df: DataFrame, features: Sequence[str], label: str, alpha: float = 0.0,
               require_unique: bool = False) -> LinearFit:
    """Fit on the complete rows of ``df``; ``alpha > 0`` adds the L1 penalty."""
    parts = moments(df, features, label)
    if not parts:
        raise ValueError("no complete rows to fit")
    return _fit(parts[None], features, alpha, require_unique)


def fit_per_group(df: DataFrame, features: Sequence[str], label: str, by: str,
                  alpha: float = 0.0) -> dict:
    """One model per value of ``by``, each fitted on that group's rows only."""
    return {g: _fit(m, features, alpha) for g, m in moments(df, features, label, by).items()}


def fit_leave_one_out(df: DataFrame, features: Sequence[str], label: str, fold_col: str,
                      alpha: float = 0.0) -> dict:
    """Per fold ``k``: the model fitted on every row not in fold ``k`` (one scan)."""
    parts = moments(df, features, label, fold_col)
    total = total_moments(parts)
    return {k: _fit(total - m, features, alpha) for k, m in parts.items()}


def predict_by_group(models: Mapping, group_col: str, mapping: Mapping[str, str] | None = None) -> Column:
    """Prediction from the model of each row's group (NULL for other groups)."""
    expr = None
    for g, model in sorted(models.items()):
        cond = F.col(group_col) == F.lit(g)
        expr = F.when(cond, model.predict(mapping)) if expr is None else expr.when(cond, model.predict(mapping))
    return expr if expr is not None else F.lit(None).cast("double")
