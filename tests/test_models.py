"""Linear models against NumPy, error metrics and censored residuals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flipwise.operators import regression as reg
from flipwise.operators.validation import (absolute_percentage_error, censored_residuals,
                                           contiguous_fold, md5_fold, one_sided_error)
from flipwise.plans import models as M
from flipwise.plans.common import PRICE_FEATURES, TIME_FEATURES

from .conftest import data_dir


def synthetic(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.integers(0, 6, n).astype(float)
    x2 = rng.uniform(20, 400, n)
    x3 = rng.normal(1.5e6, 3e5, n)
    y = 5000 + 1.8e5 * x1 + 1.1e4 * x2 + 0.9 * x3 + rng.normal(0, 2e5, n)
    rows = [(float(a), float(b), float(c), float(d), int(i % 5)) for i, (a, b, c, d) in enumerate(zip(x1, x2, x3, y))]
    rows.append((None, 1.0, 1.0, 1.0, 0))  # an incomplete row is left out
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double, g int"), x1, x2, x3, y


def test_ols_matches_numpy(spark):
    df, x1, x2, x3, y = synthetic(spark)
    fit = reg.fit_linear(df, ["x1", "x2", "x3"], "y")
    a = np.column_stack([np.ones_like(y), x1, x2, x3])
    want = np.linalg.lstsq(a, y, rcond=None)[0]
    assert np.allclose(fit.coefficients, want[1:], rtol=1e-8)
    # the intercept is a difference of means of order 1e6: compare on that scale
    assert abs(fit.intercept - want[0]) <= 1e-9 * np.abs(y).mean()


def test_lasso_meets_optimality_conditions(spark):
    df, x1, x2, x3, y = synthetic(spark)
    alpha = 2e4
    fit = reg.fit_linear(df, ["x1", "x2", "x3"], "y", alpha)
    x = np.column_stack([x1, x2, x3])
    w = np.array(fit.coefficients)
    grad = x.T @ (y - fit.intercept - x @ w) / len(y)
    for j in range(3):
        if w[j] != 0:
            assert grad[j] == pytest.approx(alpha * np.sign(w[j]), rel=1e-6)
        else:
            assert abs(grad[j]) <= alpha * (1 + 1e-9)
    assert abs(np.mean(y - fit.intercept - x @ w)) < 1e-6


def test_leave_one_out_equals_separate_fits(spark):
    df, *_ = synthetic(spark)
    feats = ["x1", "x2", "x3"]
    loo = reg.fit_leave_one_out(df, feats, "y", "g", 10.0)
    for g in range(5):
        direct = reg.fit_linear(df.where(F.col("g") != g), feats, "y", 10.0)
        assert np.allclose([loo[g].intercept, *loo[g].coefficients],
                           [direct.intercept, *direct.coefficients], rtol=1e-7)


def test_collinear_features_are_reported(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, 3.0 * i + 1) for i in range(10)], "a double, b double, y double")
    with pytest.raises(reg.CollinearFeaturesError):
        reg.fit_linear(df, ["a", "b"], "y", require_unique=True)


def test_price_and_time_models_on_real_rows(spark):
    base = data_dir("sf0.01")
    m = M.fit_models(spark, base)
    for rows, feats, label, model in [(m.price_rows, PRICE_FEATURES, "value", m.price),
                                      (m.time_rows, TIME_FEATURES, "time_on_market", m.time)]:
        pdf = reg.complete_rows(rows, feats, label).select(*feats, label).toPandas().astype(float)
        x, y = pdf[feats].to_numpy(), pdf[label].to_numpy()
        w = np.array(model.coefficients)
        grad = x.T @ (y - model.intercept - x @ w) / len(y)
        scale = np.abs(x).mean(axis=0) * np.abs(y).mean()
        for j in range(len(feats)):
            if w[j] != 0:
                assert abs(grad[j] - 10 * np.sign(w[j])) <= 1e-9 * scale[j] + 1e-6
            else:
                assert abs(grad[j]) <= 10 + 1e-9 * scale[j]


def test_error_metrics(spark):
    df = spark.createDataFrame([(100.0, 80.0, 1), (100.0, 120.0, 1), (100.0, 80.0, 0), (100.0, 120.0, 0),
                                (0.0, 1.0, 1), (100.0, None, 2)], "y double, p double, sold int")
    got = df.select(absolute_percentage_error(F.col("y"), F.col("p")).alias("a"),
                    one_sided_error(F.col("y"), F.col("p"), F.col("sold")).alias("o")).collect()
    assert [r["a"] for r in got][:4] == pytest.approx([0.2, 0.2, 0.2, 0.2])
    assert got[4]["a"] is None and got[5]["a"] is None
    assert [r["o"] for r in got][:4] == pytest.approx([0.0, 0.2, 0.2, 0.0])
    assert got[4]["o"] is None


def test_censored_residuals(spark):
    df = spark.createDataFrame([(100.0, 80.0, 1), (100.0, 120.0, 1), (100.0, 80.0, 0), (100.0, 120.0, 0),
                                (100.0, None, 0), (5.0, 1.0, None)], "t double, p double, sold int")
    got = censored_residuals(df, "t", "p").collect()
    assert [r["error"] for r in got] == pytest.approx([20.0, -20.0, 20.0, 0.0, 0.0])
    assert [r["time_rate_error"] for r in got] == pytest.approx([0.2, -0.2, 0.2, 0.0, 0.0])


def test_folds(spark):
    df = spark.range(1, 12).withColumn("f", contiguous_fold(F.col("id"), 11, 5))
    assert [r["f"] for r in df.orderBy("id").collect()] == [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    import hashlib
    ids = [100000216047, 5, 0]
    got = spark.createDataFrame([(i,) for i in ids], "k long").select(md5_fold(F.col("k"), 4)).collect()
    want = [int(hashlib.md5(f"0:{i}".encode()).hexdigest()[:8], 16) % 4 for i in ids]
    assert [r[0] for r in got] == want
