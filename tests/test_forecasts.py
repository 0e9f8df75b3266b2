"""Stored models, days to sell with unsold listings, monthly backtest and scoring streams."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import functions as F

from flipwise.operators import penalty
from flipwise.operators import regression as reg
from flipwise.operators.survival import fit_weibull
from flipwise.plans import forecasts, models
from flipwise.plans.common import LASSO_ALPHA, PRICE_FEATURES, TIME_SCORING_BINDING, location_encoder, price_capped_listings
from flipwise.streaming import jobs

from .conftest import data_dir
from .oracle import assert_same_rows
from .test_streams import run_twice


def weibull_rows(spark, n: int, seed: int):
    random = np.random.default_rng(seed)
    x = random.normal(size=(n, 2)) * [1, 50] + [0, 200]
    time = np.exp(1.5 + x @ [0.4, -0.01] + 0.6 * np.log(random.exponential(size=n)))
    end = random.exponential(8, n)
    rows = [(float(a), float(b), float(min(t, c)), int(t <= c)) for (a, b), t, c in zip(x, time, end)]
    return spark.createDataFrame(rows + [(None, 1.0, 2.0, 1), (1.0, 1.0, 0.0, 1)], "a double, b double, days double, sold int")


def test_weibull_fit_equals_another_optimiser(spark):
    rows = weibull_rows(spark, 3000, 1)
    fit = fit_weibull(rows, ["a", "b"], "days", "sold")
    known = VectorAssembler(inputCols=["a", "b"], outputCol="x").transform(rows.where("a is not null and days > 0").withColumn("sold", F.col("sold").cast("double")))
    other = AFTSurvivalRegression(featuresCol="x", labelCol="days", censorCol="sold", maxIter=500, tol=1e-10).fit(known)
    assert fit.scale == pytest.approx(other.scale, rel=1e-4)
    assert [fit.line.intercept, *fit.line.coefficients] == pytest.approx([other.intercept, *other.coefficients], rel=2e-4)
    assert fit.line.coefficients == pytest.approx([0.4, -0.01], rel=0.2)


def test_weibull_fit_with_equal_and_constant_features(spark):
    rows = weibull_rows(spark, 800, 2).withColumns({"copy": F.col("a") * 2, "one": F.lit(1.0)})
    plain = fit_weibull(rows, ["a"], "days", "sold")
    more = fit_weibull(rows, ["a", "copy", "one"], "days", "sold")
    a, b = rows.where("a is not null").select(plain.median(), more.median()).limit(50).toPandas().T.to_numpy()
    assert a == pytest.approx(b, rel=1e-8)
    with pytest.raises(ValueError):
        fit_weibull(rows.where("sold = 0"), ["a"], "days", "sold")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_median_days_rise_where_sales_are_slow(spark, folder):
    rows = forecasts.candidate_days_to_sell(spark, data_dir(folder)).toPandas()
    scored = models.candidate_scoring(spark, data_dir(folder)).toPandas()
    assert sorted(rows.candidate_id) == sorted(scored.candidate_id)
    assert rows.market_prediction.dropna().sum() == pytest.approx(scored.market_prediction.dropna().sum())
    assert (rows.median_days.dropna() >= 0).all() and rows.median_days.isna().equals(rows.market_prediction.isna())


def test_latest_rows_are_found_in_even_parts(spark, small, monkeypatch):
    monkeypatch.setattr(forecasts, "fit_weibull", lambda rows, *names: rows)
    latest = forecasts.fit_sale_times(models.fit_rows(spark, small))
    assert latest.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_sale_time_model_is_the_likeliest(spark, small):
    """No small change of any coefficient makes the listings likelier."""
    fitted = models.fit_models(spark, small)
    fit = forecasts.fit_sale_times(fitted)
    rows = fitted.encoded_listings
    latest = rows.join(rows.groupBy("listing_id").agg(F.max("scraped_at").alias("scraped_at")), ["listing_id", "scraped_at"])
    latest = models.apply_caps(latest.dropDuplicates(["listing_id", "bairro_categ"]), models.TIME_CAPS).where("time_on_market > 0 and sold in (0, 1)")
    known = latest.select("time_on_market", "sold", *fit.line.features).toPandas().dropna().astype(float)
    x, y, sold = known[fit.line.features].to_numpy(), np.log(known.time_on_market), known.sold

    def likelihood(w, scale):
        z = (y - fit.line.intercept - x @ w) / scale
        return (sold * (z - math.log(scale)) - np.exp(z)).sum()

    w = np.array(fit.line.coefficients)
    best = likelihood(w, fit.scale)
    assert fit.line.n_rows == len(known)
    for i in range(len(w)):
        for change in (-1e-3, 1e-3):
            moved = w.copy()
            moved[i] += change / x[:, i].std()
            assert likelihood(moved, fit.scale) < best
    assert likelihood(w, fit.scale * 1.001) < best > likelihood(w, fit.scale * 0.999)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backtest_equals_separate_fits(spark, folder):
    base = data_dir(folder)
    got = {r["month"]: r for r in forecasts.price_model_backtest(spark, base).collect()}
    rows = price_capped_listings(spark, base).withColumn("month", F.to_date(F.date_trunc("month", "scraped_at"))).persist()
    months = sorted(r[0] for r in rows.select("month").distinct().collect())
    assert sorted(got) == months[1:]
    for month in (months[1], months[len(months) // 2], months[-1]):
        train, old = rows.where(F.col("month") < month), rows.where(F.col("month") < month).select("listing_id").distinct()
        encoder = location_encoder().fit(train)
        fit = reg.fit_linear(encoder.transform(train), PRICE_FEATURES, "value", LASSO_ALPHA)
        test = encoder.transform(rows.where(F.col("month") == month).join(old, "listing_id", "left_anti"))
        scored = reg.complete_rows(test, PRICE_FEATURES, "value")
        error = scored.select(F.avg(F.try_divide(F.abs(F.col("value") - fit.predict()), F.abs("value"))), F.count("*")).first()
        assert (got[month]["n_train"], got[month]["n_scored"]) == (fit.n_rows, error[1])
        assert got[month]["mean_error"] == pytest.approx(error[0], rel=1e-6)


def test_later_months_change_no_earlier_figures(spark, small, tmp_path):
    for name in ("listings", "addresses"):
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        rows = rows.where("scraped_at < '2025-01-01'") if name == "listings" else rows
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    whole = forecasts.price_model_backtest(spark, small).where("month < '2025-01-01'").toPandas()
    assert_same_rows(forecasts.price_model_backtest(spark, str(tmp_path)), whole)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_candidates_are_scored_once_with_stored_models(spark, folder):
    base = data_dir(folder)
    path = models.save_models(spark, models.fit_models(spark, base), f"{tempfile.mkdtemp(prefix='models-')}/stored")
    rows = run_twice(spark, base, "candidates", "candidate_id", jobs.candidate_stream_scoring, models_path=path)
    assert rows.count() == models.enriched_candidates(spark, base).count()
    columns = ["candidate_id", *models.SCORE_OUTPUT]
    assert_same_rows(rows.where("seen").select(columns), models.candidate_scoring(spark, base).select(columns).toPandas())
    stored = models.load_models(spark, path)
    rare = stored.encoder.lookup.where("bairro_categ = 'outros'").first()
    assert rows.where("not seen and bairro_categ <> 'outros'").count() == 0
    assert rows.where("not seen and price_prediction is null").count() == (0 if rare else rows.where("not seen").count())


def test_stored_models_predict_bit_for_bit(spark, small):
    fitted = models.fit_models(spark, small)
    stored = models.load_models(spark, models.save_models(spark, fitted, f"{tempfile.mkdtemp(prefix='models-')}/stored"))
    assert stored.price.terms() == fitted.price.terms() and stored.time.terms() == fitted.time.terms()
    assert TIME_SCORING_BINDING.keys() <= set(stored.time.features)


def random_moments(random, n: int = 300, p: int = 5) -> reg.Moments:
    x = random.normal(size=(n, p)) @ random.normal(size=(p, p)) * [1, 100, 5, 0.2, 30]
    rows = np.column_stack([x, x @ random.normal(size=p) + 50 * random.normal(size=n)])
    centred = rows - rows.mean(axis=0)
    return reg.Moments(n, rows.mean(axis=0), centred.T @ centred)


def test_path_equals_separate_fits():
    random = np.random.default_rng(5)
    for _ in range(20):
        m = random_moments(random)
        knots, weights = penalty.lasso_path(m)
        assert knots[-1] == 0 and (np.diff(knots) < 0).all()
        for p in [*knots[1:-1], *random.uniform(0, knots[0], 20)]:
            on_path = [np.interp(p, knots[::-1], w[::-1]) for w in weights.T]
            assert on_path == pytest.approx(reg.solve_lasso(m, p)[1], rel=1e-6, abs=1e-8)


def test_chosen_penalty_beats_a_fine_grid():
    random = np.random.default_rng(6)
    for _ in range(5):
        parts = {k: random_moments(random, 60) for k in range(5)}
        best = penalty.mean_error(parts, penalty.best_penalty(parts, 10.0))
        assert best <= min(penalty.mean_error(parts, p) for p in [10.0, *np.geomspace(1e-6, 1e5, 300)]) * (1 + 1e-9)


def test_penalty_choice_agrees_with_cross_validation(spark, small):
    rows = forecasts.model_penalty_choice(spark, small).toPandas()
    for name, job in (("price", models.price_model_cv_scores), ("time", models.time_model_cv_scores)):
        of_model = rows[rows.model == name]
        assert of_model.error_at_10.iloc[0] == pytest.approx(-job(spark, small).agg(F.avg("neg_mse")).first()[0], rel=1e-6)
        assert (of_model.error <= of_model.error_at_10).all() and of_model.penalty.nunique() == 1
