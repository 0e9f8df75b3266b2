"""Jobs without reference SQL, checked by their purpose or a NumPy/pandas version."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flipwise.plans import addresses as A
from flipwise.plans import market as M
from flipwise.plans import models as MD
from flipwise.plans import portfolio as P
from flipwise.plans import quality as Q
from flipwise.plans.common import PRICE_FEATURES

from .conftest import data_dir
from .oracle import duck
from .test_selection import dp_optimum


def test_approx_distinct_counts(spark):
    base = data_dir("sf0.01")
    exact = {r["part"]: r["n_distinct"] for r in A.address_part_distinct_counts(spark, base).collect()}
    # a small sketch has to estimate the larger counts
    approx = {r["part"]: r["n_distinct_approx"]
              for r in A.address_part_distinct_approx(spark, base, log_entries=12).collect()}
    assert set(approx) == set(exact) == {"cep", "bairro", "rua"}
    for part, n in exact.items():
        assert abs(approx[part] - n) <= 0.05 * n
    small = {r["part"]: r["n_distinct_approx"] for r in A.address_part_distinct_approx(spark, base).collect()}
    for part, n in exact.items():
        if n <= 100:
            assert small[part] == n


def test_one_hot_indicators(spark):
    out = M.neighbourhood_one_hot(spark, data_dir("sf0.01")).toPandas()
    ind = [c for c in out.columns if c.startswith("bairro_merged_")]
    levels = {c[len("bairro_merged_"):] for c in ind}
    assert levels == set(out[out.table == "listing"].bairro_merged.dropna()) & \
        set(out[out.table == "candidate"].bairro_merged.dropna())
    total = out[ind].sum(axis=1)
    assert (total[out.bairro_merged.isin(levels)] == 1).all()
    assert (total[~out.bairro_merged.isin(levels)] == 0).all()


def test_price_band_encoder(spark):
    base = data_dir("sf0.01")
    out = M.price_band_encoder(spark, base).toPandas()
    bands = M.neighbourhood_price_bands(spark, base).toPandas().set_index("bairro")["band"]
    seen = out.bairro.isin(bands.index)
    assert (out[seen].bairro_faixa.to_numpy() == bands.loc[out[seen].bairro].to_numpy()).all()
    assert out[~seen].bairro_faixa.isna().all()
    filled = M.price_band_encoder(spark, base, unseen_band=5).toPandas()
    assert (filled[~filled.bairro.isin(bands.index)].bairro_faixa == 5).all()


def test_validation_outputs_are_complete(spark):
    base = data_dir("odd")
    import tempfile
    out = tempfile.mkdtemp(prefix="checked-") + "/listings"
    res = Q.listing_validation(spark, base, out=out)
    n = spark.read.parquet(base + "/listings.parquet").count()
    clean = spark.read.parquet(out + "/outcome=clean").count()
    quarantine = spark.read.parquet(out + "/outcome=quarantine")
    assert res.count() == n == clean + quarantine.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_ols_coefficients_match_numpy(spark):
    base = data_dir("sf0.01")
    m = MD.fit_rows(spark, base)
    pdf = m.price_rows.select(*PRICE_FEATURES, "value").dropna().toPandas().astype(float)
    a = np.column_stack([np.ones(len(pdf)), pdf[PRICE_FEATURES].to_numpy()])
    want = np.linalg.lstsq(a, pdf["value"].to_numpy(), rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in MD.price_ols_coefficients(spark, base).collect()}
    assert [got[t] for t in PRICE_FEATURES] == pytest.approx(list(want[1:]), rel=1e-7)
    assert got["intercept"] == pytest.approx(want[0], abs=1e-6 * pdf["value"].abs().mean())


def test_contributions(spark):
    base = data_dir("sf0.01")
    for job in (MD.price_feature_contributions, MD.time_feature_contributions):
        out = job(spark, base).toPandas()
        assert out["share"].sum() == pytest.approx(1.0)
        assert np.allclose(out["contribution"], np.abs(out["coefficient"] * out["feature_mean"]))
        assert (out.loc[out["coefficient"] == 0, "share"] == 0).all()


def test_run_summary_and_cash_flow(spark):
    base = data_dir("sf0.01")
    vals = duck(base, "SELECT DISTINCT ON (valuation_id) * FROM valuations ORDER BY valuation_id")
    vals["lpd"] = vals["lucro"] / vals["market_prediction"].replace(0, np.nan)
    summary = {r["run_id"]: r for r in P.portfolio_run_summary(spark, base).collect()}
    for run, g in vals.groupby("run_id"):
        known = g.dropna(subset=["lpd", "value"])
        pos = known[known.lpd > 0]
        s = summary[run]
        assert s["n_items"] == len(known) and s["n_positive"] == len(pos)
        assert s["positive_cost"] == pytest.approx(pos.value.sum())
        assert s["objective"] == pytest.approx(dp_optimum(known.lpd.to_numpy(), known.value.to_numpy(), P.BUDGET),
                                               rel=1e-9)
        assert s["spend"] <= P.BUDGET
    flags = P.budget_portfolio_selection(spark, base).toPandas()
    chosen = vals[vals.valuation_id.isin(flags[flags.portfolio == 1].valuation_id)].dropna(
        subset=["market_prediction"]).copy()
    chosen["week_bin"] = (np.trunc(chosen.market_prediction / 7) * 7).astype("int64")
    want = chosen.groupby(["run_id", "week_bin"]).agg(n_sales=("lucro", "count"),
                                                     profit=("lucro", lambda s: s.sum(min_count=0)))
    want["cumulative_profit"] = want.groupby(level=0)["profit"].cumsum()
    got = P.portfolio_weekly_cash_flow(spark, base).toPandas().set_index(["run_id", "week_bin"]).sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    assert (got.n_sales.to_numpy() == want.n_sales.to_numpy()).all()
    assert np.allclose(got.cumulative_profit.to_numpy(), want.cumulative_profit.to_numpy())


def test_time_residuals(spark):
    base = data_dir("sf0.01")
    out = MD.listing_time_residuals(spark, base).toPandas()
    assert set(out.sold.unique()) <= {0, 1}
    sold, unsold = out[out.sold == 1], out[out.sold == 0]
    assert np.allclose(sold.error, sold.time_on_market - sold.market_prediction, equal_nan=True)
    under = unsold.time_on_market > unsold.market_prediction
    assert np.allclose(unsold[under].error, (unsold.time_on_market - unsold.market_prediction)[under])
    assert (unsold[~under].error == 0).all() and (unsold[~under].time_rate_error == 0).all()
