"""Validation and cross-validation jobs against a pandas/NumPy re-implementation."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from flipwise.plans import models as M
from flipwise.plans.common import PRICE_FEATURES, TIME_FEATURES
from flipwise.plans.sql_views import ENRICHED_LISTINGS

from .conftest import data_dir
from .oracle import duck

MEANS = [("rooms", "room"), ("garages", "garages"), ("useful_area", "useful_area"),
         ("value", "value"), ("time_on_market", "time_on_market")]


def capped_rows(base):
    sql = "WITH " + ENRICHED_LISTINGS + """
    SELECT listing_id, scraped_at, coalesce(least(rooms, 5), 5) AS rooms, coalesce(least(garages, 5), 5) AS garages,
           coalesce(least(useful_area, 400), 400) AS useful_area, value, interior_quality, time_on_market, sold, bairro
    FROM enriched_listings"""
    return duck(base, sql)


def encode(train, test):
    fit = train[train["bairro"].notna()]
    counts = fit.groupby("bairro")["sold"].count()
    mapping = pd.DataFrame({"bairro": counts.index,
                            "bairro_categ": np.where(counts.values > 50, counts.index, "outros")})
    fit = fit.merge(mapping, on="bairro")
    profile = fit.groupby("bairro_categ")[[m for m, _ in MEANS]].mean()
    profile.columns = [f"{p}_bairro_categ" for _, p in MEANS]
    lookup = mapping.merge(profile.reset_index(), on="bairro_categ")
    return test.merge(lookup, on="bairro", how="inner")


def lstsq(x, y):
    a = np.column_stack([np.ones(len(y)), x])
    return np.linalg.lstsq(a, y, rcond=None)[0]


def fold_of(listing_id):
    return int(hashlib.md5(f"0:{listing_id}".encode()).hexdigest()[:8], 16) % 4


@pytest.mark.parametrize("refit", [False, True])
@pytest.mark.parametrize("time_model", [False, True])
def test_fold_validation(spark, refit, time_model):
    base = data_dir("sf0.01")
    rows = capped_rows(base)
    rows["fold"] = rows["listing_id"].map(fold_of)
    feats, label = (TIME_FEATURES, "time_on_market") if time_model else (PRICE_FEATURES, "value")
    want = {}
    coef0 = None
    for f in range(4):
        train = encode(rows[rows.fold != f], rows[rows.fold != f]).dropna(subset=feats + [label])
        test = encode(rows[rows.fold != f], rows[rows.fold == f]).dropna(subset=feats + [label])
        coef = lstsq(train[feats].to_numpy(float), train[label].to_numpy(float))
        if f == 0:
            coef0 = coef
        c = coef if refit else coef0
        pred = c[0] + test[feats].to_numpy(float) @ c[1:]
        y = test[label].to_numpy(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            e = (y - pred) / np.abs(y)
        e[y == 0] = np.nan
        if time_model:
            sold = test["sold"].to_numpy()
            e = np.where(sold == 1, np.maximum(-e, 0), np.where(sold == 0, np.maximum(e, 0), e))
            e[np.isnan((y - pred) / np.where(y == 0, np.nan, np.abs(y)))] = np.nan
        else:
            e = np.abs(e)
        want[f] = (len(test), np.nanmean(e))
    job = {(False, False): M.price_model_validation, (True, False): M.price_model_validation_refit,
           (False, True): M.time_model_validation, (True, True): M.time_model_validation_refit}[(refit, time_model)]
    got = {r["fold"]: (r["n_scored"], r["mean_error"]) for r in job(spark, base).collect()}
    assert set(got) == set(want)
    for f in want:
        assert got[f][0] == want[f][0]
        assert got[f][1] == pytest.approx(want[f][1], rel=1e-6)


def lasso_cd(x, y, alpha, sweeps=20000):
    """Plain coordinate descent on standardised columns (independent of the library)."""
    mx, my = x.mean(axis=0), y.mean()
    xc, yc = x - mx, y - my
    n = len(y)
    sd = np.sqrt((xc ** 2).mean(axis=0))
    z = xc / sd
    u = np.zeros(x.shape[1])
    r = yc.copy()
    for _ in range(sweeps):
        change = 0.0
        for j in range(x.shape[1]):
            old = u[j]
            rho = z[:, j] @ r / n + old
            new = np.sign(rho) * max(abs(rho) - alpha / sd[j], 0.0)
            if new != old:
                r -= z[:, j] * (new - old)
                u[j] = new
                change = max(change, abs(new - old))
        if change < 1e-12 * (1 + np.abs(u).max()):
            break
    w = u / sd
    return my - mx @ w, w


@pytest.mark.parametrize("time_model", [False, True], ids=["price", "time"])
def test_cv_scores(spark, time_model):
    base = data_dir("sf0.01" if time_model else "sf0.001")
    rows = capped_rows(base)
    data = encode(rows, rows)
    if time_model:
        data = data[data["sold"] == 1].copy()
        for col, cap in M.TIME_CAPS.items():
            data[col] = np.minimum(data[col].fillna(cap), cap)
        feats, label, job = TIME_FEATURES, "time_on_market", M.time_model_cv_scores
    else:
        feats, label, job = PRICE_FEATURES, "value", M.price_model_cv_scores
    data = data.dropna(subset=feats + [label])
    data = data.sort_values(["listing_id", "scraped_at"], kind="stable").reset_index(drop=True)
    n = len(data)
    sizes = [n // 5 + (1 if k < n % 5 else 0) for k in range(5)]
    bounds = np.cumsum([0] + sizes)
    got = {r["fold"]: r for r in job(spark, base).collect()}
    for k in range(5):
        test = data.iloc[bounds[k]:bounds[k + 1]]
        train = data.drop(test.index)
        b, w = lasso_cd(train[feats].to_numpy(float), train[label].to_numpy(float), 10.0)
        y = test[label].to_numpy(float)
        pred = b + test[feats].to_numpy(float) @ w
        err = y - pred
        assert got[k]["n_rows"] == len(test)
        assert got[k]["neg_mae"] == pytest.approx(-np.mean(np.abs(err)), rel=1e-6)
        assert got[k]["neg_mse"] == pytest.approx(-np.mean(err ** 2), rel=1e-6)
        mape = -np.mean(np.abs(err) / np.maximum(np.abs(y), np.finfo(float).eps))
        assert got[k]["neg_mape"] == pytest.approx(mape, rel=1e-6)


def test_candidate_scoring_and_decision(spark):
    base = data_dir("sf0.01")
    from flipwise.plans import portfolio as P
    from flipwise.plans.sql_views import ENRICHED_CANDIDATES
    m = M.fit_models(spark, base)
    listings = capped_rows(base)
    cands = duck(base, "WITH " + ENRICHED_CANDIDATES + """
        SELECT candidate_id, coalesce(least(rooms, 5), 5) AS rooms, coalesce(least(garages, 5), 5) AS garages,
               coalesce(least(useful_area, 400), 400) AS useful_area, interior_quality, value, bairro
        FROM enriched_candidates""")
    enc = encode(listings, cands)
    pp = m.price.intercept + enc[PRICE_FEATURES].to_numpy(float) @ np.array(m.price.coefficients)
    enc = enc.assign(price_prediction=pp)
    enc["rooms"] = np.minimum(enc["rooms"], 4)
    enc["garages"] = np.minimum(enc["garages"], 4)
    enc["useful_area"] = np.minimum(enc["useful_area"], 300)
    enc["value"] = np.minimum(enc["value"].fillna(2_500_000), 2_500_000)
    x = enc[TIME_FEATURES].assign(value=enc["price_prediction"]).to_numpy(float)
    mp = m.time.intercept + x @ np.array(m.time.coefficients)
    lucro = enc["price_prediction"].to_numpy() - enc["value"].to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        lpd = np.where(mp == 0, np.nan, lucro / mp)
    want = sorted(zip(enc["candidate_id"], np.round(lpd, 4)), key=lambda t: (t[0], np.nan_to_num(t[1])))
    got_df = M.score_candidates(spark, base, m).toPandas()
    got = sorted(zip(got_df["candidate_id"], np.round(got_df["lucro_por_dia"].astype(float), 4)),
                 key=lambda t: (t[0], np.nan_to_num(t[1])))
    assert len(got) == len(want)
    for (ga, gb), (wa, wb) in zip(got, want):
        assert ga == wa and (np.isnan(gb) and np.isnan(wb) or gb == pytest.approx(wb, rel=1e-6, abs=1e-3))

    flagged = P.portfolio_decision(spark, base).toPandas()
    known = flagged.dropna(subset=["lucro_por_dia", "value"])
    assert (known["value"] % 1000 == 0).all()
    from .test_selection import dp_optimum
    opt = dp_optimum(known["lucro_por_dia"].to_numpy(), known["value"].to_numpy(), P.BUDGET)
    chosen = flagged[flagged["portfolio"] == 1]
    assert chosen["value"].sum() <= P.BUDGET
    assert chosen["lucro_por_dia"].sum() == pytest.approx(opt, rel=1e-9)
    assert flagged["objective"].iloc[0] == pytest.approx(opt, rel=1e-9)


def test_decision_options(spark):
    base = data_dir("sf0.01")
    from flipwise.plans import portfolio as P
    from .test_selection import dp_optimum
    flagged, info = P.decide_portfolio(spark, base, validate=False, cap_cost=False, positive_days_only=True)
    out = flagged.toPandas()
    assert out["value"].max() > 2_500_000  # real purchase prices, not capped ones
    chosen = out[out.portfolio == 1]
    assert (chosen.market_prediction > 0).all()
    assert chosen.value.sum() <= P.BUDGET
    eligible = out[(out.market_prediction > 0)].dropna(subset=["lucro_por_dia", "value"])
    opt = dp_optimum(eligible.lucro_por_dia.to_numpy(), eligible.value.to_numpy(), P.BUDGET)
    assert chosen.lucro_por_dia.sum() == pytest.approx(opt, rel=1e-9)
