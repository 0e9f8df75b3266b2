"""Budgeted selection: brute force on small instances, exact DP on real runs."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flipwise.operators.knapsack import select_within_budget, solve_exact
from flipwise.plans import portfolio as P

from .conftest import data_dir


def brute(items, budget):
    ok = [(v, c) for v, c in items if v is not None and c is not None]
    best = 0.0
    for mask in itertools.product([0, 1], repeat=len(ok)):
        cost = sum(c for (v, c), m in zip(ok, mask) if m)
        val = sum(v for (v, c), m in zip(ok, mask) if m)
        if cost <= budget + 1e-9 and val > best:
            best = val
    return best


def test_greedy_is_not_enough(spark):
    df = spark.createDataFrame([("a", 1, 60.0, 10.0), ("a", 2, 100.0, 20.0), ("a", 3, 120.0, 30.0)],
                               "g string, id long, v double, c double")
    sel = select_within_budget(df, 50, ["g"], "id", "v", "c")
    assert sorted(r["id"] for r in sel.flags.collect() if r["portfolio"] == 1) == [2, 3]
    rep = sel.report.first()
    assert rep["objective"] == pytest.approx(220.0) and rep["status"] == "optimal"


def test_nothing_worth_buying(spark):
    df = spark.createDataFrame([("a", 1, -5.0, 10.0), ("a", 2, None, 1.0), ("b", 3, 4.0, 10.0)],
                               "g string, id long, v double, c double")
    sel = select_within_budget(df, 0, ["g"], "id", "v", "c")
    assert all(r["portfolio"] == 0 for r in sel.flags.collect())
    assert {r["g"]: r["objective"] for r in sel.report.collect()} == {"a": 0.0, "b": 0.0}


item = st.tuples(st.one_of(st.none(), st.floats(-20, 40, allow_nan=False)),
                 st.one_of(st.none(), st.just(0.0), st.floats(0.5, 30, allow_nan=False)))


@settings(max_examples=25, deadline=None)
@given(st.lists(item, min_size=1, max_size=12), st.floats(0, 80))
def test_matches_brute_force(spark, items, budget):
    rows = [("g", i, v, c) for i, (v, c) in enumerate(items)]
    df = spark.createDataFrame(rows, "g string, id long, v double, c double")
    sel = select_within_budget(df, budget, ["g"], "id", "v", "c")
    flags = {r["id"]: r["portfolio"] for r in sel.flags.collect()}
    assert len(flags) == len(items)
    val = sum(v for i, (v, c) in enumerate(items) if flags[i] == 1)
    cost = sum(c for i, (v, c) in enumerate(items) if flags[i] == 1)
    assert cost <= budget + 1e-9
    assert val == pytest.approx(brute(items, budget), rel=1e-9, abs=1e-9)


def test_solver_node_limit_gives_a_bound():
    rng = np.random.default_rng(0)
    v = rng.uniform(1, 2, 60)
    w = v + rng.uniform(0, 1e-3, 60)
    take, best, bound, status = solve_exact(v, w, 20.0, node_limit=50)
    assert status == "feasible" and bound >= best and w[take].sum() <= 20.0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 12), st.integers(1, 9), st.integers(1, 4)), min_size=1, max_size=6), st.integers(0, 60))
def test_solver_with_counts_matches_enumeration(kinds, budget):
    values, costs, counts = (np.array(x) for x in zip(*kinds))
    take, best, bound, status = solve_exact(values, costs, budget, counts=counts)
    sets = itertools.product(*(range(n + 1) for n in counts))
    assert best == bound == max(np.dot(s, values) for s in sets if np.dot(s, costs) <= budget) and status == "optimal"
    assert np.dot(take, values) == best and np.dot(take, costs) <= budget and (take <= counts).all()


def test_solver_matches_dynamic_program_on_close_ratios():
    rng = np.random.default_rng(8)
    for _ in range(20):
        costs = rng.integers(100, 2000, 400) * 1000.0
        values = costs * (1 + rng.normal(0, 1e-3, 400))
        take, best, _, status = solve_exact(values, costs, 30_000_000)
        assert status == "optimal" and costs[take].sum() <= 30_000_000
        assert best == pytest.approx(dp_optimum(values, costs, 30_000_000), rel=1e-12) == values[take].sum()


def test_identical_items_are_solved_at_once(spark):
    """A building of equal apartments, alone and among groups of others, with a budget that does not come out even."""
    rows = [("same", i, 7.0, 400_000.0) for i in range(10_000)]
    rows += [("mixed", i, *((5.0, 300_000.0), (10.0, 600_000.0), (9.0, 550_000.0), (3.1, 170_000.0))[i % 4]) for i in range(4_000)]
    items = spark.createDataFrame(rows, "g string, id long, v double, c double")
    sel = select_within_budget(items, 150_100_000.0, ["g"], "id", "v", "c")
    chosen = sel.flags.where("portfolio = 1").toPandas()
    assert sorted(chosen[chosen.g == "same"].id) == list(range(375))  # the first by id
    mixed = [r for r in rows if r[0] == "mixed"]
    want = dp_optimum([r[2] for r in mixed], [r[3] for r in mixed], 150_100_000.0, 10_000)
    assert chosen[chosen.g == "mixed"].v.sum() == pytest.approx(want, rel=1e-12) and chosen[chosen.g == "mixed"].c.sum() <= 150_100_000.0
    assert {r["g"]: (r["status"], r["n_selected"]) for r in sel.report.collect()} == {
        "same": ("optimal", 375), "mixed": ("optimal", len(chosen) - 375)}


def dp_optimum(values, costs, budget, unit=1000):
    """Exact 0/1 knapsack by dynamic programming over integer cost units."""
    cap = int(budget // unit)
    best = np.zeros(cap + 1)
    for v, c in zip(values, costs):
        k = int(round(c / unit))
        if v <= 0 or k > cap:
            continue
        best[k:] = np.maximum(best[k:], best[:cap + 1 - k] + v)
    return best[cap]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_run_selection_is_optimal(spark, folder):
    base = data_dir(folder)
    out = P.budget_portfolio_selection(spark, base).toPandas()
    for run, g in out.groupby("run_id"):
        known = g.dropna(subset=["lucro_por_dia", "value"])
        assert (known["value"] % 1000 == 0).all()
        want = dp_optimum(known["lucro_por_dia"].to_numpy(), known["value"].to_numpy(), P.BUDGET)
        chosen = g[g["portfolio"] == 1]
        assert chosen["value"].sum() <= P.BUDGET
        assert chosen["lucro_por_dia"].sum() == pytest.approx(want, rel=1e-9)
        assert g["objective"].iloc[0] == pytest.approx(want, rel=1e-9)


def test_approx_selection_bound(spark):
    out = P.budget_portfolio_selection_approx(spark, data_dir("sf0.01")).toPandas()
    for run, g in out.groupby("run_id"):
        achieved = g[g["portfolio"] == 1]["lucro_por_dia"].sum()
        assert g["achieved"].iloc[0] == pytest.approx(achieved)
        assert g["upper_bound"].iloc[0] * 0.999 <= achieved + 1e-6
        want = dp_optimum(g.dropna(subset=["lucro_por_dia", "value"])["lucro_por_dia"].to_numpy(),
                          g.dropna(subset=["lucro_por_dia", "value"])["value"].to_numpy(), P.BUDGET)
        assert achieved >= 0.999 * want - 1e-6
        assert g["upper_bound"].iloc[0] >= want - 1e-6


def test_budget_sensitivity_is_optimal_for_every_budget(spark):
    base = data_dir("sf0.001")
    out = P.budget_sensitivity(spark, base, budgets=(20_000_000.0, 60_000_000.0, 150_000_000.0)).toPandas()
    vals = P.with_profit_per_day(P.distinct_valuations(spark, base)).toPandas().dropna(
        subset=["lucro_por_dia", "value"])
    assert len(out) == 3 * vals.run_id.nunique()
    for (run, budget), g in out.groupby(["run_id", "budget"]):
        v = vals[vals.run_id == run]
        want = dp_optimum(v.lucro_por_dia.to_numpy(), v.value.to_numpy(), budget)
        assert g.objective.iloc[0] == pytest.approx(want, rel=1e-9)
        assert g.spend.iloc[0] <= budget
    first = out.sort_values("budget").groupby("run_id").head(1)
    assert first.marginal_per_unit.isna().all()


def test_rounded_sums_lose_no_group(spark):
    """0.1 + 0.2 + 0.3 is a little over 0.6 in doubles, yet everything fits."""
    items = spark.createDataFrame([(1, 0.1, 1.0), (2, 0.2, 1.0), (3, 0.3, 1.0)], "id long, cost double, gain double")
    chosen = select_within_budget(items, 0.6, [], "id", "gain", "cost")
    assert [r["portfolio"] for r in chosen.flags.collect()] == [1, 1, 1]
