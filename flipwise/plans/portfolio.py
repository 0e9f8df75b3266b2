"""Valuation runs and purchase portfolios: profit per day, weekly projections,
budgeted selection per run, run summaries, and the end-to-end purchase
decision from raw listings, candidates and addresses."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import trunc_bin
from ..operators.joins import broadcast_checked
from ..operators.knapsack import Selection, select_within_budget
from ..operators.ordering import with_positions
from ..session import output_dir
from ..sources import tables
from . import models as M
from ..functions.numeric import apply_caps
from .common import BUDGET, PRICE_CAPS, PRICE_FEATURES, TIME_FEATURES, enriched_listings
from .sql_views import DISTINCT_VALUATIONS

log = logging.getLogger(__name__)
APPROX_GAP = 0.001
WEEK = 7


# ---------------------------------------------------------------- valuations

def distinct_valuations(spark: SparkSession, base: str) -> DataFrame:
    """Valuation rows, each exported copy counted once (copies are identical)."""
    return tables.valuations(spark, base).dropDuplicates(["valuation_id"])


def with_profit_per_day(df: DataFrame) -> DataFrame:
    """``lucro / market_prediction``; NULL when either is NULL or days are 0."""
    return df.withColumn("lucro_por_dia", F.try_divide(F.col("lucro"), F.col("market_prediction")))


def valuation_profit_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Profit per predicted day for every scored candidate of every run."""
    return with_profit_per_day(distinct_valuations(spark, base)).select(
        "valuation_id", "run_id", "candidate_id", "lucro", "lucro_por_dia")


def valuations_by_predicted_days(spark: SparkSession, base: str) -> DataFrame:
    """Each run's candidates ordered by predicted days to sell, fastest first."""
    rows = distinct_valuations(spark, base).select("run_id", "valuation_id", "candidate_id",
                                                   "market_prediction")
    return with_positions(rows, [F.col("market_prediction").asc_nulls_last(), F.col("valuation_id").asc()],
                          ["run_id"])


def _weekly(rows: DataFrame) -> DataFrame:
    """Per (run, 7-day band of predicted days): sales count and profit."""
    binned = rows.where(F.col("market_prediction").isNotNull()).withColumn(
        "week_bin", trunc_bin(F.col("market_prediction"), WEEK))
    return binned.groupBy("run_id", "week_bin").agg(
        F.count("lucro").alias("n_sales"),
        F.coalesce(F.sum("lucro"), F.lit(0.0)).alias("profit"))


def _cumulative(weekly: DataFrame) -> DataFrame:
    # one row per (run, week): a small table, so the per-run window is cheap
    w = Window.partitionBy("run_id").orderBy("week_bin").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("cumulative_profit", F.sum("profit").over(w))


def weekly_projected_sales(spark: SparkSession, base: str) -> DataFrame:
    """Projected sales per 7-day band of predicted days, per run."""
    return _weekly(distinct_valuations(spark, base)).select("run_id", "week_bin", "n_sales")


def weekly_projected_profit(spark: SparkSession, base: str) -> DataFrame:
    """Projected profit per 7-day band and its running total, per run."""
    return _cumulative(_weekly(distinct_valuations(spark, base))).select(
        "run_id", "week_bin", "profit", "cumulative_profit")


# ---------------------------------------------------------------- selection per run

def run_selection(spark: SparkSession, base: str, rel_gap: float = 0.0) -> tuple[DataFrame, Selection]:
    items = with_profit_per_day(distinct_valuations(spark, base))
    sel = select_within_budget(items, BUDGET, ["run_id"], "valuation_id", "lucro_por_dia", "value",
                               rel_gap=rel_gap)
    return items, sel


def _log_report(report: DataFrame, what: str) -> None:
    for r in report.collect():
        log.info("%s %s: objective=%s spend=%s selected=%s status=%s", what,
                 r["run_id"] if "run_id" in r else "", r["objective"], r["spend"], r["n_selected"], r["status"])


def budget_portfolio_selection(spark: SparkSession, base: str) -> DataFrame:
    """Per run, the purchase set maximising summed profit per day within the budget.

    The per-run report (objective, spend, whether optimality was proven) is
    written next to the work folder and logged.
    """
    _, sel = run_selection(spark, base)
    report = sel.report.persist()
    report.write.mode("overwrite").parquet(output_dir(spark, "budget_portfolio_report"))
    _log_report(report, "budget selection")
    objective = broadcast_checked(report.select("run_id", "objective"), persist=False)
    return sel.flags.join(objective, "run_id", "inner").select(
        "run_id", "valuation_id", "candidate_id", "value", "lucro_por_dia",
        F.col("portfolio").cast("int").alias("portfolio"), "objective")


def budget_portfolio_selection_approx(spark: SparkSession, base: str, rel_gap: float = APPROX_GAP) -> DataFrame:
    """Per run, a budget-feasible set provably within ``rel_gap`` of the optimum."""
    _, sel = run_selection(spark, base, rel_gap)
    report = broadcast_checked(sel.report.select("run_id", F.col("objective").alias("achieved"), "upper_bound"))
    return sel.flags.join(report, "run_id", "inner").select(
        "run_id", "valuation_id", "candidate_id", "value", "lucro_por_dia",
        F.col("portfolio").cast("int").alias("portfolio"), "achieved", "upper_bound")


def portfolio_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """One line per run: eligible and profitable items, their cost, and the optimum."""
    items, sel = run_selection(spark, base)
    known = F.col("lucro_por_dia").isNotNull() & F.col("value").isNotNull()
    positive = known & (F.col("lucro_por_dia") > 0)
    counts = items.groupBy("run_id").agg(
        F.count(F.when(known, F.lit(1))).alias("n_items"),
        F.count(F.when(positive, F.lit(1))).alias("n_positive"),
        F.coalesce(F.sum(F.when(positive, F.col("value"))), F.lit(0.0)).alias("positive_cost"))
    return counts.join(sel.report, "run_id", "inner").select(
        "run_id", "n_items", "n_positive", "positive_cost", "objective", "spend", "n_selected")


def portfolio_weekly_cash_flow(spark: SparkSession, base: str) -> DataFrame:
    """Weekly projected sales and cumulative profit of each run's optimal set."""
    _, sel = run_selection(spark, base)
    chosen = sel.flags.where(F.col("portfolio") == 1)
    return _cumulative(_weekly(chosen)).select("run_id", "week_bin", "n_sales", "profit", "cumulative_profit")


# ---------------------------------------------------------------- purchase decision

@dataclass
class PortfolioDecision:
    """Everything the purchase decision produces besides the flagged table."""

    price_validation: DataFrame | None = None
    time_validation: DataFrame | None = None
    price_cv: DataFrame | None = None
    time_cv: DataFrame | None = None
    models: M.FittedModels | None = None
    residuals: DataFrame | None = None
    scored_path: str | None = None
    report: dict = field(default_factory=dict)


def decide_portfolio(spark: SparkSession, base: str, out: str | None = None,
                     validate: bool = True, cap_cost: bool = True,
                     positive_days_only: bool = False) -> tuple[DataFrame, PortfolioDecision]:
    """Raw tables to a flagged candidate table.

    Steps: four-fold validation of both feature sets (encoding relearned per
    fold), the two L1-penalised models with five-fold scores, in-sample
    censored residuals of the time model, candidate scoring, and the exact
    budgeted selection over the scored rows (each enriched row is an item).

    ``cap_cost=False`` uses the real purchase price as cost (see
    ``score_candidates``).  ``positive_days_only=True`` buys only rows whose
    predicted days to sell are positive: a loss over negative predicted days
    would otherwise look like a gain per day.
    """
    info = PortfolioDecision()
    # the enriched listing table is written once; every later step reads it
    enriched = tables.write_table(enriched_listings(spark, base), output_dir(spark, "listing_enrichment"))
    rows = apply_caps(enriched, PRICE_CAPS)
    models = M.fit_models(spark, base, capped=rows)
    info.models = models
    if validate:
        def residual_summary():
            info.residuals = M.censored_residuals(
                apply_caps(models.encoded_listings, M.TIME_CAPS).withColumn(
                    "market_prediction", models.time.predict()), "time_on_market", "market_prediction")
            return info.residuals.groupBy("sold").agg(
                F.count(F.lit(1)).alias("n"), F.avg("error").alias("mean_error"),
                F.avg("time_rate_error").alias("mean_rate"))

        checks = {
            "price_validation": lambda: M.fold_validation(rows, PRICE_FEATURES, "value", False, False),
            "time_validation": lambda: M.fold_validation(rows, TIME_FEATURES, "time_on_market", True, False),
            "price_cv": lambda: M.cross_validation_scores(models.price_rows, PRICE_FEATURES, "value"),
            "time_cv": lambda: M.cross_validation_scores(models.time_rows, TIME_FEATURES, "time_on_market"),
            "residuals": residual_summary,
        }

        def run(build):
            df = build()
            return df, [r.asDict() for r in df.collect()]

        # independent steps: submit them together so their small stages share the cluster
        with ThreadPoolExecutor(max_workers=len(checks)) as pool:
            done = {k: pool.submit(run, build) for k, build in checks.items()}
        results = {k: f.result() for k, f in done.items()}
        info.report.update({k: rows_ for k, (_, rows_) in results.items()})
        info.price_validation, info.time_validation = results["price_validation"][0], results["time_validation"][0]
        info.price_cv, info.time_cv = results["price_cv"][0], results["time_cv"][0]
    scored = M.score_candidates(spark, base, models, keep=["row_index"], cap_cost=cap_cost)
    items = scored.withColumn("_item", F.concat_ws(":", F.col("candidate_id").cast("string"),
                                                   F.col("row_index").cast("string")))
    gain = F.col("lucro_por_dia")
    if positive_days_only:
        gain = F.when(F.col("market_prediction") > 0, gain)
    items = items.withColumn("_gain", gain)
    sel = select_within_budget(items, BUDGET, [], "_item", "_gain", "value")
    report = sel.report.first()
    info.report["selection"] = report.asDict()
    log.info("purchase decision: %s", info.report["selection"])
    flagged = sel.flags.withColumn("objective", F.lit(float(report["objective"]))).select(
        "candidate_id", "price_prediction", "market_prediction", "value", "lucro", "lucro_por_dia",
        F.col("portfolio").cast("int").alias("portfolio"), "objective")
    info.scored_path = out or output_dir(spark, "portfolio_decision")
    return tables.write_table(flagged, info.scored_path), info


def portfolio_decision(spark: SparkSession, base: str) -> DataFrame:
    """Scored candidates with purchase flags maximising profit per day within budget."""
    flagged, _ = decide_portfolio(spark, base)
    return flagged


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALUATION_PROFIT_PER_DAY_SQL = "WITH " + DISTINCT_VALUATIONS + """
SELECT valuation_id, run_id, candidate_id, lucro, lucro / nullif(market_prediction, 0) AS lucro_por_dia
FROM distinct_valuations"""

VALUATIONS_BY_PREDICTED_DAYS_SQL = "WITH " + DISTINCT_VALUATIONS + """
SELECT run_id, valuation_id, candidate_id, market_prediction,
       row_number() OVER (PARTITION BY run_id ORDER BY market_prediction ASC NULLS LAST, valuation_id) AS position
FROM distinct_valuations"""

_WEEKS = "WITH " + DISTINCT_VALUATIONS + """,
weeks AS (
  SELECT run_id, CAST(trunc(market_prediction / 7) AS BIGINT) * 7 AS week_bin,
         count(lucro) AS n_sales, coalesce(sum(lucro), 0) AS profit
  FROM distinct_valuations WHERE market_prediction IS NOT NULL GROUP BY 1, 2)
"""

WEEKLY_PROJECTED_SALES_SQL = _WEEKS + "SELECT run_id, week_bin, n_sales FROM weeks"

WEEKLY_PROJECTED_PROFIT_SQL = _WEEKS + """
SELECT run_id, week_bin, profit,
       sum(profit) OVER (PARTITION BY run_id ORDER BY week_bin ROWS UNBOUNDED PRECEDING) AS cumulative_profit
FROM weeks"""


def budget_selection_status(spark: SparkSession, base: str) -> DataFrame:
    """Per valuation run: objective, spend, items bought, upper bound, whether
    optimality was proven, and the size of the core solved exactly."""
    _, sel = run_selection(spark, base)
    return sel.report.select("run_id", "objective", "spend", "n_selected", "upper_bound", "status", "core_size")


def portfolio_decision_summary(spark: SparkSession, base: str) -> DataFrame:
    """One line about the purchase decision: objective, spend, items bought,
    proof status, and the mean validation errors of both models."""
    _, info = decide_portfolio(spark, base)
    sel = info.report["selection"]

    def mean_error(key):
        vals = [r["mean_error"] for r in info.report.get(key, []) if r["mean_error"] is not None]
        return float(sum(vals) / len(vals)) if vals else None

    row = (float(sel["objective"]), float(sel["spend"]), int(sel["n_selected"]), float(sel["upper_bound"]),
           sel["status"], int(sel["core_size"]), mean_error("price_validation"), mean_error("time_validation"))
    return spark.createDataFrame([row], "objective double, spend double, n_selected long, upper_bound double, "
                                        "status string, core_size long, price_mape double, time_error double")


SENSITIVITY_BUDGETS = (50_000_000.0, 100_000_000.0, 150_000_000.0, 200_000_000.0, 300_000_000.0)


def budget_sensitivity(spark: SparkSession, base: str, budgets=SENSITIVITY_BUDGETS) -> DataFrame:
    """Per valuation run and budget: the optimal summed profit per day, its spend
    and items bought, and the marginal profit per day of each extra unit of
    budget over the next smaller budget.

    Every budget is solved in the same selection pass: items are copied once
    per budget and the budget becomes part of the group.
    """
    items = with_profit_per_day(distinct_valuations(spark, base))
    scenarios = items.withColumn("budget", F.explode(F.array(*[F.lit(float(b)) for b in budgets])))
    sel = select_within_budget(scenarios, "budget", ["run_id", "budget"], "valuation_id", "lucro_por_dia", "value")
    # one row per (run, budget): a small table, ranked per run
    w = Window.partitionBy("run_id").orderBy("budget")
    return sel.report.select("run_id", "budget", "objective", "spend", "n_selected", "status").withColumn(
        "marginal_per_unit", F.try_divide(F.col("objective") - F.lag("objective").over(w),
                                          F.col("budget") - F.lag("budget").over(w)))
