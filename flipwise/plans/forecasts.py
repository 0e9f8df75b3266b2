"""Forecasts with stored models: median days to sell learned from unsold listings too,
and a month-by-month test of the price model on listings it had not seen."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import apply_caps
from ..operators import regression as reg
from ..operators.encoding import lookup_from_sums, partial_sums
from ..operators.joins import broadcast_checked
from ..operators.model_store import load_fits, save_fits
from ..operators.penalty import best_penalty, mean_error
from ..operators.survival import WeibullFit, fit_weibull
from ..operators.validation import absolute_percentage_error
from ..session import output_dir
from ..sources import tables
from .common import LASSO_ALPHA, PRICE_FEATURES, RARE_THRESHOLD, TIME_CAPS, TIME_FEATURES, TIME_SCORING_BINDING, price_capped_listings
from .models import FittedModels, cross_validation_folds, fit_models, fit_rows, predict_prices, save_models, score_rows


def fit_sale_times(models: FittedModels) -> WeibullFit:
    """Days to sell from each listing's latest row; an unsold one has taken longer than its time on market."""
    latest = F.max("scraped_at").over(Window.partitionBy("listing_id"))
    parts = int(models.encoded_listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # encoded rows are alike and shrink when sent: parts joined by their size in transit would be large in memory
    rows = models.encoded_listings.repartition(parts, "listing_id").withColumn("latest", latest).where("scraped_at = latest").dropDuplicates(["listing_id", "bairro_categ"])
    return fit_weibull(apply_caps(rows, TIME_CAPS), TIME_FEATURES, "time_on_market", "sold")


def candidate_days_to_sell(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each candidate's median days to sell, beside the days that the model of sold listings predicts.

    The fitted model is written to ``out`` (a new folder) and read back for scoring.
    """
    models = fit_models(spark, base)
    fitted = fit_sale_times(models)
    out = out or output_dir(spark, "sale_time_model")
    save_fits(spark, {"line": fitted.line, "scale": reg.LinearFit([], fitted.scale, [])}, out)
    stored = load_fits(spark, out)
    kept = WeibullFit(stored["line"], stored["scale"].intercept)
    scored = score_rows(predict_prices(spark, base, models), models)
    return scored.select("candidate_id", "market_prediction", kept.median(TIME_SCORING_BINDING).alias("median_days"))


# ---------------------------------------------------------------- price model by month

#: Columns whose sums and products the price model needs beside the neighbourhood's mean price.
MEASURES = ["garages", "useful_area", "value"]


def earlier_months(monthly: DataFrame, months: list[date], keys: list[str]) -> DataFrame:
    """Add up each month's sums into every later month; ``monthly`` has one row per month and key."""
    later = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: m > F.col("from"))
    added = [F.sum(c).alias(c) for c in monthly.columns if c not in ("month", *keys)]
    return monthly.withColumnRenamed("month", "from").withColumn("month", F.explode(later)).groupBy("month", *keys).agg(*added)


def monthly_price_models(sums: DataFrame, lookups: DataFrame) -> dict[date, reg.LinearFit]:
    """For each month the price model of all earlier rows.

    Within a neighbourhood the location feature is constant, so its products follow
    from the neighbourhood's sums; one row per month reaches the driver.
    """
    place = F.col("value_bairro_categ")
    rows = sums.join(lookups.select("month", "bairro", "value_bairro_categ"), ["month", "bairro"]).where(place.isNotNull() & (F.col("n") > 0))
    names = [*PRICE_FEATURES, "value"]
    first = {name: (F.col("n") * place if name == "value_bairro_categ" else F.col(f"s_{name}")) for name in names}

    def product(a: str, b: str):
        a, b = sorted((a, b), key=lambda x: (x == "value_bairro_categ", MEASURES.index(x) if x in MEASURES else 0))
        if b != "value_bairro_categ":
            return F.col(f"p_{a}_{b}")
        return place * first[a]

    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    totals = rows.groupBy("month").agg(F.sum("n").alias("n"), *[F.sum(first[x]) for x in names],
                                       *[F.sum(product(names[i], names[j])) for i, j in pairs]).collect()
    fits = {}
    for month, n, *found in totals:
        mean, cross = np.array(found[:len(names)]) / n, np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, found[len(names):]):
            cross[i, j] = cross[j, i] = value - n * mean[i] * mean[j]
        intercept, weights, info = reg.solve_lasso(reg.Moments(float(n), mean, cross), LASSO_ALPHA)
        fits[month] = reg.LinearFit(PRICE_FEATURES, intercept, [float(w) for w in weights], int(n), info)
    return fits


def price_model_backtest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per month, the error of a price model learned from all earlier months on newly listed apartments.

    One aggregation by month and neighbourhood gives every month's lookup and
    model, so no month reads the rows of earlier ones again.  Models and lookups
    are written to ``out`` (a new folder) and loaded to be validated as they are.
    """
    out = out or output_dir(spark, "price_backtest")
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86_400).cast("int")), "month")  # in UTC
    rows = price_capped_listings(spark, base).withColumn("month", month)
    n_known = F.col("value").isNotNull()
    products = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i:]]
    measured = rows.where(n_known & F.col("bairro").isNotNull()).groupBy("month", "bairro").agg(
        F.count("*").alias("n"), *[F.sum(F.col(c).cast("double")).alias(f"s_{c}") for c in MEASURES],
        *[F.sum(F.col(a).cast("double") * F.col(b)).alias(f"p_{a}_{b}") for a, b in products])
    profile = partial_sums(rows, "bairro", "sold", ["month"])
    monthly = tables.write_table(profile.join(measured, ["month", "bairro"], "left").fillna(0), f"{out}/sums")
    months = sorted(r[0] for r in rows.select("month").distinct().collect())  # one row per month
    before = earlier_months(monthly, months, ["bairro"])
    lookups = tables.write_table(lookup_from_sums(before, "bairro", RARE_THRESHOLD, ["month"]), f"{out}/lookups")
    fits = monthly_price_models(before, lookups)
    save_fits(spark, {m.isoformat(): fit for m, fit in fits.items()}, f"{out}/models")

    stored = {date.fromisoformat(m): fit for m, fit in load_fits(spark, f"{out}/models").items()}
    first = F.min("month").over(Window.partitionBy("listing_id"))
    new = rows.withColumn("first", first).where("month = first").drop("first")
    side = broadcast_checked(lookups.select("month", "bairro", "value_bairro_categ"), persist=False)
    scored = reg.complete_rows(new.join(side, ["month", "bairro"]), PRICE_FEATURES, "value").withColumn("_pred", reg.predict_by_group(stored, "month"))
    errors = scored.where("_pred is not null").groupBy("month").agg(
        F.count("*").alias("n_scored"), F.avg(absolute_percentage_error(F.col("value"), F.col("_pred"))).alias("mean_error"))
    tested = spark.createDataFrame([(m, stored[m].n_rows if m in stored else 0) for m in months[1:]], "month date, n_train long")
    return tested.join(errors, "month", "left").withColumn("n_scored", F.coalesce("n_scored", F.lit(0)))


# ---------------------------------------------------------------- choice of the penalty

def model_penalty_choice(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Both models with the penalty that predicts held-out listings best, beside the error with the usual one.

    One aggregation by fold per model covers all penalties.  The models are
    written to ``out`` (a new folder) for scoring.
    """
    rows = fit_rows(spark, base)
    fits, found = {}, []
    for name, table, features, label in (("price", rows.price_rows, PRICE_FEATURES, "value"),
                                         ("time", rows.time_rows, TIME_FEATURES, "time_on_market")):
        parts = reg.moments(cross_validation_folds(table, features, label), features, label, "fold")
        penalty, total = best_penalty(parts, LASSO_ALPHA), reg.total_moments(parts)
        intercept, weights, info = reg.solve_lasso(total, penalty)
        fits[name] = reg.LinearFit(features, intercept, [float(w) for w in weights], int(total.n), info)
        errors = mean_error(parts, penalty), mean_error(parts, LASSO_ALPHA)
        found += [(name, term, penalty, w, *errors) for term, w in fits[name].terms()]
    rows.price, rows.time = fits["price"], fits["time"]
    save_models(spark, rows, out or output_dir(spark, "chosen_models"))
    return spark.createDataFrame(found, "model string, term string, penalty double, coefficient double, error double, error_at_10 double")
