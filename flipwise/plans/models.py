"""Price and days-to-sell models: fits, cross validation, fold validation,
feature contributions, candidate scoring and censored residuals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import apply_caps
from ..operators import regression as reg
from ..operators.encoding import LocationEncoderModel, fold_lookups
from ..operators.joins import broadcast_checked
from ..operators.model_store import load_fits, save_fits
from ..operators.ordering import with_positions
from ..operators.validation import (absolute_percentage_error, censored_residuals,
                                    contiguous_fold, md5_fold, one_sided_error, score_summary)
from ..session import output_dir
from ..sources import tables
from .common import (LASSO_ALPHA, PRICE_CAPS, PRICE_FEATURES, RARE_THRESHOLD, TIME_CAPS,
                     TIME_FEATURES, TIME_SCORING_BINDING, enriched_candidates, location_encoder,
                     stored_listings)

CV_FOLDS = 5
VALIDATION_FOLDS = 4


@dataclass
class FittedModels:
    """Location encoder and the two fitted models of the purchase pipeline.

    The rows they were fitted on are missing in models that were loaded.
    """

    encoder: LocationEncoderModel
    encoded_listings: DataFrame | None = None      # price-capped, encoded listings (sold or not)
    price_rows: DataFrame | None = None
    time_rows: DataFrame | None = None
    price: reg.LinearFit | None = None
    time: reg.LinearFit | None = None


def save_models(spark: SparkSession, models: FittedModels, path: str) -> str:
    """Store the neighbourhood lookup and the fitted models under ``path``, a new folder."""
    models.encoder.lookup.write.parquet(f"{path}/lookup")
    save_fits(spark, {name: fit for name, fit in (("price", models.price), ("time", models.time)) if fit}, f"{path}/models")
    return path


def load_models(spark: SparkSession, path: str) -> FittedModels:
    """Models and lookup as :func:`save_models` stored them, ready for scoring."""
    fits = load_fits(spark, f"{path}/models")
    encoder = LocationEncoderModel(location_encoder().key, spark.read.parquet(f"{path}/lookup"))
    return FittedModels(encoder, price=fits.get("price"), time=fits.get("time"))


def fit_rows(spark: SparkSession, base: str, capped: DataFrame | None = None) -> FittedModels:
    """Fit rows of both models (no fitting yet).

    ``capped`` are price-capped enriched listings when the caller has them
    already (for example read back from a written table); by default they are
    derived from the raw tables under ``base``.
    """
    rows = capped if capped is not None else stored_listings(spark, base)
    encoder = location_encoder().fit(rows)
    encoded = encoder.transform(rows)
    time_rows = apply_caps(encoded.where(F.col("sold") == 1), TIME_CAPS)
    return FittedModels(encoder, encoded, encoded, time_rows)


def fit_models(spark: SparkSession, base: str, which=("price", "time"),
               capped: DataFrame | None = None) -> FittedModels:
    """Fit the L1-penalised price and days-to-sell models."""
    m = fit_rows(spark, base, capped)
    if "price" in which:
        m.price = reg.fit_linear(m.price_rows, PRICE_FEATURES, "value", LASSO_ALPHA)
    if "time" in which:
        m.time = reg.fit_linear(m.time_rows, TIME_FEATURES, "time_on_market", LASSO_ALPHA)
    return m


def price_model_fit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit the resale-price model, store it for scoring, and return its stored coefficients."""
    path = save_models(spark, fit_models(spark, base, ("price",)), out or output_dir(spark, "price_model"))
    return load_models(spark, path).price.terms_frame(spark)


def time_model_fit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit the days-to-sell model (sold, time-capped listings), store it, and return its stored coefficients."""
    path = save_models(spark, fit_models(spark, base, ("time",)), out or output_dir(spark, "time_model"))
    return load_models(spark, path).time.terms_frame(spark)


def price_ols_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Unpenalised least squares on the price model's rows; fails if not unique."""
    rows = fit_rows(spark, base).price_rows
    return reg.fit_linear(rows, PRICE_FEATURES, "value", 0.0, require_unique=True).terms_frame(spark)


# ---------------------------------------------------------------- cross validation

def cross_validation_folds(rows: DataFrame, features, label: str, k: int = CV_FOLDS) -> DataFrame:
    """Complete rows with their ``fold``: k contiguous ones in (listing_id, scraped_at) order."""
    complete = reg.complete_rows(rows, features, label).select("listing_id", "scraped_at", *features, label)
    ranked = with_positions(complete, [F.col(c).asc() for c in complete.columns])  # columns after the first two break ties
    return ranked.withColumn("fold", contiguous_fold(F.col("position"), ranked.count(), k))


def cross_validation_scores(rows: DataFrame, features, label: str, k: int = CV_FOLDS,
                            alpha: float = LASSO_ALPHA) -> DataFrame:
    """k contiguous folds in (listing_id, scraped_at) order; fit on the others, score each.

    Fold models come from one grouped aggregation (training moments are the
    total minus the fold); predictions and errors are one more pass.
    """
    folded = cross_validation_folds(rows, features, label, k)
    models = reg.fit_leave_one_out(folded, features, label, "fold", alpha)
    pred = reg.predict_by_group(models, "fold")
    return score_summary(folded.withColumn("_pred", pred), "fold", F.col(label), F.col("_pred"))


def price_model_cv_scores(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold scores of the price model (negated MAE, MSE, MAPE)."""
    return cross_validation_scores(fit_rows(spark, base).price_rows, PRICE_FEATURES, "value")


def time_model_cv_scores(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold scores of the days-to-sell model on sold listings."""
    return cross_validation_scores(fit_rows(spark, base).time_rows, TIME_FEATURES, "time_on_market")


# ---------------------------------------------------------------- fold validation

def fold_predictions(rows: DataFrame, features, label: str, refit: bool, k: int = VALIDATION_FOLDS) -> DataFrame:
    """Held-out rows with least-squares predictions ``_pred``, the location encoding relearned per fold.

    Each row is replicated once per held-out fold (k copies, no shuffle) and
    joined to that fold's lookup, learned from the other folds' rows with one
    grouped aggregation.  ``refit=False`` fits a single model on fold 0's
    training part and scores every fold with it; ``refit=True`` fits one model
    per fold on its own training part.
    """
    rows = rows.withColumn("fold", md5_fold(F.col("listing_id"), k))
    lookups = fold_lookups(rows, "fold", range(k), "bairro", RARE_THRESHOLD)
    encoded_cols = [c for c in lookups.columns if c not in ("bairro_count",)]
    side = broadcast_checked(lookups.select(*encoded_cols))
    expanded = (rows.withColumn("_holdout", F.explode(F.array(*[F.lit(f) for f in range(k)])))
                .join(side, ["_holdout", "bairro"], "inner"))
    train = expanded.where(F.col("fold") != F.col("_holdout"))
    if refit:
        models = reg.fit_per_group(train, features, label, "_holdout")
        pred = reg.predict_by_group(models, "_holdout")
    else:
        model = reg.fit_linear(train.where(F.col("_holdout") == 0), features, label)
        pred = model.predict()
    test = reg.complete_rows(expanded.where(F.col("fold") == F.col("_holdout")), features, label)
    return test.withColumn("_pred", pred)


def fold_validation(rows: DataFrame, features, label: str, time_model: bool, refit: bool,
                    k: int = VALIDATION_FOLDS) -> DataFrame:
    """Mean error of ``fold_predictions`` in each fold."""
    test = fold_predictions(rows, features, label, refit, k)
    y = F.col(label)
    err = one_sided_error(y, F.col("_pred"), F.col("sold")) if time_model \
        else absolute_percentage_error(y, F.col("_pred"))
    return (test.withColumn("_err", err)
            .groupBy(F.col("_holdout").alias("fold"))
            .agg(F.count(F.lit(1)).alias("n_scored"), F.avg("_err").alias("mean_error")))


def _validation_rows(spark: SparkSession, base: str) -> DataFrame:
    return stored_listings(spark, base)


def price_model_validation(spark: SparkSession, base: str) -> DataFrame:
    """Four-fold MAPE of the price features, one model fitted on fold 0's training part."""
    return fold_validation(_validation_rows(spark, base), PRICE_FEATURES, "value", False, False)


def time_model_validation(spark: SparkSession, base: str) -> DataFrame:
    """Four-fold one-sided error of the time features, one model from fold 0."""
    return fold_validation(_validation_rows(spark, base), TIME_FEATURES, "time_on_market", True, False)


def price_model_validation_refit(spark: SparkSession, base: str) -> DataFrame:
    """Leak-free four-fold MAPE of the price features, refitted per fold."""
    return fold_validation(_validation_rows(spark, base), PRICE_FEATURES, "value", False, True)


def time_model_validation_refit(spark: SparkSession, base: str) -> DataFrame:
    """Leak-free four-fold one-sided error of the time features, refitted per fold."""
    return fold_validation(_validation_rows(spark, base), TIME_FEATURES, "time_on_market", True, True)


# ---------------------------------------------------------------- contributions

def contributions(spark: SparkSession, model: reg.LinearFit) -> DataFrame:
    """Share of each feature in |coefficient * feature mean| summed over features."""
    means = model.info.get("feature_means")
    rows = []
    for f, w, mu in zip(model.features, model.coefficients, means):
        rows.append((f, float(w), float(mu), abs(float(w) * float(mu))))
    total = sum(r[3] for r in rows)
    out = [(f, w, mu, c, (c / total) if total else None) for f, w, mu, c in rows]
    return spark.createDataFrame(out, "feature string, coefficient double, feature_mean double, "
                                      "contribution double, share double")


def price_feature_contributions(spark: SparkSession, base: str) -> DataFrame:
    return contributions(spark, fit_models(spark, base, ("price",)).price)


def time_feature_contributions(spark: SparkSession, base: str) -> DataFrame:
    return contributions(spark, fit_models(spark, base, ("time",)).time)


# ---------------------------------------------------------------- scoring

PRICE_OUTPUT = ["candidate_id", "rooms", "garages", "useful_area", "interior_quality", "value",
                "bairro_categ", "room_bairro_categ", "garages_bairro_categ", "useful_area_bairro_categ",
                "value_bairro_categ", "time_on_market_bairro_categ", "price_prediction"]


def price_rows(enriched: DataFrame, models: FittedModels, keep=(), unseen: bool = False) -> DataFrame:
    """Resale price of enriched candidates.  Rows from neighbourhoods that the lookup
    does not have drop, or with ``unseen`` count as rare ones (``seen`` tells them apart)."""
    capped = apply_caps(enriched, PRICE_CAPS)
    encoded = models.encoder.transform_all(capped) if unseen else models.encoder.transform(capped)
    return encoded.withColumn("price_prediction", models.price.predict()).select(*PRICE_OUTPUT, *keep, *["seen"] * unseen)


def predict_prices(spark: SparkSession, base: str, models: FittedModels | None = None,
                   keep=()) -> DataFrame:
    return price_rows(enriched_candidates(spark, base, keep), models or fit_models(spark, base, ("price",)), keep)


def candidate_price_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Resale-price prediction for every encoded candidate."""
    return predict_prices(spark, base)


def candidate_price_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Predicted resale price with a range that should hold nine times in ten.

    The range is as wide, relative to the prediction, as nine tenths of the errors
    on held-out listings; it is NULL when there are too few of them.
    """
    rows = _validation_rows(spark, base)
    held_out = fold_predictions(rows, PRICE_FEATURES, "value", True).where("_pred <> 0")
    errors = with_positions(held_out.select((F.abs(F.col("value") - F.col("_pred")) / F.abs("_pred")).alias("error")), [F.col("error").asc()])
    place = (9 * (errors.count() + 1) + 9) // 10
    margin = F.lit(errors.where(F.col("position") == place).agg(F.max("error")).first()[0]).cast("double")
    price, room = F.col("price_prediction"), margin * F.abs("price_prediction")
    models = fit_models(spark, base, ("price",), rows)
    return predict_prices(spark, base, models).select("candidate_id", price, (price - room).alias("price_low"), (price + room).alias("price_high"))


def score_rows(priced: DataFrame, models: FittedModels, cap_cost: bool = True) -> DataFrame:
    """Add days to sell, profit and profit per day to priced candidates.

    By default the time caps apply to the candidate's own price too, and that
    capped price is the purchase cost used for profit.  ``cap_cost=False``
    keeps the real purchase price as the cost (the days-to-sell model reads
    the predicted price, not the purchase price, so predictions do not change).
    """
    caps = TIME_CAPS if cap_cost else {k: v for k, v in TIME_CAPS.items() if k != "value"}
    scored = apply_caps(priced, caps).withColumn("market_prediction", models.time.predict(TIME_SCORING_BINDING))
    scored = scored.withColumn("lucro", F.col("price_prediction") - F.col("value"))
    return scored.withColumn("lucro_por_dia", F.try_divide(F.col("lucro"), F.col("market_prediction")))


SCORE_OUTPUT = ["price_prediction", "market_prediction", "value", "lucro", "lucro_por_dia"]


def score_candidates(spark: SparkSession, base: str, models: FittedModels | None = None,
                     keep=(), cap_cost: bool = True) -> DataFrame:
    """Price, days to sell, profit and profit per day per encoded candidate (see :func:`score_rows`)."""
    models = models or fit_models(spark, base)
    scored = score_rows(predict_prices(spark, base, models, keep), models, cap_cost)
    return scored.select("candidate_id", *SCORE_OUTPUT, *keep)


def candidate_scoring(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the scored candidate table and return it read back."""
    return tables.write_table(score_candidates(spark, base), out or output_dir(spark, "candidate_scoring"))


def listing_time_residuals(spark: SparkSession, base: str) -> DataFrame:
    """In-sample censored residuals of the days-to-sell model on all encoded listings."""
    models = fit_models(spark, base, ("time",))
    rows = apply_caps(models.encoded_listings, TIME_CAPS)
    scored = rows.withColumn("market_prediction", models.time.predict())
    return censored_residuals(scored, "time_on_market", "market_prediction").select(
        "listing_id", "sold", "time_on_market", "market_prediction", "error", "time_rate_error")
