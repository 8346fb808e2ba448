"""Film hit, popularity and budget models, each evaluated with a train/holdout split by release date."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    greatest,
    lit,
    ln,
    log1p,
    percentile_approx,
    sqrt,
    when,
)

from reelmill.plans.analytics.budgets import (
    LOW_BUDGET_DOLLARS,
    is_in_top_quartile,
    is_low_budget,
    with_year_rank,
)
from reelmill.plans.models.evaluation import (
    STABLE_DIGITS,
    EvaluationResult,
    evaluate_predictions,
)
from reelmill.plans.models.features import FEATURE_COLUMNS, with_features
from reelmill.plans.movies.table import load_unique_films
from reelmill.workspace import checkpoint, checkpoint_with_totals

log = logging.getLogger(__name__)

HOLDOUT_START = date(2015, 1, 1)

_RIDGE_PENALTY = 0.01


def _fit_predict(
    films: DataFrame,
    extra_features: Sequence[Column],
    keep_columns: Sequence[str],
    family: str,
    fallback: float,
) -> tuple[DataFrame, dict[str, float]]:
    """Fit a generalized linear model on films with a `target` and return a `prediction` for the rest.

    Categorical features are target-encoded from the training `signal`. Also returns the target's training
    mean and median. If the training set is empty, these statistics and all predictions equal `fallback`.
    """
    films, train_stats = checkpoint_with_totals(
        films,
        mean=avg("target"),
        median=percentile_approx("target", 0.5, 1000),
        signal=avg("signal"),
    )
    if train_stats["mean"] is None:
        fallback_prediction = lit(fallback).alias("prediction")
        return films.select(
            "kaggle_id", *keep_columns, fallback_prediction
        ), dict.fromkeys(train_stats, fallback)
    centered = films.withColumn("signal", col("signal") - train_stats["signal"])
    featurized = checkpoint(
        with_features(centered, extra_features).select(
            "kaggle_id", *keep_columns, "target", "features"
        )
    )
    estimator = GeneralizedLinearRegression(
        family=family, labelCol="target", regParam=_RIDGE_PENALTY
    )
    scored = estimator.fit(featurized.filter("target IS NOT NULL")).transform(
        featurized.filter("target IS NULL")
    )
    return (
        scored.select(
            "kaggle_id",
            *keep_columns,
            F.round("prediction", STABLE_DIGITS).alias("prediction"),
        ),
        train_stats,
    )


def _exp_prediction() -> Column:
    """Return exp(prediction), clamping the exponent to avoid double overflow and underflow."""
    return expr("exp(least(greatest(prediction, -700), 700))")


def predict_hits(
    films: DataFrame, held_out_from: date = HOLDOUT_START
) -> EvaluationResult:
    """Predict the probability that each low-budget holdout film ranks in its year's top popularity quartile.

    The model is trained on earlier films of any budget, using only pre-release features.
    """
    is_train = col("release_date") < held_out_from.isoformat()
    labelled = with_year_rank(films).withColumns(
        {
            "is_hit": is_in_top_quartile(),
            "target": when(is_train, is_in_top_quartile().cast("double")),
            "signal": when(is_train, expr("1 - (year_rank - 0.5D) / year_films")),
        }
    )
    scored, _ = _fit_predict(
        labelled.filter(is_train | is_low_budget()),
        [ln("budget")],
        ["is_hit"],
        "binomial",
        0.25,
    )
    result = evaluate_predictions(
        "hit model",
        scored.withColumnRenamed("prediction", "hit_score"),
        hits=count_if("is_hit"),
    )
    auc = None
    if 0 < result.quality["hits"] < result.quality["rows"]:
        scores_and_labels = result.predictions.selectExpr(
            "hit_score AS rawPrediction", "double(is_hit) AS label"
        )
        auc = BinaryClassificationEvaluator().evaluate(scores_and_labels)
        log.info("hit model: area under the ROC curve %.3f", auc)
    return EvaluationResult(
        result.predictions, {**result.quality, "area_under_roc": auc}
    )


def predict_popularity(
    films: DataFrame, held_out_from: date = HOLDOUT_START
) -> EvaluationResult:
    """Predict each holdout film's popularity from pre-release features. Errors are RMSE of ln(1 + popularity)."""
    target = when(col("release_date") < held_out_from.isoformat(), log1p("popularity"))
    valid_films = films.filter("release_date IS NOT NULL AND popularity >= 0")
    labelled = valid_films.withColumns({"target": target, "signal": target})
    scored, train_stats = _fit_predict(
        labelled, [ln("budget")], ["popularity"], "gaussian", 0.0
    )
    return evaluate_predictions(
        "popularity model",
        scored.select(
            "kaggle_id",
            "popularity",
            greatest(_exp_prediction() - 1, lit(0.0)).alias("predicted_popularity"),
        ),
        error=expr(
            "sqrt(avg(pow(log1p(popularity) - log1p(predicted_popularity), 2)))"
        ),
        baseline_error=sqrt(avg((log1p("popularity") - train_stats["mean"]) ** 2)),
    )


def estimate_budgets(
    films: DataFrame, held_out_from: date = HOLDOUT_START
) -> EvaluationResult:
    """Train on earlier films with a known budget and estimate all other budgets. Errors are MAE of ln(budget).

    These films are already released, so revenue, popularity and vote count are also used as features.
    """
    with_known_budget = films.withColumn(
        "known_budget", expr("if(budget > 0, budget, NULL)")
    )
    target = when(col("release_date") < held_out_from.isoformat(), ln("budget"))
    extra_features = [ln("revenue"), ln("popularity"), ln("vote_count")]
    scored, train_stats = _fit_predict(
        with_known_budget.withColumns({"target": target, "signal": target}),
        extra_features,
        ["known_budget"],
        "gaussian",
        math.log(LOW_BUDGET_DOLLARS),
    )
    return evaluate_predictions(
        "budget model",
        scored.select(
            "kaggle_id", "known_budget", _exp_prediction().alias("estimated_budget")
        ),
        error=expr("avg(abs(ln(known_budget) - ln(estimated_budget)))"),
        baseline_error=avg(F.abs(ln("known_budget") - train_stats["median"])),
    )


def low_budget_hit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit probabilities for recent low-budget films from a model trained on earlier films."""
    return predict_hits(
        load_unique_films(spark, data_dir, *FEATURE_COLUMNS, "budget", "popularity")
    ).predictions


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted popularity of recent films."""
    return predict_popularity(
        load_unique_films(spark, data_dir, *FEATURE_COLUMNS, "budget", "popularity")
    ).predictions


def budget_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute budgets missing from both sources, and estimate recent known budgets for validation."""
    films = load_unique_films(
        spark,
        data_dir,
        *FEATURE_COLUMNS,
        "budget",
        "revenue",
        "popularity",
        "vote_count",
    )
    return estimate_budgets(films).predictions
