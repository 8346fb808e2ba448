"""Tests that models beat their baselines on the holdout set without label leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import array, expr, lit, when

from reelmill.plans.models import films as film_models
from reelmill.plans.models import ratings as rating_models
from reelmill.plans.models.features import FEATURE_COLUMNS
from reelmill.plans.movies.table import movies_unique
from reelmill.workspace import stage
from tests.support import to_sorted_rows

FILM_HOLDOUT_CONDITION = f"release_date >= '{film_models.HOLDOUT_START}'"
RATING_HOLDOUT_CONDITION = (
    f"rated_epoch >= {int(rating_models.HELD_OUT_FROM.timestamp())}"
)


@pytest.fixture(scope="module")
def films(spark, data_root):
    return stage(movies_unique(spark, str(data_root / "sf0.1")))


def columns(df, *names) -> list[np.ndarray]:
    return [
        np.array(values, dtype=float)
        for values in zip(*df.select(*names).dropna().collect())
    ]


def rms(values: np.ndarray) -> float:
    return float(np.sqrt(np.mean(values**2)))


def perturb_holdout_labels(films, *label_columns):
    return films.withColumns(
        {
            name: expr(
                f"if({FILM_HOLDOUT_CONDITION}, {name} * (1 + kaggle_id % 5), {name})"
            )
            for name in label_columns
        }
    )


def test_hit_classifier_meets_auc_threshold_without_label_leakage(films):
    predictions_df, metrics = film_models.predict_hits(films)
    is_hit, score = columns(predictions_df, "is_hit", "hit_score")
    auc = np.mean(
        np.sign(score[is_hit == 1, None] - score[None, is_hit == 0]) / 2 + 0.5
    )
    assert auc >= 0.7 and metrics["area_under_roc"] == pytest.approx(auc)
    perturbed = film_models.predict_hits(
        perturb_holdout_labels(
            films, "popularity", "revenue", "vote_average", "vote_count"
        )
    )
    assert to_sorted_rows(perturbed.predictions.drop("is_hit")) == to_sorted_rows(
        predictions_df.drop("is_hit")
    )


def test_popularity_model_beats_mean_baseline_without_label_leakage(films):
    predictions_df, metrics = film_models.predict_popularity(films)
    log_actual, log_predicted = map(
        np.log1p, columns(predictions_df, "popularity", "predicted_popularity")
    )
    (train_labels,) = columns(
        films.filter(f"NOT {FILM_HOLDOUT_CONDITION}"), "popularity"
    )
    assert metrics["error"] == pytest.approx(rms(log_actual - log_predicted))
    assert metrics["error"] <= 0.85 * rms(log_actual - np.log1p(train_labels).mean())
    perturbed = film_models.predict_popularity(
        perturb_holdout_labels(
            films, "popularity", "revenue", "vote_average", "vote_count"
        )
    )
    assert to_sorted_rows(perturbed.predictions.drop("popularity")) == to_sorted_rows(
        predictions_df.drop("popularity")
    )


def test_budget_model_beats_median_baseline_without_label_leakage(films):
    predictions_df, metrics = film_models.estimate_budgets(films)
    log_actual, log_predicted = map(
        np.log, columns(predictions_df, "known_budget", "estimated_budget")
    )
    (train_labels,) = columns(
        films.filter(f"NOT {FILM_HOLDOUT_CONDITION} AND budget > 0"), "budget"
    )
    assert metrics["error"] == pytest.approx(np.abs(log_actual - log_predicted).mean())
    assert (
        metrics["error"]
        <= 0.7 * np.abs(log_actual - np.log(np.median(train_labels))).mean()
    )
    assert metrics["rows"] == films.count() - len(train_labels)
    perturbed = film_models.estimate_budgets(perturb_holdout_labels(films, "budget"))
    assert to_sorted_rows(perturbed.predictions.drop("known_budget")) == to_sorted_rows(
        predictions_df.drop("known_budget")
    )


def test_second_billed_actor_affects_prediction(films):
    has_star = expr(f"if({FILM_HOLDOUT_CONDITION}, kaggle_id % 2 = 0, popularity > 10)")
    null_features = {
        name: lit(None).cast(dtype)
        for name, dtype in films.dtypes
        if name in (*FEATURE_COLUMNS[1:], "budget")
    }
    input_df = films.withColumns(
        null_features
        | {"starring": array(lit("Lead"), when(has_star, "Star").otherwise("Extra"))}
    )
    film_ids, predicted = columns(
        film_models.predict_popularity(input_df).predictions,
        "kaggle_id",
        "predicted_popularity",
    )
    assert predicted[film_ids % 2 == 0].min() > predicted[film_ids % 2 == 1].max()


def test_budget_model_fits_small_budgets_without_clipping(films):
    (estimated,) = columns(
        film_models.estimate_budgets(films.withColumn("budget", lit(50.0)))[0],
        "estimated_budget",
    )
    assert estimated == pytest.approx(50, rel=0.01)


@pytest.mark.parametrize("training_films", [0, 1])
@pytest.mark.parametrize(
    "model", [film_models.predict_hits, film_models.estimate_budgets]
)
def test_film_models_handle_empty_or_single_row_training_set(
    films, model, training_films
):
    labeled_df = films.filter("budget BETWEEN 1 AND 5e6 AND popularity > 0").orderBy(
        "kaggle_id"
    )
    sample_df = (
        labeled_df.filter(f"NOT {FILM_HOLDOUT_CONDITION}")
        .limit(training_films)
        .union(labeled_df.filter(FILM_HOLDOUT_CONDITION).limit(3))
    )
    predicted = [value for *_, value in to_sorted_rows(model(sample_df).predictions)]
    assert len(predicted) == 3 and all(0 <= value < float("inf") for value in predicted)


def test_rating_model_handles_cold_start_users_and_films(spark, odd_dir):
    predicted = [
        value
        for *_, value in to_sorted_rows(
            rating_models.rating_prediction_model(spark, odd_dir)
        )
    ]
    assert predicted and all(0.5 <= value <= 5 for value in predicted)
