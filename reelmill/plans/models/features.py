"""Feature engineering for the film models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    ln,
    posexplode,
    transform,
    zeroifnull,
)

from reelmill.operators.joins import join_lookup
from reelmill.plans.analytics.genres import extract_distinct_names
from reelmill.plans.analytics.people import person_name

LIST_COLUMNS = ("production_companies", "production_countries", "belongs_to_collection")
CREDIT_COLUMNS = ("director", "starring", "distributor")

# The film columns that `with_features` reads.
FEATURE_COLUMNS = (
    "release_date",
    "runtime",
    "genres",
    "original_language",
    *LIST_COLUMNS,
    *CREDIT_COLUMNS,
)

_FOLDS = 10

# Target encoding smoothing: each category is shrunk toward the mean by a pseudo-count of this many films.
_PRIOR_FILMS = 3


@cache
def _label_lists() -> list[Column]:
    """Return one array column per categorical feature: language, genres, list columns and credits."""
    return [
        array("original_language"),
        *(extract_distinct_names(col(column)) for column in ("genres", *LIST_COLUMNS)),
        *(
            array_remove(array_distinct(transform(column, person_name)), "")
            for column in CREDIT_COLUMNS
        ),
    ]


def _target_encode_labels(films: DataFrame) -> DataFrame:
    """Encode each category as its smoothed mean training `signal`, then average per film and feature.

    Training films are encoded out-of-fold to prevent target leakage.
    """
    fold = F.expr(
        f"if(signal IS NULL, -1, pmod(xxhash64(kaggle_id), {_FOLDS})) AS fold"
    )
    arrays = films.select(
        "kaggle_id",
        "signal",
        fold,
        posexplode(array(*_label_lists())).alias("kind", "labels"),
    )
    categories = arrays.selectExpr(
        "kaggle_id", "signal", "fold", "kind", "explode(labels) AS label"
    )
    keys = ["kind", "label", "fold"]
    fold_stats = categories.groupBy(*keys).agg(
        F.expr("zeroifnull(sum(signal)) AS total"), F.expr("count(signal) AS films")
    )

    def sum_out_of_fold(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("kind", "label")) - col(column)

    smoothed_mean = sum_out_of_fold("total") / (sum_out_of_fold("films") + _PRIOR_FILMS)
    encoded = join_lookup(
        categories, fold_stats.select(*keys, smoothed_mean.alias("effect")), keys
    )
    means_sql = ", ".join(
        f"zeroifnull(avg(effect) FILTER (WHERE kind = {kind}))"
        for kind in range(len(_label_lists()))
    )
    return encoded.groupBy("kaggle_id").agg(F.expr(f"array({means_sql}) AS effects"))


def with_features(films: DataFrame, extra_features: Sequence[Column]) -> DataFrame:
    """Add a compact, dense `features` vector, imputing zero for missing values and unseen categories.

    `films` must have a `signal` column: the mean-centered target for training films, and null
    for all others. `extra_features` are additional numeric features; each gets a missing-value indicator.
    """
    numeric_features = [
        F.expr("(year(release_date) - 2000) / 10"),
        ln("runtime"),
        *extra_features,
    ]
    values = [
        expr
        for feature in numeric_features
        for expr in (zeroifnull(feature), feature.isNull().cast("double"))
    ]
    encodings = F.expr(f"coalesce(effects, array_repeat(0D, {len(_label_lists())}))")
    vector = concat(
        array(F.expr("double(belongs_to_collection IS NOT NULL)"), *values), encodings
    )
    return films.join(_target_encode_labels(films), "kaggle_id", "left").withColumn(
        "features", array_to_vector(vector)
    )
