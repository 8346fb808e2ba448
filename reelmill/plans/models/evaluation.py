"""Shared result type and evaluation helper for model predictions."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from reelmill.workspace import checkpoint_with_totals

log = logging.getLogger(__name__)

# Floating-point sums vary slightly with task completion order. Round to this many digits for reproducibility.
STABLE_DIGITS = 6


class EvaluationResult(NamedTuple):
    """Holdout predictions and their evaluation metrics."""

    predictions: DataFrame
    quality: dict[str, float | None]


def evaluate_predictions(
    model_name: str, predictions: DataFrame, **metrics: Column
) -> EvaluationResult:
    """Checkpoint the predictions, compute the metrics in the same pass and log them."""
    result = EvaluationResult(*checkpoint_with_totals(predictions, **metrics))
    log.info("%s on held-out rows: %s", model_name, result.quality)
    return result
