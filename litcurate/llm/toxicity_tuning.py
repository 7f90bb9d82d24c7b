"""Tune the toxicity model's regularization penalties without using the test labels.

Labelled texts are split into training and validation sets by text hash, so duplicates cannot leak
across the split. Each setting is fitted on the training set and scored on the validation set.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litcurate.llm.toxicity import (
    THRESHOLD,
    deduplicate_labelled_texts,
    fit_toxicity,
    score_toxicity,
)
from litcurate.scratch import discarding_scratch, materialize

# (weight_penalty, factor_penalty) pairs: the defaults, then each scaled by 1/3 and by 3 in turn.
PENALTY_GRID = ((6.0, 10.0), (2.0, 10.0), (18.0, 10.0), (6.0, 10 / 3), (6.0, 30.0))

_MIN_LIKELIHOOD = 1e-12


class TrialResult(NamedTuple):
    """Validation metrics for one setting. Precision or recall is None if its denominator is 0."""

    log_loss: float
    precision: float | None
    recall: float | None
    weight_penalty: float
    factor_penalty: float


def evaluate_penalties(
    docs: DataFrame,
    labels: DataFrame,
    penalties: Iterable[tuple[float, float]] = PENALTY_GRID,
    holdout_modulus: int = 4,
) -> list[TrialResult]:
    """Run one trial per penalty pair and return the results by ascending mean log loss.

    Ties keep their input order. Pass only training labels; about one in `holdout_modulus` of their
    distinct texts is held out for validation. Nulls, duplicates and conflicting labels are handled
    as in `fit_toxicity`. Returns an empty list if either split is empty, as it is for empty input.
    """
    is_toxic = F.col("toxic") == 1
    is_flagged = F.col("score") >= THRESHOLD
    likelihood = F.when(is_toxic, F.col("score")).otherwise(1 - F.col("score"))
    true_positives = F.count_if(is_toxic & is_flagged)
    metric_exprs = (
        F.avg(-F.log(F.greatest(likelihood, F.lit(_MIN_LIKELIHOOD)))),
        F.try_divide(true_positives, F.count_if(is_flagged)),
        F.try_divide(true_positives, F.count_if(is_toxic)),
    )
    is_validation = F.crc32("text") % holdout_modulus == 0
    with discarding_scratch(docs.sparkSession):
        labelled = deduplicate_labelled_texts(docs, labels)
        labelled = materialize(
            labelled.withColumn("doc_id", F.monotonically_increasing_id())
        )
        train = labelled.filter(~is_validation)
        validation = labelled.filter(is_validation)
        if train.isEmpty() or validation.isEmpty():
            return []
        trials = []
        for weight, factor in penalties:
            model = fit_toxicity(
                train, train, weight_penalty=weight, factor_penalty=factor
            )
            metrics = score_toxicity(validation, model).agg(*metric_exprs).first()
            trials.append(TrialResult(*metrics, weight, factor))
    return sorted(trials, key=lambda trial: trial.log_loss)
