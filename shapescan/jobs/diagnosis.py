"""Train and apply diagnosis classifiers. Only records labelled exactly B or M are used for training."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shapescan.models.logistic import fit_logistic, predict_probability
from shapescan.models.planes import cross_validate_plane, fit_plane, fold_accuracies
from shapescan.plans.staging import scratch_scope
from shapescan.sources.layout import BENIGN, FEATURES, MALIGNANT
from shapescan.sources.stores import replace_table

# Three features for which a single plane is known to separate the classes well.
PLANE_FEATURES = ("area_worst", "smoothness_worst", "texture_mean")
CLASS_COUNT_ALIASES = {"n_positive": "n_malignant", "n_negative": "n_benign"}

_log = logging.getLogger(__name__)


def is_malignant() -> Column:
    """Return true for malignant, false for benign, and null for a pending or invalid diagnosis."""
    return when(col("diagnosis").isin(BENIGN, MALIGNANT), col("diagnosis") == MALIGNANT)


def fit_separating_plane(
    records: DataFrame, output_dir: str, feature_cols: Sequence[str] = PLANE_FEATURES
) -> DataFrame:
    """Fit a separating plane with malignant as the positive class, write it to ``plane`` and return it."""
    with scratch_scope(records.sparkSession):
        plane = fit_plane(records, is_malignant(), feature_cols).withColumnsRenamed(
            CLASS_COUNT_ALIASES
        )
        return replace_table(plane, f"{output_dir}/plane")


def cross_validate_separating_plane(
    records: DataFrame,
    output_dir: str,
    feature_cols: Sequence[str] = PLANE_FEATURES,
    n_folds: int = 10,
) -> DataFrame:
    """Cross-validate the plane. Write and log ``fold_accuracies``; write and return per-record ``held_out_scores``."""
    with scratch_scope(records.sparkSession):
        scores_df = cross_validate_plane(
            records, is_malignant(), feature_cols, "id", n_folds
        )
        for row in replace_table(
            fold_accuracies(scores_df), f"{output_dir}/fold_accuracies"
        ).collect():
            _log.info(
                "Fold %s: accuracy %s",
                "all" if row.fold is None else row.fold,
                row.accuracy,
            )
        predictions_df = scores_df.select(
            "id",
            _to_diagnosis_label(col("is_positive")).alias("diagnosis"),
            "fold",
            "score",
            _to_diagnosis_label(col("score") > 0).alias("predicted"),
        )
        return replace_table(predictions_df, f"{output_dir}/held_out_scores")


def predict_diagnoses(
    records: DataFrame, output_dir: str, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit and save a logistic regression ``model``, score every record with it, and return the saved ``scores``."""
    with scratch_scope(records.sparkSession):
        model = replace_table(
            fit_logistic(records, is_malignant(), feature_cols), f"{output_dir}/model"
        )
    return replace_table(score_records(records, model), f"{output_dir}/scores")


def score_records(records: DataFrame, model: DataFrame) -> DataFrame:
    """Return each record's probability of malignancy and predicted diagnosis using a saved model."""
    scores_df = records.select(
        "id",
        is_malignant().isNotNull().alias("is_labelled"),
        predict_probability(model).alias("p_malignant"),
    )
    return scores_df.withColumn(
        "predicted", _to_diagnosis_label(col("p_malignant") > 0.5)
    )


def _to_diagnosis_label(is_positive: Column) -> Column:
    return when(is_positive, MALIGNANT).when(~is_positive, BENIGN)
