"""Outlier detection using Tukey's fences, 1.5 interquartile ranges outside the quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from shapescan.functions.missing import is_finite
from shapescan.operators.columns import (
    validate_passthrough_columns,
    restore_group_names,
)
from shapescan.operators.features import Features
from shapescan.operators.frequencies import QUARTILES, Frequencies
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import frees_scratch, stage

_FENCE_IQRS = 1.5
_FENCE_TOLERANCE = 1e-9


def outlier_direction(value_column: str = "value") -> Column:
    """Classify a value as ``low``, ``high`` or null (not an outlier) using the ``q1`` and ``q3`` columns.

    A value on a fence, within rounding tolerance, is not an outlier.
    """
    q1, q3 = col("q1"), col("q3")
    fence_offset = _FENCE_IQRS * (q3 - q1)
    is_low = (q1 - fence_offset) - col(value_column) > _FENCE_TOLERANCE
    is_high = col(value_column) - (q3 + fence_offset) > _FENCE_TOLERANCE
    return when(is_low, "low").when(is_high, "high")


@frees_scratch
def box_plot_summary(source: Features | DataFrame) -> DataFrame:
    """Compute quartiles, whiskers (the outermost values inside the fences) and low and high outlier counts."""
    features = Features.of(source)
    frequencies = Frequencies.of(features)
    summary = (
        skew_aware_join(
            frequencies.frame,
            stage(frequencies.quantiles(QUARTILES)),
            features.keys,
            "n",
        )
        .withColumn("direction", outlier_direction())
        .groupBy(*features.keys)
        .agg(
            expr("sum(frequency) AS n"),
            *(expr(f"max({name}) AS {name}") for name in QUARTILES),
            expr("min(value) FILTER (WHERE direction IS NULL) AS whisker_low"),
            expr("max(value) FILTER (WHERE direction IS NULL) AS whisker_high"),
            expr("sum(if(direction = 'low', frequency, 0)) AS n_low"),
            expr("sum(if(direction = 'high', frequency, 0)) AS n_high"),
        )
    )
    return features.named(summary)


def outlier_records(features: Features, id_columns: Sequence[str]) -> DataFrame:
    """Return the records with a finite value outside its feature's fences, ignoring features with zero IQR.

    ``id_columns`` identify a record. Each result row has ``n_outlying``, the names of its
    ``outlying_features`` and ``max_distance``, the largest distance to the nearer quartile in
    interquartile ranges. Only the outlying values are shuffled.
    """
    validate_passthrough_columns(features.table, id_columns)
    quartiles = stage(Frequencies.of(features).quantiles(QUARTILES))
    values = features.raw_values(id_columns).filter(is_finite("value"))
    outliers = skew_aware_join(values, quartiles, features.keys, "n").filter(
        expr("q1 < q3") & outlier_direction().isNotNull()
    )
    return restore_group_names(
        features.with_feature(outliers)
        .groupBy(*features.by, *id_columns)
        .agg(
            expr("int(count(1)) AS n_outlying"),
            expr(
                f"sort_array(collect_list(struct({features.feature_key} AS place, feature))).feature"
            ).alias("outlying_features"),
            expr("max(greatest(q1 - value, value - q3) / (q3 - q1)) AS max_distance"),
        )
    )
