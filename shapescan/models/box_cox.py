"""Estimate the Box-Cox power that brings each column closest to a normal distribution."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log

from shapescan.models.parameters import lookup_by_feature, positive_frequencies
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies

_POINTS_PER_SIDE = 10
_BOX_COX_SQL = "if(power = 0, log_ratio, expm1(power * log_ratio) / power)"


def box_cox_normalization(
    table: DataFrame,
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    max_power: float = 5.0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each column's maximum-likelihood power, with shape statistics before and after the transform.

    Only positive values are used, and they are first divided by their geometric mean. This leaves the best
    power and the shape unchanged, prevents overflow at large powers, and reduces the likelihood to a variance.
    """
    features = Features.wide(table, columns, exclude)
    frequencies = positive_frequencies(features)
    mean_log = expr(
        "try_divide(sum(frequency * ln(value)), sum(frequency)) AS mean_log"
    )
    stats_before = frequencies.moments(mean_log).filter("minimum < maximum")
    stats_before = stats_before.select("feature_no", "skewness", "mean_log").collect()

    log_ratio = log("value") - lookup_by_feature(
        {row.feature_no: row.mean_log for row in stats_before}
    )
    log_ratios_df = frequencies.frame.withColumn("log_ratio", log_ratio)
    power = lookup_by_feature(
        _search_best_powers(
            log_ratios_df,
            (row.feature_no for row in stats_before),
            max_power,
            tolerance,
        )
    )

    transformed_df = log_ratios_df.withColumn("power", power).selectExpr(
        "feature_no", f"{_BOX_COX_SQL} AS value", "frequency"
    )
    stats_after = Frequencies(
        frequencies.table.projected(transformed_df), features.keys
    ).moments()
    stats_after = stats_after.withColumns(
        {
            "skewness_before": lookup_by_feature(
                {row.feature_no: row.skewness for row in stats_before}
            ),
            "best_power": power,
        }
    )
    return features.named(
        stats_after,
        "n",
        "skewness_before",
        "best_power",
        "skewness AS skewness_after",
        "kurtosis AS kurtosis_after",
    )


def _search_best_powers(
    log_ratios_df: DataFrame,
    feature_nos: Iterable[int],
    max_power: float,
    tolerance: float,
) -> dict[int, float]:
    """Find each feature's best power by coarse-to-fine grid search.

    The likelihood is unimodal, so each pass can use a ten times finer grid around the previous optimum.
    """
    best_powers = dict.fromkeys(feature_nos, 0.0)
    step = max_power
    variance_sql = "sum(frequency * y * y) / sum(frequency) - pow(sum(frequency * y) / sum(frequency), 2)"
    while best_powers and step > tolerance:
        step /= _POINTS_PER_SIDE
        power = lookup_by_feature(best_powers) + col("point") * step
        candidates_df = (
            log_ratios_df.filter("log_ratio IS NOT NULL")
            .selectExpr(
                "*",
                f"explode(sequence({-_POINTS_PER_SIDE}, {_POINTS_PER_SIDE})) AS point",
            )
            .withColumn("power", power)
            .selectExpr("*", f"{_BOX_COX_SQL} AS y")
            .groupBy("feature_no", "point")
            .agg(
                expr(f"nanvl({variance_sql}, double('Infinity')) AS variance"),
                F.max("power").alias("power"),
            )
            .filter(F.abs("power") <= max_power)
        )
        by_variance_desc = sorted(
            candidates_df.collect(),
            key=lambda row: (row.variance, row.point),
            reverse=True,
        )
        best_powers = {row.feature_no: row.power for row in by_variance_desc}
    return best_powers
