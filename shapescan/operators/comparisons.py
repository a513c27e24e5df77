"""Exact distribution comparisons between groups, using ranks to avoid pairwise comparison of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.plans.lookup import skew_aware_join, null_safe_join
from shapescan.plans.staging import frees_scratch


@frees_scratch
def distribution_drift(features: Features) -> DataFrame:
    """Compare each group's distribution with that of all other groups combined.

    Returns ``n_group``, ``n_rest``, the exact Kolmogorov-Smirnov distance and the difference of means.
    Between a group's consecutive values only the other groups' empirical CDF changes, so the maximum
    distance occurs at or just below one of those values. This avoids a cross join between groups.
    """
    frequencies = Frequencies.of(features)
    join_keys = [features.feature_key, "value"]
    pooled = frequencies.regrouped([features.feature_key])
    pooled_ranks = pooled.ranked().selectExpr(
        *join_keys,
        "n AS n_all",
        "n_before AS all_before",
        "frequency AS all_at",
        "centre AS mean_all",
    )

    def cdf_diff_sql(group_count: str, pooled_count: str) -> str:
        return f"abs(try_divide({group_count}, n) - try_divide({pooled_count} - ({group_count}), n_all - n))"

    diff_below = cdf_diff_sql("n_before", "all_before")
    diff_at = cdf_diff_sql("n_before + frequency", "all_before + all_at")
    drift = (
        skew_aware_join(
            frequencies.ranked(),
            pooled.table.reworked(pooled_ranks),
            join_keys,
            "all_at",
        )
        .groupBy(*features.keys)
        .agg(
            expr("max(n) AS n_group"),
            expr("max(n_all - n) AS n_rest"),
            expr(f"max(greatest({diff_below}, {diff_at})) AS ks_distance"),
            expr(
                "max(try_divide((centre - mean_all) * n_all, n_all - n)) AS mean_shift"
            ),
        )
    )
    return features.named(drift)


@frees_scratch
def class_separation(
    table: DataFrame, is_positive: Column, columns: Sequence[str]
) -> DataFrame:
    """Rank features by how well each one separates two classes. Rows with a null label are ignored.

    ``auc`` is the fraction of positive-negative pairs in which the positive value is larger, with ties
    counting as half, computed as a rank sum. ``median_gap`` is the positive minus the negative class median.
    """
    labeled = table.withColumn("is_positive", is_positive)
    features = Features.wide(labeled.filter("is_positive IS NOT NULL"), columns)
    frequencies = Frequencies.counted(
        features.values(["is_positive"]), ["is_positive", "feature_no"]
    )
    median_gaps = (
        frequencies.quantiles({"median": 0.5})
        .groupBy("feature_no")
        .agg(
            expr(
                "max(if(is_positive, median, NULL)) - max(if(NOT is_positive, median, NULL)) AS median_gap"
            )
        )
    )
    class_counts = frequencies.frame.groupBy("feature_no", "value").agg(
        expr("sum(if(is_positive, 0, frequency)) AS frequency"),
        expr("sum(if(is_positive, frequency, 0)) AS positives"),
    )
    negative_class_ranks = Frequencies(
        frequencies.table.reworked(class_counts), ("feature_no",)
    ).ranked()
    u_statistics = negative_class_ranks.groupBy("feature_no").agg(
        expr("sum(positives) AS n_positive"),
        expr("max(n) AS n_negative"),
        expr("sum(positives * (n_before + frequency / 2)) AS wins"),
        expr("double(sum(positives)) * max(n) AS pairs"),
    )
    overlap = expr("coalesce(-try_divide(abs(wins - pairs / 2), pairs), 1) AS overlap")
    feature_stats = null_safe_join(u_statistics, median_gaps, ["feature_no"])
    ranked = (
        feature_stats.agg(
            sort_array(collect_list(struct(overlap, *feature_stats.columns))).alias(
                "all"
            )
        )
        .selectExpr("posexplode(all) AS (place, own)")
        .selectExpr(
            "own.*",
            "try_divide(own.wins, own.pairs) AS auc",
            "place + 1 AS separation_rank",
        )
    )
    return features.named(
        ranked, "n_positive", "n_negative", "auc", "median_gap", "separation_rank"
    )
