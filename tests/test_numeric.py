from __future__ import annotations

from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

import shapescan
from shapescan import Features
from shapescan.operators import comparisons, outliers, ranks, rollups
from shapescan.operators.correlations import correlations
from shapescan.operators.frequencies import Frequencies
from shapescan.operators.moments import (
    merge_summaries,
    moment_summaries,
    with_moment_statistics,
)
from shapescan.operators.numeric import (
    SPREAD_QUANTILES,
    small_group_profile,
    with_spread,
)
from shapescan.operators.shape import compare_transformations
from tests import brute_force
from tests.brute_force import describe, finite
from tests.samples import EDGE_CASE_COLUMNS
from tests.support import (
    INF,
    NAN,
    assert_fields,
    assert_same_rows,
    by,
    table,
    make_wide_table,
)


@pytest.fixture
def odd(spark):
    return make_wide_table(spark, EDGE_CASE_COLUMNS)


def make_grouped_rows(group_sizes):
    rng = np.random.default_rng(3)
    group_means = {key: index for index, key in enumerate(group_sizes)}
    rows = [
        (key, round(rng.normal(group_means[key]), 1))
        for key, size in group_sizes.items()
        for _ in range(size)
    ]
    return [*rows, *((key, NAN) for key in group_sizes)]


def test_frequency_table_statistics_match_brute_force(odd, any_size):
    features = Features.wide(odd)
    profiles = by(
        features.named(
            with_spread(Frequencies.of(features).describe(SPREAD_QUANTILES))
        ),
        "feature",
    )
    for name, values in EDGE_CASE_COLUMNS.items():
        assert_fields(profiles[name], describe(values))


@pytest.mark.parametrize(
    "operator",
    [shapescan.numeric_profile, shapescan.moments, shapescan.distribution_shape],
)
def test_operators_accept_populated_and_empty_dataframes(odd, operator):
    full_stats = by(odd.transform(operator), "feature")
    empty_stats = by(odd.limit(0).transform(operator), "feature")
    for name, values in EDGE_CASE_COLUMNS.items():
        assert_fields(full_stats[name], describe(values))
        assert_fields(empty_stats[name], describe([]))


def test_small_group_profile_matches_brute_force(odd):
    features = Features.wide(odd.withColumn("lab", lit(None).cast("int")), by=["lab"])
    profiles = by(small_group_profile(features), "feature")
    for name, values in EDGE_CASE_COLUMNS.items():
        assert_fields(profiles[name], describe(values))


def test_distribution_shape_matches_reference_values(spark):
    profile = by(
        shapescan.distribution_shape(
            make_wide_table(spark, {"x": [1, 2, 3, 4, 10], "c": [7, 7]})
        ),
        "feature",
    )
    expected = {
        "std": 3.162278,
        "skewness": 1.138420,
        "kurtosis": -0.212,
        "iqr_ratio": 0.263158,
    }
    assert_fields(
        profile["x"], {**expected, "normality_description": "differs from normal"}, 1e-6
    )
    assert_fields(
        profile["c"], {"std": 0.0, "tail_description": None, "iqr_description": None}
    )


def test_quantiles_rejects_out_of_range_probability(odd):
    with pytest.raises(ValueError, match="between 0 and 1"):
        shapescan.quantiles(odd, {"p95": 95})


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    groups=st.lists(
        st.lists(st.none() | st.integers(-999, 999).map(lambda k: k / 8), min_size=1),
        min_size=8,
    ),
    partitions=st.integers(1, 5),
)
def test_long_format_profiles_are_independent_of_partitioning(
    spark, groups, partitions
):
    rows = [(str(i), value) for i, values in enumerate(groups) for value in values]
    features = Features.long(
        table(spark, "name string, x double", rows, partitions), "name", "x"
    )
    profiles = by(shapescan.numeric_profile(features), "feature")
    for i, values in enumerate(groups):
        assert_fields(profiles[str(i)], describe(values))


def test_merged_moment_summaries_match_full_data_moments(odd):
    features = Features.wide(odd.withColumn("part", spark_partition_id()), by=["part"])
    merged_df = merge_summaries(
        moment_summaries(features.values(), features.keys), ["feature_no"]
    )
    for name, row in by(
        features.named(with_moment_statistics(merged_df)), "feature"
    ).items():
        assert_fields(row, describe(EDGE_CASE_COLUMNS[name]))


def test_rollup_distinguishes_null_keys_from_subtotals(spark):
    rows = [
        (*key, x)
        for key, x in make_grouped_rows(
            {("n", 1): 9, ("n", 2): 5, (None, 3): 4, (None, None): 0}
        )
    ]
    features = Features.wide(
        table(spark, "district string, lab long, x double", rows),
        by=["district", "lab"],
    )
    profiles = by(rollups.rollup_profile(features), "depth", "district", "lab")
    assert len(profiles) == 1 + 2 + 4
    for (depth, *key), row in profiles.items():
        assert_fields(
            row,
            describe(
                input_row[2]
                for input_row in rows
                if list(input_row[:depth]) == key[:depth]
            ),
        )


def test_rolling_windows_span_calendar_days(spark):
    start = date(2025, 1, 1)
    rows = make_grouped_rows(
        {
            start + timedelta(days): size
            for days, size in [(0, 5), (1, 3), (3, 0), (7, 4), (30, 1)]
        }
    )
    features = Features.wide(
        table(spark, "day date, x double", [*rows, (None, 1.0)]), by=["day"]
    )
    profiles = by(rollups.rolling_profile(features, "day"), "day")
    assert sorted((day - start).days for day in profiles) == [0, 1, 7, 30]
    for day, row in profiles.items():
        assert_fields(
            row,
            describe(x for input_day, x in rows if 0 <= (day - input_day).days <= 6),
        )


def test_median_change_requires_consecutive_months(spark):
    months = [None, date(2023, 12, 1), date(2024, 1, 1), date(2024, 3, 1)]
    features = Features.wide(
        table(spark, "month date, x double", zip(months, [9.0, 1.0, 3.5, 4.0])),
        by=["month"],
    )
    trend = by(rollups.monthly_trend(features, "month"), "month")
    assert [trend[month].median_change for month in months] == [None, None, 2.5, None]


def test_box_plot_whiskers_and_outlier_counts(odd):
    for name, row in by(outliers.box_plot_summary(odd), "feature").items():
        x, expected = finite(EDGE_CASE_COLUMNS[name]), describe(EDGE_CASE_COLUMNS[name])
        q1, q3, iqr = (expected[key] or 0 for key in ("q1", "q3", "iqr"))
        lower_fence = q1 - 1.5 * iqr
        upper_fence = q3 + 1.5 * iqr
        inliers = x[(x >= lower_fence - 1e-9) & (x <= upper_fence + 1e-9)]
        expected |= {
            "whisker_low": min(inliers, default=None),
            "whisker_high": max(inliers, default=None),
        }
        assert_fields(
            row,
            expected
            | {
                "n_low": (x < lower_fence - 1e-9).sum(),
                "n_high": (x > upper_fence + 1e-9).sum(),
            },
        )


def test_outlier_records_ignore_boundary_values_infinities_and_zero_iqr_columns(spark):
    columns = {
        "id": range(9),
        "a": [-4.0, 2, 2, 4, 4, 4, 6, 6, 26],
        "b": [1.0, 1, 2, 2, 3, 3, INF, None, -7],
        "flat": [0.0] * 8 + [99],
    }
    outliers_df = outliers.outlier_records(
        Features.wide(make_wide_table(spark, columns), exclude=["id"]), ["id"]
    )
    assert_same_rows(outliers_df.collect(), [(8.0, 2, ["a", "b"], 8 / 1.5)])


def test_percentile_ranks(odd, any_size):
    expected = [
        (
            name,
            value,
            int(sum(x < value)),
            int(sum(x == value)),
            50 * (np.mean(x < value) + np.mean(x <= value)),
        )
        for name, x in zip(EDGE_CASE_COLUMNS, map(finite, EDGE_CASE_COLUMNS.values()))
        for value in x
    ]
    assert_same_rows(ranks.percentile_ranks(odd).drop("feature_no").collect(), expected)


def test_normal_qq_points(odd, any_size):
    points = by(ranks.normal_qq_points(odd), "feature", "pct")
    assert len(points) == 99 * len(EDGE_CASE_COLUMNS)
    for (name, pct), row in points.items():
        x = finite(EDGE_CASE_COLUMNS[name])
        z = NormalDist().inv_cdf(pct / 100)
        observed, expected = (
            (np.percentile(x, pct), x.mean() + z * x.std()) if len(x) else (None, None)
        )
        assert_fields(row, {"z": z, "observed": observed, "expected": expected})


def test_distribution_drift_is_computed_one_vs_rest(spark, any_size):
    group_sizes = {"a": 300, "b": 40, None: 25, "c": 1, "d": 0}
    rows = [
        (lab, x, 1.0 if lab == "a" else None)
        for lab, x in make_grouped_rows(group_sizes)
    ]
    features = Features.wide(
        table(spark, "lab string, x double, only_a double", rows), by=["lab"]
    )
    drift = by(comparisons.distribution_drift(features), "feature", "lab")
    for lab in ("a", "b", None, "c"):
        group, rest = (
            finite(row[1] for row in rows if (row[0] == lab) == in_group)
            for in_group in (True, False)
        )
        expected = {
            "ks_distance": brute_force.ks_distance(group, rest),
            "mean_shift": group.mean() - rest.mean(),
        }
        assert_fields(
            drift["x", lab], {"n_group": len(group), "n_rest": len(rest), **expected}
        )
    for key in [("x", "d"), ("only_a", "a"), ("only_a", "b")]:
        assert_fields(drift[key], {"ks_distance": None, "mean_shift": None})


def test_class_separation_auc_gives_ties_half_weight(spark, any_size):
    rows = [
        (label, x, -x, 1.0, x if label else None)
        for label, x in make_grouped_rows({False: 200, True: 150, None: 20})
    ]
    labelled_df = table(
        spark,
        "label boolean, up double, down double, flat double, lopsided double",
        rows,
    )
    results = by(
        comparisons.class_separation(
            labelled_df, col("label"), ["lopsided", "flat", "up", "down"]
        ),
        "feature",
    )
    negative, positive = (
        finite(row[1] for row in rows if row[0] is label) for label in (False, True)
    )
    auc = (np.sign(positive[:, None] - negative).mean() + 1) / 2
    median_gap = np.median(positive) - np.median(negative)
    assert_fields(results["up"], {"n_positive": 150, "n_negative": 200})
    assert_fields(
        results["up"], {"auc": auc, "median_gap": median_gap, "separation_rank": 1}
    )
    assert_fields(results["down"], {"auc": 1 - auc, "separation_rank": 2})
    assert_fields(results["flat"], {"auc": 0.5, "separation_rank": 3})
    assert_fields(
        results["lopsided"],
        {"n_negative": 0, "auc": None, "median_gap": None, "separation_rank": 4},
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)) + [0, 1e6, 5],
        columns=list("abc"),
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf["rare"] = [*rng.normal(size=20), INF, *[NAN] * 179]
    pdf["flat_where_rare"] = [*[0.1] * 20, *rng.normal(size=180)]
    pdf["far_where_rare"] = [*rng.normal(1e7, size=20), *rng.normal(size=180)]
    pdf["once"] = [1.0, *[NAN] * 199]
    pairs = by(
        correlations(make_wide_table(spark, pdf.to_dict("list"))),
        "feature_a",
        "feature_b",
    )
    assert len(pairs) == 21
    for pair, row in pairs.items():
        complete_pdf = pdf[list(pair)].replace(INF, NAN).dropna()
        covariance = np.cov(complete_pdf.T)[0, 1] if len(complete_pdf) > 1 else None
        correlation = (
            np.corrcoef(complete_pdf.T)[0, 1]
            if complete_pdf.nunique().min() > 1
            else None
        )
        assert_fields(
            row,
            {
                "n": len(complete_pdf),
                "covariance": covariance,
                "correlation": correlation,
            },
        )


def test_compare_transformations_selects_least_skewed(spark):
    z_scores = np.random.default_rng(5).normal(size=300)
    columns = {
        "log": [*np.exp(z_scores), 0, -1],
        "sqrt": (z_scores + 4) ** 2,
        "identity": [1, 4],
        "none": [2, 2],
    }
    results = by(
        compare_transformations(make_wide_table(spark, columns)),
        "feature",
        "transformation",
    )
    best_by_feature = {
        feature: transformation
        for (feature, transformation), row in results.items()
        if row.is_best
    }
    assert best_by_feature == {"log": "log", "sqrt": "sqrt", "identity": "identity"}
    assert sum(bool(row.is_best) for row in results.values()) == 3
    assert_fields(results["log", "log"], describe(z_scores))
    assert_fields(
        results["none", "sqrt"],
        {"n": 2, "skewness": None, "normality_description": None, "is_best": None},
    )
