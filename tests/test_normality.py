from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

import shapescan
from shapescan import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.operators.normality import label_agreement
from shapescan.operators.sampling import (
    DIGEST_COLUMNS,
    sample_frequencies,
    digest_sample,
    with_digest,
)
from shapescan.plans.staging import stage
from tests import brute_force
from tests.brute_force import describe, finite
from tests.samples import EDGE_CASE_COLUMNS
from tests.support import NAN, assert_fields, by, table, make_wide_table

# The body weights that Shapiro and Wilk (1965) use as their first example.
WEIGHTS = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]


def make_long_features(spark, columns):
    rows = [
        (name, float(value) if value is not None else None)
        for name, values in columns.items()
        for value in values
    ]
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    return Features.long(
        table(spark, "id long, feature string, value double", rows_with_ids)
    )


def test_shapiro_wilk_matches_reference_values_across_sample_sizes(spark):
    columns = {
        "3": [1, 2, 4],
        "even": [1.1, 1.2, 1.3],
        "5": [1, 2, 3, 4, 10],
        "11": WEIGHTS,
        "20": range(1, 21),
    }
    columns["rescaled"] = [1e6 - weight / 100 for weight in WEIGHTS]
    expected = {
        "3": (0.964286, 0.636887),
        "even": (1, 1),
        "5": (0.835788, 0.153613),
        "11": (0.788815, 0.006704),
    }
    expected |= {"20": (0.960375, 0.551372), "rescaled": expected["11"]}
    for name, row in by(
        shapescan.shapiro_wilk(make_long_features(spark, columns), "id"), "feature"
    ).items():
        assert (row.statistic, row.p_value) == pytest.approx(expected[name], abs=1e-6)


def test_shapiro_wilk_handles_edge_cases(spark, any_size):
    columns = EDGE_CASE_COLUMNS | {
        f"size {n}": np.random.default_rng(n).normal(size=n) for n in range(3, 14)
    }
    results = by(
        shapescan.shapiro_wilk(make_long_features(spark, columns), "id"), "feature"
    )
    for name, values in columns.items():
        assert_fields(
            results[name],
            {"n": len(finite(values)), **brute_force.shapiro_wilk(values)},
        )


def test_label_agreement_counts_only_testable_groups(spark, any_size):
    specimens = {
        1: EDGE_CASE_COLUMNS["normal"],
        2: EDGE_CASE_COLUMNS["skewed with.gaps"],
        3: [1.0, 2.0, 4.0],
        None: [1.0, 2.0],
    }
    specimens[5] = EDGE_CASE_COLUMNS["constant"]
    rows = [
        (specimen, i, x, None)
        for specimen, values in specimens.items()
        for i, x in enumerate(values)
    ]
    duplicated_df = table(
        spark, "specimen long, id long, x double, empty double", rows + rows[::2]
    )
    agreement_df = label_agreement(
        Features.wide(duplicated_df, ["x", "empty"], by=["specimen"]), "id"
    )
    counts = {
        key: tuple(row[3:])
        for key, row in by(agreement_df, "feature", "normality_description").items()
    }
    assert counts.pop(("x", "close to normal")) == (1, 1, 1.0)
    assert counts.pop(("x", "differs from normal")) == (2, 1, 0.5)
    assert list(counts.values()) == [(0, 0, None)] * 4


def test_p_value_is_null_above_calibrated_sample_size(spark):
    columns = {str(n): np.random.default_rng(n).normal(size=n) for n in (5000, 5001)}
    results = by(
        shapescan.shapiro_wilk(make_long_features(spark, columns), "id"), "feature"
    )
    assert results["5001"].p_value is None
    for name, values in columns.items():
        assert_fields(results[name], brute_force.shapiro_wilk(values))
    with pytest.raises(ValueError, match="calibrated"):
        shapescan.normality_test(spark.range(3), "id", cap=5001)


def test_sample_is_reproducible_from_ids(spark, any_size):
    df = make_wide_table(spark, {"id": range(240), **EDGE_CASE_COLUMNS}).withColumn(
        "id", expr("bigint(id)")
    )
    results = by(shapescan.normality_test(df, "id", cap=25), "feature")
    for name, values in EDGE_CASE_COLUMNS.items():
        sample = brute_force.sample_by_hash(dict(enumerate(values)), 25)
        expected_counts = {"n": len(finite(values)), "n_tested": len(sample)}
        assert_fields(results[name], expected_counts | brute_force.shapiro_wilk(sample))


def test_digest_threshold_increases_when_sample_is_too_small(spark):
    high_digest_df = with_digest(spark.range(2000), "id").filter("digest >= '8'")
    sample = digest_sample(
        Features.wide(high_digest_df, ["id"]).values(DIGEST_COLUMNS),
        ["feature_no"],
        cap=10,
    )
    expected = brute_force.sample_by_hash(
        {row.id: row.id for row in high_digest_df.collect()}, 10
    )
    assert sorted(row.value for row in sample.frame.collect()) == sorted(expected)


@pytest.mark.parametrize("id_column", ["id", None])
def test_capped_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, id_column
):
    rows = [(i, float(i % 10), float(i) if i < 700 else NAN) for i in range(6000)] + [
        (-1, 99.0, None)
    ] * 3000

    def collect_sample(input_rows, n_partitions):
        features = Features.wide(
            table(spark, "id long, x double, few double", input_rows, n_partitions),
            exclude=["id"],
        )
        return shapescan.capped_sample(features, id_column, cap=1500).collect()

    sample = collect_sample(rows, 2)
    assert Counter(sample) == Counter(collect_sample(rows[::-1], 5))
    assert sorted(row.value for row in sample if row.feature == "few") == list(
        range(700)
    )
    x_sample = [row for row in sample if row.feature == "x"]
    assert len(x_sample) == 1500
    assert (
        brute_force.ks_distance(
            finite(row.value for row in x_sample), finite(row[1] for row in rows)
        )
        < 0.04
    )
    assert id_column is None or not Counter(
        (row.id, row.value) for row in x_sample
    ) - Counter(row[:2] for row in rows)


def test_frequencies_are_sampled_without_replacement(spark):
    counts_df = spark.range(600).selectExpr(
        "id", "inline(array((0D, 30L), (1D, 70L))) AS (value, frequency)"
    )
    sample_df = sample_frequencies(Frequencies(stage(counts_df), ("id",)), cap=40).frame
    zero_counts = np.array(
        [
            row[1]
            for row in sample_df.groupBy("id")
            .agg(expr("sum(frequency * (1 - value))"))
            .collect()
        ]
    )
    assert zero_counts.mean() == pytest.approx(12, abs=0.35)
    assert zero_counts.var() == pytest.approx(40 * 0.3 * 0.7 * 60 / 99, rel=0.2)


def test_sampling_does_not_explode_large_frequencies_into_rows(spark):
    counts_df = table(
        spark,
        "key int, value double, frequency long",
        [(1, 0.0, 10**12), (1, 1.0, 3 * 10**12)],
    )
    sample_df = sample_frequencies(Frequencies(stage(counts_df), ("key",))).frame
    n, n_ones = sample_df.selectExpr("sum(frequency)", "sum(frequency * value)").first()
    assert n == 5000 and n_ones == pytest.approx(3750, abs=120)


def test_report_profiles_all_values_and_caps_normality_sample(spark, any_size):
    report = by(
        shapescan.distribution_report(
            make_wide_table(spark, EDGE_CASE_COLUMNS), cap=120
        ),
        "feature",
    )
    for name, values in EDGE_CASE_COLUMNS.items():
        n = len(finite(values))
        expected_normality = brute_force.shapiro_wilk(values) if n <= 120 else {}
        assert_fields(
            report[name],
            {**describe(values), **expected_normality, "n_tested": min(n, 120)},
        )
    assert [
        report[name].verdict for name in ("normal", "skewed with.gaps", "constant")
    ] == ["Yes", "No", None]


def test_report_statistics_are_formatted_as_strings(spark):
    report_df = shapescan.distribution_report(
        make_wide_table(spark, {"x": [1, 2, 3, 4, 10], "flat": [1, 1, 1]})
    )
    assert sorted(map(tuple, shapescan.distribution_summary(report_df).collect())) == [
        ("flat", 2, 3, None, None, None, None, None),
        ("x", 1, 5, "1.138", "-0.212", "26.32%", "0.153613", "Yes"),
    ]
    expected = {
        "mean": "4.0000",
        "std": "3.1623",
        "iqr_ratio": "26.32%",
        "statistic": "0.835788",
    }
    assert_fields(by(shapescan.format_statistics(report_df), "feature")["x"], expected)


def test_full_data_normality_matches_brute_force(spark, any_size):
    results = by(
        shapescan.full_data_normality(make_wide_table(spark, EDGE_CASE_COLUMNS)),
        "feature",
    )
    for name, values in EDGE_CASE_COLUMNS.items():
        assert_fields(results[name], brute_force.full_data_normality(values))
