from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from shapescan import Features
from shapescan.operators import sketches
from shapescan.operators.bootstrap import bootstrap_shape_intervals
from shapescan.operators.clipping import sigma_clipped_profile
from shapescan.operators.density import density_curves
from tests import brute_force, expectations
from tests.samples import EDGE_CASE_COLUMNS
from tests.support import NAN, assert_fields, by, table, make_wide_table

COLUMNS_WITH_OUTLIER = EDGE_CASE_COLUMNS | {"wild": [*EDGE_CASE_COLUMNS["normal"], 1e9]}


def test_approx_quantiles_are_within_rank_error(spark):
    columns = EDGE_CASE_COLUMNS | {
        "long": np.random.default_rng(1).lognormal(size=30_000)
    }
    expectations.check_approx_quantiles(
        sketches.approx_quantiles(make_wide_table(spark, columns)), columns
    )


def test_distinct_counts_compare_numbers_by_value_and_strings_verbatim(spark):
    rows = [
        (i, [0.0, -0.0, NAN, 1.0][i % 4], ["", " ", None][i % 3], None, [i])
        for i in range(30_000)
    ]
    estimated = sketches.approx_distinct_counts(
        table(spark, "id long, x double, t string, e date, a array<int>", rows)
    )
    counts = {
        row.feature: (row.n, row.distinct_estimate) for row in estimated.collect()
    }
    assert counts == {
        "id": (30_000, pytest.approx(30_000, rel=0.03)),
        "x": (22_500, 2),
        "t": (20_000, 2),
        "e": (0, 0),
    }
    assert counts["id"][1] <= 30_000


def test_finds_frequent_categories_in_high_cardinality_column(spark):
    texts = (
        ["UNKNOWN"] * 9000
        + [""] * 400
        + ["borderline"] * 190
        + [f"P{i}" for i in range(30_410)]
    )
    rows = [(text, None) for text in [*texts, *[None] * 20_000]]
    actual = by(
        sketches.approx_frequent_categories(
            table(spark, "patient string, empty string", rows)
        ),
        "category",
    )
    assert set(actual) == {"UNKNOWN", ""}
    for category, row in actual.items():
        assert row.n == 40_000 and row.frequency_estimate == pytest.approx(
            Counter(texts)[category], abs=100
        )


def test_merged_sketches_are_within_rank_error(spark):
    values = np.random.default_rng(2).normal(np.arange(40_000) % 20, 1)
    features = Features.wide(
        table(spark, "day int, x double", zip(np.arange(40_000) % 20, values)),
        by=["day"],
    )
    summaries = sketches.quantile_summaries(features)
    assert summaries.selectExpr("max(length(sketch))").first()[0] < 16_000
    merged = sketches.merge_quantile_summaries(summaries, ["feature"]).first()
    assert (merged.n, merged.minimum, merged.maximum) == (
        40_000,
        values.min(),
        values.max(),
    )
    for p, estimate in [(0.25, merged.q1), (0.5, merged.median), (0.75, merged.q3)]:
        assert brute_force.is_within_rank_error(estimate, values, p, 0.02)


def test_density_curves(spark):
    expectations.check_density_curves(
        density_curves(make_wide_table(spark, COLUMNS_WITH_OUTLIER)),
        COLUMNS_WITH_OUTLIER,
    )


def test_bootstrap_intervals(spark, any_size):
    intervals = bootstrap_shape_intervals(make_wide_table(spark, COLUMNS_WITH_OUTLIER))
    expectations.check_bootstrap(intervals, COLUMNS_WITH_OUTLIER, resamples=5000)


def test_sigma_clipping_iterates_until_convergence(spark, any_size):
    columns = COLUMNS_WITH_OUTLIER | {
        "nested": [*EDGE_CASE_COLUMNS["normal"][:80], 30.0, 300.0, -3000.0],
        "on_the_limit": [0.0] * 9 + [10.0],
    }
    clipped = by(sigma_clipped_profile(make_wide_table(spark, columns)), "feature")
    assert clipped["nested"].n_rounds >= 3 and clipped["on_the_limit"].n_kept == 10
    for name, values in columns.items():
        assert_fields(clipped[name], brute_force.sigma_clip(values))
