from __future__ import annotations

import numpy as np
import pytest

from shapescan import Features, annotated_histogram, histogram
from tests.brute_force import describe, finite
from tests.samples import EDGE_CASE_COLUMNS
from tests.support import assert_fields, by, table, make_wide_table


def assert_equals_numpy(result, columns, bins):
    assert len(result) == bins * len(columns)
    for name, values in columns.items():
        counts, edges = np.histogram(finite(values), bins)
        rows = [result[name, bin_index] for bin_index in range(bins)]
        assert [(row.bin_lower, row.bin_upper, row.frequency) for row in rows] == list(
            zip(edges, edges[1:], counts)
        )


@pytest.mark.parametrize("bins", [1, 10, 30])
def test_edges_and_counts_equal_numpy_exactly(spark, bins):
    assert_equals_numpy(
        by(
            histogram(make_wide_table(spark, EDGE_CASE_COLUMNS), bins), "feature", "bin"
        ),
        EDGE_CASE_COLUMNS,
        bins,
    )


def test_many_features_in_long_format(spark, any_size):
    columns = EDGE_CASE_COLUMNS | {f"trial {i}": [i / 7] for i in range(60)}
    rows = [(name, value) for name, values in columns.items() for value in values]
    result = histogram(
        Features.long(table(spark, "feature string, value double", rows))
    )
    assert_equals_numpy(by(result, "feature", "bin"), columns, 30)


def test_annotations_are_computed_from_raw_values(spark, any_size):
    result = by(
        annotated_histogram(make_wide_table(spark, EDGE_CASE_COLUMNS)), "feature", "bin"
    )
    assert_equals_numpy(result, EDGE_CASE_COLUMNS, 30)
    for name, values in EDGE_CASE_COLUMNS.items():
        assert_fields(result[name, 17], describe(values))


def test_groups_share_bin_edges_per_feature(spark):
    rows = [("B", 0.0), ("B", 1.0), ("B", 3.0), (None, 4.0), ("M", None)]
    features = Features.wide(table(spark, "label string, x double", rows), by=["label"])
    result = by(histogram(features, 2), "label", "bin")
    assert {
        key: (row.bin_upper, row.frequency, row.share) for key, row in result.items()
    } == {
        ("B", 0): (2.0, 2, 2 / 3),
        ("B", 1): (4.0, 1, 1 / 3),
        (None, 0): (2.0, 0, 0.0),
        (None, 1): (4.0, 1, 1.0),
        ("M", 0): (2.0, 0, None),
        ("M", 1): (4.0, 0, None),
    }


def test_all_values_are_counted_when_bin_width_is_below_float_precision(spark):
    nonempty_bins = (
        histogram(make_wide_table(spark, {"x": [1e16, 1e16 + 2, 1e16 + 4]}))
        .filter("frequency > 0")
        .collect()
    )
    assert sorted((row.bin_lower, row.frequency) for row in nonempty_bins) == [
        (1e16, 1),
        (1e16 + 2, 1),
        (1e16 + 4, 1),
    ]
