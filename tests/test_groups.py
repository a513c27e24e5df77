"""Tests for grouping columns with conflicting names or special characters."""

from __future__ import annotations

import pytest

import shapescan
from shapescan import Features
from shapescan.operators.outliers import outlier_records
from tests.support import assert_same_rows, table

ROWS = [
    (i, "ab"[i % 2], float(i * i % 17) + 900 * (i == 4), "xyz"[i % 3])
    for i in range(30)
]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, by: shapescan.numeric_profile(Features.wide(df, ["x"], by=by)),
        lambda df, by: shapescan.histogram(Features.long(df, "text", "x", by=by)),
        lambda df, by: shapescan.distribution_summary(
            shapescan.distribution_report(Features.wide(df, by=by))
        ),
        lambda df, by: shapescan.capped_sample(
            Features.wide(df, ["x"], by=by), "id", cap=4
        ),
        lambda df, by: outlier_records(Features.wide(df, ["x"], by=by), ["id"]),
        lambda df, by: shapescan.code_statistics(df, by=by),
    ],
)
def test_grouping_supports_arbitrary_column_names(spark, operator):
    df = table(spark, "id long, plain string, x double, text string", ROWS)
    expected = operator(df, ["plain"]).collect()
    for name in ("category", "lab `no.` 1"):
        result = operator(df.withColumnRenamed("plain", name), [name])
        assert result.columns[0] == name
        assert_same_rows(result.collect(), expected)


def test_grouping_column_is_prefixed_on_statistic_name_collision(spark):
    df = table(spark, "id long, mean string, x double, text string", ROWS)
    profile = shapescan.numeric_profile(Features.wide(df, ["id"], by=["mean"]))
    assert_same_rows(
        profile.select("by_mean", "mean").collect(), [("a", 14.0), ("b", 15.0)]
    )


def test_ordinal_encode_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="already has"):
        shapescan.ordinal_encode(
            table(spark, "side string, side_code int", [("left", 1)])
        )
