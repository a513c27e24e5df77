from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from shapescan.functions import labels
from shapescan.functions.digits import (
    format_fixed_point,
    format_percentage,
    round_significant_sql,
)
from shapescan.functions.fields import MISSING_MARKERS, classify_field
from shapescan.functions.normal import upper_tail_probability, with_normal_quantile
from tests.support import table


def evaluate(spark, column, values, data_type="double"):
    df = table(spark, f"i int, x {data_type}", enumerate(values))
    return [result for _, result in sorted(df.select("i", column).collect())]


def test_skewness_labels_at_thresholds(spark):
    assert evaluate(
        spark, labels.classify_skewness(col("x")), [-0.5, 0.499, 0.5, 0.501, None]
    ) == [
        "left tail longer (negative skewness)",
        "symmetric",
        "left tail longer (negative skewness)",
        "right tail longer (positive skewness)",
        None,
    ]


def test_iqr_ratio_labels_at_thresholds(spark):
    assert evaluate(
        spark, labels.classify_iqr_ratio(col("x")), [0.3, 0.5, 0.5000000000000001, None]
    ) == [
        "small (less than 30% of interquartile range)",
        "medium (30-50% of interquartile range)",
        "large (more than 50% of interquartile range)",
        None,
    ]


def test_normality_labels_at_thresholds(spark):
    moments = [[0.0, 0.0], [0.0, -0.5], [1.0, 0.0], [None, 0.0]]
    assert evaluate(
        spark,
        labels.classify_normality(col("x")[0], col("x")[1]),
        moments,
        "array<double>",
    ) == [
        "close to normal",
        "moderately similar to normal",
        "differs from normal",
        None,
    ]


def test_verdict_and_conclusion(spark):
    label_pair = array(labels.verdict(col("x")), labels.conclusion(col("x")))
    assert evaluate(spark, label_pair, [True, False, None], "boolean") == [
        ["Yes", "Distribution does NOT differ from normal (p > 0.05)"],
        ["No", "Distribution DIFFERS from normal (p ≤ 0.05)"],
        [None, None],
    ]


@pytest.mark.parametrize("places", [2, 3, 6])
def test_fixed_point_formatting_matches_python(spark, places):
    ties = [(k + 0.5) / 10**places for k in range(-300, 300)]
    numbers = [
        0.125,
        2.675,
        -1e-9,
        0.0,
        1234567.891,
        *ties,
        *np.random.default_rng(1).normal(0, 9, 200).tolist(),
    ]
    formatted = evaluate(spark, format_fixed_point(col("x"), places), [*numbers, None])
    assert formatted == [*(f"{number:.{places}f}" for number in numbers), None]


def test_percentage_formatting_matches_python(spark):
    ratios = [0.415, 1.0, 0.0, *(k / 20_000 for k in range(8000, 8400))]
    assert evaluate(spark, format_percentage(col("x")), [*ratios, None]) == [
        *(f"{ratio:.2%}" for ratio in ratios),
        None,
    ]


def test_significant_digits_match_python_formatting(spark):
    rng = np.random.default_rng(2)
    four_digit_values = [
        float(f"{digits}e{power}")
        for digits in (1000, 1234, 9999)
        for power in range(-320, 305, 7)
    ]
    neighbours = [
        math.nextafter(10.0**power, direction)
        for power in range(-9, 9)
        for direction in (0, math.inf)
    ]
    numbers = [
        0.0,
        -17.99,
        5e-324,
        math.inf,
        *four_digit_values,
        *neighbours,
        *rng.lognormal(0, 9, 200).tolist(),
    ]
    rounded = table(spark, "x double", zip(numbers)).selectExpr(
        "x", f"{round_significant_sql('x', 4)} AS rounded"
    )
    assert all(
        (row.rounded == row.x) == (float(f"{row.x:.3e}") == row.x)
        for row in rounded.collect()
    )


def test_normal_quantile_in_all_three_ranges(spark):
    probabilities = [1e-15, 1e-12, 1e-6, 0.074, 0.076, 0.3, 0.5, 0.93, 1 - 1e-13]
    for p, z in with_normal_quantile(
        table(spark, "p double", zip(probabilities)), "z", col("p")
    ).collect():
        assert z == pytest.approx(NormalDist().inv_cdf(p), abs=1e-14)


def test_normal_upper_tail(spark):
    points = [-1e200, *np.linspace(-39, 39, 313).tolist(), 1e200]
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in points]
    assert evaluate(spark, upper_tail_probability("x"), points) == pytest.approx(
        expected, rel=0, abs=1e-15
    )


def test_field_classification(spark):
    # Synthetic field values, most of them deliberately non-numeric.
    classes = {
        "missing": [None, *MISSING_MARKERS],
        "integer": [
            "7",
            " -0 ",
            "+12",
            "9223372036854775807",
            "000000000000000000000001",
        ],
        "number": ["5.", ".5", "1e3", " -1.5E-03 ", "9223372036854775808", "1e-999"],
        "text": [
            " ",
            " NA",
            "na",
            ".",
            "1e",
            "1e999",
            "inf",
            "1d",
            "0x1p3",
            "1 2",
            "\t1",
            "1\n",
            "１２",
            "1_0",
        ],
    }
    texts = [text for group in classes.values() for text in group]
    assert len(MISSING_MARKERS) == 19
    assert evaluate(spark, classify_field(col("x")), texts, "string") == [
        name for name, group in classes.items() for _ in group
    ]
