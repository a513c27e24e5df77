from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from itertools import zip_longest

import pytest

import shapescan
from tests.brute_force import describe
from tests.support import assert_fields, assert_same_rows, by, optional, table

SCHEMA = "`odd text` string, name string, alias string, flag boolean, day date, moment timestamp_ntz, nothing string"
COLUMNS = {
    "odd text": [
        "b",
        "B",
        "é",
        "é",
        "Я",
        "a",
        "10",
        "9",
        "",
        " ",
        "～",
        "\U0001f600",
        "b",
        "B",
    ],
    "name": ["UNKNOWN"] * 60 + [f"P{i * 37 % 101}" for i in range(130)],
    "alias": [f"A{i * 13 % 97}" for i in range(150)],
    "flag": [True, False, True],
    "day": [date(2024, 1, 31), date(1999, 12, 1)],
    "moment": [datetime(2024, 3, 10, 2, 30), datetime(2024, 1, 31, 8, 5, 0, 120000)],
    "nothing": [],
}


@pytest.fixture
def register(spark):
    return table(spark, SCHEMA, zip_longest(*COLUMNS.values()))


def shown(category):
    if isinstance(category, datetime):
        return category.isoformat(" ", "microseconds")
    return str(category).lower() if isinstance(category, bool) else str(category)


def codes(name):
    return {category: code for code, category in enumerate(sorted(set(COLUMNS[name])))}


def sorted_value_counts(values):
    return sorted(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))


def code_statistics(name, values):
    stats = describe(codes(name)[value] for value in values)
    expected = {f"{key}_code": value for key, value in stats.items()}
    expected |= {
        "n": len(values),
        "n_categories": len(set(values)),
        "mode_count": stats["mode_count"],
    }
    return optional(expected) | {
        "mode": shown(sorted_value_counts(values)[0][0]) if values else None
    }


def test_categories_are_sorted_by_native_type(register, any_size):
    expected = [
        (name, code, shown(category))
        for name in COLUMNS
        for category, code in codes(name).items()
    ]
    assert_same_rows(
        shapescan.category_dictionary(register)
        .select("feature", "code", "category")
        .collect(),
        expected,
    )
    distinct_rows = shapescan.distinct_categories(register).collect()
    assert [row.category for row in distinct_rows] == [entry[2] for entry in expected]


def test_value_counts_break_ties_by_ascending_category(register, any_size):
    expected = [
        (name, rank, shown(category), count, count / len(values))
        for name, values in COLUMNS.items()
        for rank, (category, count) in enumerate(sorted_value_counts(values), 1)
    ]
    assert_same_rows(
        shapescan.value_counts(register).drop("feature_no").collect(), expected
    )


def test_profile_lists_categories_in_code_order(register, any_size):
    profiles = by(shapescan.categorical_profile(register), "feature")
    for name, values in COLUMNS.items():
        arrays = {
            "categories": list(map(shown, codes(name))),
            "category_counts": list(map(values.count, codes(name))),
        }
        assert_fields(profiles[name], code_statistics(name, values) | arrays)


def test_mode_breaks_ties_by_smallest_category(register):
    modes = by(shapescan.categorical_mode(register), "feature")
    for name, values in COLUMNS.items():
        assert_fields(modes[name], code_statistics(name, values))


def test_groups_share_one_dictionary(spark, any_size):
    rows = [
        ([1, 1, 2, None][i % 4], name) for i, name in enumerate(COLUMNS["name"])
    ] + [(3, None)]
    statistics = by(
        shapescan.code_statistics(
            table(spark, "lab long, name string", rows), by=["lab"]
        ),
        "lab",
    )
    for lab in (1, 2, 3, None):
        assert_fields(
            statistics[lab],
            code_statistics(
                "name", [name for key, name in rows if key == lab and name]
            ),
        )


def test_ordinal_encoding_preserves_rows_and_nulls(register, any_size):
    rows = zip_longest(*COLUMNS.values())
    expected = [
        (*row, *(codes(name).get(value) for name, value in zip(COLUMNS, row)))
        for row in rows
    ]
    assert_same_rows(shapescan.ordinal_encode(register).collect(), expected)


def test_profiles_binary_diagnosis_column(spark):
    profile = shapescan.categorical_profile(
        table(spark, "diagnosis string", zip("M" * 212 + "B" * 357))
    ).first()
    expected = {
        "categories": ["B", "M"],
        "category_counts": [357, 212],
        "mode": "B",
        "q50_code": 0.0,
        "q75_code": 1.0,
    }
    assert_fields(
        profile, {**expected, "mean_code": 0.372583, "variance_code": 0.234177}, 1e-6
    )


def test_empty_input_and_no_categorical_columns(register, spark):
    assert {
        (row.n, row.mode)
        for row in shapescan.code_statistics(register.limit(0)).collect()
    } == {(0, None)}
    assert shapescan.value_counts(spark.range(3)).collect() == []
