from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from shapescan import (
    Features,
    drop_missing,
    profile_tables,
    table_overview,
    table_shape,
    unpivot_features,
)
from shapescan.operators import columns
from shapescan.operators.overview import missing_value_patterns
from tests.support import INF, NAN, assert_fields, assert_same_rows, by, table

SCHEMA = "id long, `a.b` double, mass decimal(5,1), text string, flag boolean, day date, tags array<string>"
ROWS = [
    (1, NAN, Decimal("1.5"), "", True, date(2024, 1, 1), []),
    (2, INF, None, None, None, None, None),
    (3, -0.0, Decimal("2.5"), "NA", False, date(2023, 1, 1), ["x"]),
]


@pytest.fixture
def mixed(spark):
    return table(spark, SCHEMA, ROWS)


def test_selects_excludes_and_renames_columns(mixed):
    assert columns.select_numeric(mixed).columns == ["id", "a.b", "mass"]
    assert columns.select_categorical(mixed).columns == ["text", "flag", "day"]
    assert columns.select_columns(mixed, ["day", "a.b"]).columns == ["day", "a.b"]
    assert columns.exclude_columns(mixed, ["a.b", "tags"]).columns == [
        "id",
        "mass",
        "text",
        "flag",
        "day",
    ]
    assert columns.name_columns(mixed, "abcdefg").columns == list("abcdefg")


def test_rejects_invalid_column_names_and_types(mixed):
    with pytest.raises(ValueError, match="Unknown columns"):
        columns.exclude_columns(mixed, ["ID2"])
    with pytest.raises(TypeError, match="not numeric"):
        Features.wide(mixed, ["tags"])
    with pytest.raises(ValueError, match="different names"):
        columns.name_columns(mixed, ["a", "b"])
    with pytest.raises(ValueError, match="Rename"):
        unpivot_features(mixed.withColumnRenamed("text", "mode"), carry=["mode"])


def test_drop_missing_keeps_other_values_of_same_record(mixed):
    non_missing_df = drop_missing(
        unpivot_features(Features.wide(mixed, exclude=["id"]), carry=["id"])
    )
    expected = [
        ("mass", 2, 1, 1.5),
        ("a.b", 1, 2, INF),
        ("a.b", 1, 3, -0.0),
        ("mass", 2, 3, 2.5),
    ]
    assert_same_rows(non_missing_df.collect(), expected)


def test_overview_counts_only_null_and_nan_as_missing(mixed):
    assert tuple(table_shape(mixed, exclude=["id"]).first()) == (3, 2)
    overview = by(table_overview(mixed), "feature")
    assert [overview[name].n_missing for name in mixed.columns] == [0, 1, 1, 1, 1, 1, 1]
    assert tuple(overview["tags"]) == ("tags", 7, "other", 1, 3, 1)
    assert {
        (row.n_rows, row.n_missing) for row in table_overview(mixed.limit(0)).collect()
    } == {(0, 0)}


def test_missing_value_patterns(mixed):
    patterns = missing_value_patterns(
        mixed.union(mixed.filter("id = 3")), ["a.b", "mass", "text"]
    )
    assert_same_rows(
        patterns.collect(),
        [("", 0, 2, 0.5), ("a.b", 1, 1, 0.25), ("mass,text", 2, 1, 0.25)],
    )


def test_profiles_multiple_tables_with_different_schemas(mixed):
    tables = {
        "mixed": mixed,
        "numbers": mixed.select("id"),
        "empty": mixed.select("text", "mass").limit(0),
    }
    profiles = by(profile_tables(tables), "table_name", "feature")
    assert len(profiles) == 9
    assert_fields(
        profiles["mixed", "day"],
        {"kind": "categorical", "n": 2, "mode": 0.0, "mean": 0.5},
    )
    assert_fields(
        profiles["numbers", "id"],
        {"kind": "numeric", "n_distinct": 3, "variance": 1.0, "q25": 1.5},
    )
    assert_fields(profiles["empty", "text"], {"n": 0, "n_distinct": 0, "median": None})
