"""Test that column-wise counting produces the same frequency table and reduces shuffle size in the jobs that use it."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from shapescan import Features
from shapescan.jobs.reports import export_group_summaries
from shapescan.operators.columnwise import stage_columnar
from shapescan.operators.frequencies import Frequencies
from shapescan.operators.rollups import monthly_trend, rollup_profile
from tests.brute_force import describe
from tests.support import (
    INF,
    NAN,
    assert_fields,
    assert_same_rows,
    by,
    get_physical_plan,
    session_settings,
    shuffled_rows,
    table,
)

N_RECORDS, N_FEATURES = 1600, 8

EDGE_CASE_SCHEMA = (
    "`the lab` string, x double, `y.z` int, price decimal(5, 1), never double"
)
EDGE_CASE_ROWS = [
    ("a", 1.5, 1, Decimal("2.5"), None),
    ("a", 1.5, 1, Decimal("2.5"), None),
    ("a", -0.0, None, None, NAN),
    ("a", 0.0, 7, None, None),
    ("", NAN, None, None, INF),
    (None, -INF, 2, Decimal("0.1"), None),
    (None, 4.0, 2, None, None),
]


@pytest.fixture
def records(spark):
    """Create four groups with 25 distinct values per feature, in 16 partitions that each contain no duplicates."""
    feature_exprs = (f"double(id % 25 + {i}) AS x{i}" for i in range(N_FEATURES))
    return spark.range(N_RECORDS, numPartitions=16).selectExpr(
        "id % 4 AS lab", *feature_exprs
    )


def assert_same_counts(features: Features) -> None:
    actual_df, expected_df = (
        Frequencies.of(source).frame for source in (stage_columnar(features), features)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df.collect(), expected_df.collect(), tolerance=0)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("groups", [["the lab"], []], ids=["grouped", "ungrouped"])
def test_counts_match_with_null_keys_missing_values_and_duplicates(spark, rows, groups):
    assert_same_counts(Features.wide(table(spark, EDGE_CASE_SCHEMA, rows), by=groups))


def test_counts_match_for_any_feature_selection(spark):
    df = table(spark, EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)
    assert_same_counts(Features.long(df, "the lab", "x"))
    for columns in ([], ["x"], ["x", "price", "x"]):
        assert_same_counts(Features.wide(df, columns, by=["the lab"]))


def test_counts_match_when_wide_table_columns_share_scans(spark):
    df = spark.range(6).selectExpr(
        "id % 2 AS lab", *(f"id * {i} AS x{i}" for i in range(131))
    )
    assert_same_counts(Features.wide(df, by=["lab"]))


@pytest.mark.parametrize(("n_partitions", "n_scans"), [(4, 10), (60, 30)])
def test_scan_count_scales_with_input_partitions(spark, n_partitions, n_scans):
    df = spark.range(600, numPartitions=n_partitions).selectExpr(
        *(f"id + {i} AS x{i}" for i in range(30))
    )
    assert (
        get_physical_plan(stage_columnar(Features.wide(df)).values()).count(
            ") Scan parquet"
        )
        == n_scans
    )


@pytest.mark.parametrize("n_partitions", [1, 32])
def test_task_input_is_bounded_by_column_and_partition_size(spark, n_partitions):
    feature_exprs = (f"id + {i} AS x{i}" for i in range(N_FEATURES))
    df = spark.range(N_RECORDS, numPartitions=n_partitions).selectExpr(
        "1 AS lab", *feature_exprs
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        values_df = stage_columnar(Features.wide(df, by=["lab"])).values()
        partition_sizes = (
            values_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) <= N_RECORDS * N_FEATURES / max(
        N_FEATURES, n_partitions
    )


def test_group_summaries_preaggregate_before_shuffle(records, tmp_path):
    with shuffled_rows() as shuffle_row_counts:
        report = export_group_summaries(
            Features.wide(records, by=["lab"]), str(tmp_path)
        )
    assert max(shuffle_row_counts) <= N_RECORDS * N_FEATURES / 4
    assert [row.n for row in report.collect()] == [N_RECORDS / 4] * 4 * N_FEATURES


def test_rollup_preaggregates_before_shuffle(records):
    with shuffled_rows() as shuffle_row_counts:
        rollup_profile(Features.wide(records, by=["lab"]))
    assert max(shuffle_row_counts) <= N_RECORDS * N_FEATURES / 4


def test_rollup_preserves_null_keys_duplicates_and_all_missing_groups(spark, any_size):
    labs = [("north", 1), ("north", None), ("North", 1), (None, 2), (None, None)]
    rows = [
        (*lab, float(i * lab_index % 47), i / 4)
        for lab_index, lab in enumerate(labs)
        for i in range(50)
    ]
    rows += [*rows[:70], ("", 3, NAN, None), (None, 2, INF, -0.0)]
    df = table(spark, "district string, lab long, x double, y double", rows)
    profile_df = rollup_profile(Features.wide(df, by=["district", "lab"]))
    profiles = by(profile_df, "feature_no", "depth", "district", "lab")
    assert len(profiles) == 2 * (1 + 4 + 6)
    for (feature_no, depth, *key), row in profiles.items():
        assert_fields(
            row,
            describe(
                record[1 + feature_no]
                for record in rows
                if list(record[:depth]) == key[:depth]
            ),
        )


def test_rollup_of_empty_table_returns_rows_only_if_ungrouped(spark):
    empty_df = table(spark, "lab string, x double, y double", [])
    assert rollup_profile(Features.wide(empty_df, by=["lab"])).isEmpty()
    overall_df = rollup_profile(Features.wide(empty_df)).select(
        "feature", "depth", "n", "median"
    )
    assert_same_rows(overall_df.collect(), [("x", 0, 0, None), ("y", 0, 0, None)])


def test_monthly_trend_preaggregates_before_shuffle(records):
    monthly_df = records.selectExpr(
        "make_date(2024, int(lab) + 1, 1) AS month", "* EXCEPT (lab)"
    )
    with shuffled_rows() as shuffle_row_counts:
        monthly_trend(Features.wide(monthly_df, by=["month"]), "month")
    assert max(shuffle_row_counts) <= N_RECORDS * N_FEATURES / 4


def test_monthly_trend_preserves_null_month_duplicates_and_all_missing_months(spark):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    rows = [
        (january, 1.0, NAN),
        (january, 1.0, NAN),
        (january, 7.0, None),
        (february, 4.0, 2.0),
        (None, 9.0, INF),
    ]

    def collect_trend(rows):
        features = Features.wide(
            table(spark, "month date, x double, y double", rows), by=["month"]
        )
        return (
            monthly_trend(features, "month")
            .select("month", "feature", "n", "median", "median_change")
            .collect()
        )

    expected = [
        (january, "x", 3, 1.0, None),
        (february, "x", 1, 4.0, 3.0),
        (None, "x", 1, 9.0, None),
    ]
    expected += [
        (january, "y", 0, None, None),
        (february, "y", 1, 2.0, None),
        (None, "y", 0, None, None),
    ]
    assert_same_rows(collect_trend(rows), expected)
    assert collect_trend([]) == []
