from __future__ import annotations

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from shapescan import Features, distribution_report, moments, numeric_profile
from shapescan.plans.arrays import deduplicate_within_batches
from shapescan.plans.concurrency import run_concurrently
from shapescan.plans.groups import split_by_size
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.ranking import compute_cut_points, with_ranks
from shapescan.plans.settings import BROADCAST_BYTES, SLICE_ROWS
from shapescan.plans.staging import (
    measure_table,
    scratch_scope,
    resolve_scratch_root,
    stage,
)
from tests.support import assert_same_rows, session_settings, table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_staging_dir(staged):
    return Path(urlparse(staged.frame.inputFiles()[0]).path).parent


def test_staging_collects_metrics_and_writes_to_checkpoint_dir(spark):
    staged = stage(
        table(spark, "text string", [("abc",), (None,), ("é",)]),
        longest=F.max(length("text")),
    )
    assert (staged.n_rows, staged.n_bytes, staged.observed["longest"]) == (
        3,
        3 * 16 + 5,
        3,
    )
    assert get_staging_dir(staged).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    ("value", "n_bytes"),
    [
        ("sequence(1, 1000)", 8000),
        ("named_struct('a.b', repeat('x', 3000), 'n', 1)", 3000 + 2 * 24),
        ("array(array(repeat('x', 3000), NULL), NULL)", 3000 + 4 * 8),
        ("map('key', named_struct('item', sequence(1, 500)))", 11 + 8 + 16 + 4000),
    ],
)
def test_nested_values_count_against_the_broadcast_limit(spark, value, n_bytes):
    staged = stage(spark.range(2).selectExpr(f"if(id = 0, {value}, NULL) AS item"))
    assert staged.n_bytes == measure_table(staged.frame).n_bytes == 2 * 16 + n_bytes
    with session_settings(spark, {BROADCAST_BYTES: "2000"}):
        assert not staged.fits_broadcast()


@pytest.mark.parametrize("large_keys", [[7], [None], [3, None, 9]])
def test_split_by_size_pushes_down_key_filters_for_large_groups(
    spark, plan_of, large_keys
):
    small_keys = [1, 5, 5, 12]
    df = stage(table(spark, "key long", zip(small_keys + 3 * large_keys))).frame
    small_df, large_df = split_by_size(df, ["key"], 2)
    assert re.search(r"PushedFilters: .*IsNull\(key\)", plan_of(large_df))
    assert ("LessThanOrEqual(key,7)" in plan_of(large_df)) == (large_keys == [7])
    assert_same_rows(small_df.collect(), zip(small_keys))
    assert_same_rows(large_df.collect(), zip(3 * large_keys))


def test_scratch_scope_deletes_only_tables_staged_within_scope(spark):
    outer_staged = stage(spark.range(2))
    with scratch_scope(spark):
        scoped_dirs = [
            get_staging_dir(staged)
            for staged in run_concurrently(spark, *[lambda: stage(spark.range(2))] * 2)
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert not any(path.exists() for path in scoped_dirs)
    assert outer_staged.frame.count() == 2


def test_numeric_profile_cleans_up_large_intermediate_tables(spark):
    def get_checkpoint_bytes():
        return sum(
            path.stat().st_size
            for path in Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*")
        )

    bytes_before = get_checkpoint_bytes()
    with session_settings(spark, {BROADCAST_BYTES: "50000"}):
        profile_df = numeric_profile(source=spark.range(100_001))
    assert (
        get_checkpoint_bytes() - bytes_before < 50_000
        and profile_df.first().median == 50_000
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    assert resolve_scratch_root("hdfs:///scratch/", master) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_scratch_root(None, master)


def test_ranks_and_totals_handle_null_keys_and_multi_column_ordering(spark, any_size):
    group_sizes = {None: 150, "hot": 300, "small": 3}
    rows = [
        (key, i % 7, f"t{i:03}", i % 4)
        for key, size in group_sizes.items()
        for i in range(size)
    ]
    staged = stage(
        table(spark, "key string, major int, minor string, weight long", rows)
    )
    ranked_df = with_ranks(
        staged,
        ["key"],
        ["major", "minor"],
        col("weight"),
        {"top": (F.max, col("minor"))},
    )

    def build_expected_row(row):
        group = [other for other in rows if other[0] == row[0]]
        weight_before = sum(other[3] for other in group if other[1:3] < row[1:3])
        return (
            row[0],
            row[2],
            weight_before,
            sum(other[3] for other in group),
            max(other[2] for other in group),
        )

    assert_same_rows(
        ranked_df.select("key", "minor", "n_before", "n", "top").collect(),
        map(build_expected_row, rows),
    )


def test_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 10000, -1, id div 10) AS key", "exp(id / 200) AS value"
    )
    with session_settings(spark, {SLICE_ROWS: "100"}):
        staged = stage(df)
        assert [
            row.key
            for row in compute_cut_points(staged, ["key"], ["value"]).frame.collect()
        ] == [-1]
        ranked_df = with_ranks(staged, ["key"], ["value"], lit(1))
        hot_key_rows = ranked_df.filter("key = -1").collect()
    assert [
        row.n_before for row in sorted(hot_key_rows, key=lambda row: row.value)
    ] == list(range(10_000))
    assert max(Counter(row._slice for row in hot_key_rows).values()) < 1000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_handles_null_hot_and_unmatched_keys(spark, any_size, how):
    keys = [None] * 50 + [0] * 200 + list(range(1, 120))
    lookup = {
        key: (f"v{key}", count) for key, count in Counter(keys).items() if key != 119
    }
    staged = stage(
        table(
            spark,
            "key int, label string, n long",
            [(key, *values) for key, values in lookup.items()],
        )
    )
    joined_df = skew_aware_join(
        table(spark, "key int", zip(keys)), staged, ["key"], "n", how
    )
    expected = [
        (key, *lookup.get(key, (None, None)))
        for key in keys
        if how == "left" or key in lookup
    ]
    assert_same_rows(joined_df.collect(), expected)


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "SortMergeJoin"), (10_000, "ShuffledHashJoin")]
)
def test_large_lookup_table_is_not_broadcast(spark, plan_of, limit, join):
    lookup = stage(spark.range(1000).selectExpr("id", "1 AS n"))
    with session_settings(spark, {BROADCAST_BYTES: str(limit)}):
        assert join in plan_of(skew_aware_join(spark.range(1000), lookup, ["id"], "n"))


def test_deduplication_keeps_one_row_per_key_per_batch(spark):
    df = spark.range(0, 9000, 1, 3).selectExpr("if(id % 3 = 0, -1, id) AS id")
    counts = Counter(row.id for row in deduplicate_within_batches(df, "id").collect())
    assert counts.pop(-1) == 3 and list(counts.values()) == [1] * 6000


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, plan_of, tmp_path):
    path = str(tmp_path / "table")
    spark.range(10).selectExpr(
        "id", "id AS a", "id AS b", "id AS unused"
    ).write.parquet(path)
    plan = plan_of(
        moments(Features.wide(spark.read.parquet(path).filter("id > 3"), ["a", "b"]))
    )
    assert (
        "ReadSchema: struct<id:bigint,a:bigint,b:bigint>" in plan
        and "GreaterThan(id,3)" in plan
    )


def test_report_scans_input_once_and_avoids_python_udfs(spark, plan_of):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    wide_df = spark.range(200).selectExpr(
        *(f"sin(id * {k}) AS c{k}" for k in range(1, 41))
    )
    report_df = distribution_report(
        wide_df.mapInArrow(count_rows, wide_df.schema), cap=50
    ).filter("NOT is_normal OR n > 0")
    assert len(report_df.collect()) == 40 and rows_read.value == 200
    assert not re.search("Python|Cartesian|NestedLoop", plan_of(report_df))
