"""Tests that operators avoid unnecessary shuffles and scans."""

from __future__ import annotations

import re
import statistics

import numpy as np
import pytest

from shapescan import Features, capped_sample, numeric_mode
from shapescan.operators.clipping import sigma_clipped_profile
from shapescan.operators.exact_sums import exact_statistics, exact_sums
from shapescan.operators.frequencies import Frequencies
from shapescan.operators.ranks import values_near_percentiles
from shapescan.operators.rollups import rollup_profile
from shapescan.operators.sampling import sample_frequencies
from shapescan.plans.settings import SLICE_ROWS
from shapescan.plans.staging import stage
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    by,
    get_physical_plan,
    session_settings,
    get_shuffled_columns,
    shuffled_rows,
    table,
    written_plans,
)


def test_percentiles_replicate_only_nearby_values(spark):
    with session_settings(spark, {SLICE_ROWS: "64"}):
        frequencies = Frequencies.of(Features.wide(spark.range(100_001)))
        assert 99 <= values_near_percentiles(frequencies).count() <= 5 * 99


def test_values_are_not_shuffled_before_sampling(spark):
    df = spark.range(5000).selectExpr(
        "id div 2 AS id", *(f"sin(id div 2 + {i}) AS x{i}" for i in range(70))
    )
    with written_plans() as plans:
        sample = capped_sample(Features.wide(df, exclude=["id"]), "id", cap=10)
    assert not [
        name
        for plan in plans
        for name in get_shuffled_columns(plan)
        if re.fullmatch(r"x\d+|value|first", name)
    ]
    rows = sample.collect()
    assert len(rows) == 700 and all(
        row.value == pytest.approx(np.sin(row.id + row.feature_no - 1)) for row in rows
    )


def test_sampling_shuffles_only_counts_and_group_sizes(spark):
    rows = [(lab, float(i % 40)) for lab in (1, None) for i in range(200)] + [
        (2, 5.0),
        (2, 5.0),
        (3, None),
    ]
    features = Features.wide(table(spark, "lab long, x double", rows), by=["lab"])
    with written_plans() as plans:
        sample = capped_sample(features, cap=10)
    assert get_shuffled_columns(plans[-1]) == {
        "lab",
        "feature_no",
        "value",
        "frequency",
        "n",
    }
    assert_same_rows(
        sample.groupBy("lab").count().collect(), [(1, 10), (None, 10), (2, 2)]
    )


def test_sample_is_ranked_without_extra_shuffle(spark):
    df = spark.range(4000).selectExpr("id % 4 AS lab", "if(id < 3990, id, NULL) AS x")
    frequencies = Frequencies.of(Features.wide(df, by=["lab"]))
    with shuffled_rows() as shuffles:
        ranked = stage(sample_frequencies(frequencies, cap=200).ranked())
    assert (
        ranked.n_rows == 800
        and len([n_rows for n_rows in shuffles if n_rows >= 800]) == 1
    )


def test_sample_ranking_handles_null_groups_duplicates_and_missing_values(
    spark, any_size
):
    rows = [(lab, float(i % 7)) for lab in (1, None) for i in range(60)] + [
        (5, 2.0)
    ] * 30
    rows += [
        (1, NAN),
        (None, None),
        (2, 5.0),
        (2, 5.0),
        (2, INF),
        (3, None),
        *((4, float(i)) for i in range(10)),
    ]
    features = Features.wide(table(spark, "lab long, x double", rows), by=["lab"])
    sample = sample_frequencies(Frequencies.of(features), cap=10)
    columns = [
        *sample.keys,
        *sample.order,
        "frequency",
        "n_before",
        "n",
        "centre",
        "mode_count",
    ]
    ranked = sample.ranked().select(columns)
    expected = (
        Frequencies(sample.table, sample.keys, sample.order).ranked().select(columns)
    )
    assert ranked.dtypes == expected.dtypes
    assert_same_rows(ranked.collect(), expected.collect())
    assert {row.lab: row.n for row in ranked.collect()} == {
        1: 10,
        None: 10,
        2: 2,
        3: 0,
        4: 10,
        5: 10,
    }


def test_numeric_mode_avoids_sort(spark):
    with written_plans() as plans:
        plan = get_physical_plan(numeric_mode(spark.range(10)))
    assert not plans and not re.search("Sort|Window", plan)


def test_rollup_shuffles_finest_level_only_for_counting_and_ranking(spark):
    df = spark.range(8000).selectExpr(
        "id % 2 AS district", "id % 800 AS lab", "id div 800 AS x"
    )
    with shuffled_rows() as shuffles:
        profile = stage(rollup_profile(Features.wide(df, by=["district", "lab"])))
    assert profile.n_rows == 1 + 2 + 800 and sum(shuffles) < 2.1 * 8000


def test_sigma_clipping_rescans_only_boundary_slices(spark):
    df = table(
        spark, "x double", zip(np.random.default_rng(1).standard_t(3, 4000).tolist())
    )
    expected = sigma_clipped_profile(df).collect()
    with session_settings(spark, {SLICE_ROWS: "50"}), written_plans() as plans:
        assert_same_rows(sigma_clipped_profile(df).collect(), expected)
    pushed_keys = re.findall(
        r"PushedFilters: .*?(?:In|EqualTo)\(_slice_key, ?\[?([-\d,]+)", "".join(plans)
    )
    assert expected[0].n_rounds >= len(pushed_keys) >= 3 and all(
        keys.count(",") <= 1 for keys in pushed_keys
    )


def test_exact_sums_cancel_retracted_values(spark):
    retained = {
        "tiny": [5e-324, 1e-310, -0.0],
        "close": [1e9 + 0.1, 1e9 + 0.2, 1e9 + 0.4],
        "wide": [-1e150, 8 - 2**-50, 8.0],
    }
    rows = [
        (key, value, 1)
        for key, values in (retained | {"huge": [1e308, 1.0]}).items()
        for value in values
    ]
    rows += [
        (key, value, sign)
        for key in (*retained, "gone")
        for value in (1e300, None, 0.1)
        for sign in (1, -1)
    ]
    sums = exact_sums(
        table(spark, "key string, value double, sign int", rows), ["key"], "sign"
    )
    actual = {
        key: tuple(row[1:])
        for key, row in by(exact_statistics(sums, ["key"]), "key").items()
    }
    expected = {
        key: (3, 3, statistics.mean(values), statistics.variance(values))
        for key, values in retained.items()
    }
    assert actual == expected | {"huge": (2, 2, 5e307, INF)}
