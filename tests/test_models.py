from __future__ import annotations

import os
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, xxhash64

from shapescan.models import plane_trees
from shapescan.models.box_cox import box_cox_normalization
from shapescan.models.families import distribution_family_fit
from shapescan.models.least_violation import fit_least_violation_planes
from shapescan.models.linear import assign_fold
from shapescan.models.logistic import fit_logistic, predict_probability
from shapescan.models.mixture import two_normal_mixture
from shapescan.models.plane_trees import search_plane_trees
from shapescan.models.planes import cross_validate_plane, fit_plane, fold_accuracies
from tests import expectations
from tests.samples import EDGE_CASE_COLUMNS
from tests.support import INF, NAN, assert_fields, by, table, make_wide_table

INPUTS = ("a", "b", "c")


def generate_classification_data(n_rows, distance, seed=1):
    rng = np.random.default_rng(seed)
    is_positive = rng.random(n_rows) < 0.3
    unscaled = rng.normal(size=(n_rows, 3)) + np.outer(
        is_positive, [distance, distance, 0]
    )
    return unscaled * [500, 0.01, 1], is_positive


def make_labelled_table(spark, inputs, labels, extra_rows=()):
    rows = [
        (i, bool(label), *values)
        for i, (label, values) in enumerate(zip(labels, inputs.tolist()))
    ]
    return table(
        spark,
        "id long, label boolean, a double, b double, c double",
        [*rows, *extra_rows],
    )


def test_box_cox_finds_maximum_likelihood_lambda(spark):
    columns = EDGE_CASE_COLUMNS | {"vast": [1e-150, 1e-3, 1.0, 20.0, 1e160]}
    expectations.check_box_cox(
        box_cox_normalization(make_wide_table(spark, columns)), columns
    )


def test_family_fit_identifies_source_distribution(spark):
    rng = np.random.default_rng(2)
    samples = {
        "normal": rng.normal(10, 2, 4000),
        "lognormal": rng.lognormal(1, 0.8, 4000),
        "gamma": rng.gamma(3, 2, 4000),
        "weibull": rng.weibull(8, 4000),
    }
    columns = samples | {
        name: EDGE_CASE_COLUMNS[name]
        for name in ("skewed with.gaps", "three", "two", "constant", "empty")
    }
    columns["wild"] = [*EDGE_CASE_COLUMNS["normal"], 1e9]
    fits_df = distribution_family_fit(make_wide_table(spark, columns))
    expectations.check_family_fits(fits_df, columns)
    assert all(
        row.family == row.feature
        for row in fits_df.filter("is_best").collect()
        if row.feature in samples
    )


def test_family_fit_is_numerically_stable_for_low_variance(spark):
    fits = by(
        distribution_family_fit(
            make_wide_table(spark, {"x": EDGE_CASE_COLUMNS["near_a_million"]})
        ),
        "family",
    )
    normal_fit = fits["normal"]
    assert fits["gamma"].param_a == pytest.approx(
        (normal_fit.param_a / normal_fit.param_b) ** 2, rel=1e-5
    )
    assert fits["gamma"].mean_log_likelihood == pytest.approx(
        normal_fit.mean_log_likelihood, abs=1e-6
    )


def test_mixture_recovers_component_parameters(spark):
    rng = np.random.default_rng(3)
    columns = EDGE_CASE_COLUMNS | {
        "mixed": [*rng.normal(0, 1, 2100), *rng.normal(6, 2, 900)]
    }
    columns["wild"] = [*EDGE_CASE_COLUMNS["normal"], 1e9]
    fits_df = two_normal_mixture(make_wide_table(spark, columns))
    expectations.check_mixtures(fits_df, columns)
    true_params = {
        "weight_low": 0.7,
        "mean_low": 0.0,
        "mean_high": 6.0,
        "std_high": 2.0,
    }
    assert_fields(by(fits_df, "feature")["mixed"], true_params, 0.08)


@pytest.mark.parametrize("distance", [0, 1, 3, 20])
def test_plane_violation_is_near_optimal(spark, distance):
    inputs, labels = generate_classification_data(400, distance)
    inputs[0, 2] = 1e6
    invalid_rows = [
        (-1, None, 1.0, 1.0, 1.0),
        (-2, True, NAN, 1.0, 1.0),
        (-3, False, 1.0, INF, None),
    ]
    plane = fit_plane(
        make_labelled_table(spark, inputs, labels, invalid_rows), col("label"), INPUTS
    ).first()
    assert (plane.n_positive, plane.n_negative) == (labels.sum(), (~labels).sum())
    expectations.check_plane(plane, INPUTS, inputs, labels)


def test_plane_is_robust_to_correctly_classified_outlier(spark):
    inputs, labels = generate_classification_data(400, 2)
    violations = []
    for outlier in (1e4, 1e13):
        inputs[labels.argmax(), 0] = outlier
        violations.append(
            fit_plane(make_labelled_table(spark, inputs, labels), col("label"), INPUTS)
            .first()
            .violation
        )
    assert violations[1] == pytest.approx(violations[0], abs=0.005)


def test_plane_fits_two_rows_with_constant_column(spark):
    inputs = np.array([[1.0, 2.0, 5.0], [2.0, 4.0, 5.0]])
    labels = np.array([False, True])
    plane = fit_plane(
        make_labelled_table(spark, inputs, labels), col("label"), INPUTS
    ).first()
    expectations.check_plane(plane, INPUTS, inputs, labels)


def test_plane_is_null_for_single_class_training_data(spark):
    inputs, _ = generate_classification_data(30, 1)
    all_positive_df = make_labelled_table(spark, inputs, [True] * 30)
    one_positive_df = make_labelled_table(spark, inputs, [True] + [False] * 29)
    assert tuple(fit_plane(all_positive_df, col("label"), INPUTS).first()) == (
        30,
        0,
        *[None] * 6,
    )
    scored_rows = cross_validate_plane(
        one_positive_df, col("label"), INPUTS, "id", 3
    ).collect()
    (positive_fold,) = [row.fold for row in scored_rows if row.is_positive]
    assert all(
        (row.score is None) == (row.fold == positive_fold) for row in scored_rows
    )


def test_cross_validation_does_not_leak_held_out_labels(spark):
    df = make_labelled_table(spark, *generate_classification_data(600, 3))
    scored_df = cross_validate_plane(df, col("label"), INPUTS, "id")
    assert by(fold_accuracies(scored_df), "fold")[None].accuracy > 0.95
    flipped_df = cross_validate_plane(
        df, col("label") != (assign_fold("id", 10) == 0), INPUTS, "id"
    )
    before, after = (
        {row.id: row.score for row in result_df.filter("fold = 0").collect()}
        for result_df in (scored_df, flipped_df)
    )
    assert after == pytest.approx(before)


def test_logistic_model_generalizes_and_handles_invalid_rows(spark):
    invalid_rows = [
        (-1, None, None, NAN, INF),
        (-2, None, 1e300, -1e300, 0.0),
        (-3, None, NAN, None, -INF),
    ]
    model = fit_logistic(
        make_labelled_table(spark, *generate_classification_data(500, 3), invalid_rows),
        col("label"),
        INPUTS,
    )
    predictions = by(
        make_labelled_table(
            spark, *generate_classification_data(500, 3, seed=9), invalid_rows
        ).withColumn("p", predict_probability(model)),
        "id",
    )
    assert (
        np.mean(
            [(row.p > 0.5) == row.label for row in predictions.values() if row.id >= 0]
        )
        > 0.96
    )
    assert (
        all(0 <= row.p <= 1 for row in predictions.values())
        and predictions[-1].p == predictions[-3].p
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_logistic_model_is_no_worse_than_decision_stump(spark, any_size, sign):
    inputs = np.random.default_rng(6).normal(size=(300, 3)).round(2)
    df = make_labelled_table(spark, inputs, sign * inputs[:, 1] >= 0.7)
    scored_rows = df.withColumn(
        "p", predict_probability(fit_logistic(df, col("label"), INPUTS))
    ).collect()
    assert all(row.p > 0.99 if row.label else row.p < 0.01 for row in scored_rows)


def violation(plane, inputs, labels):
    scores = inputs @ plane
    return np.maximum(0, 1 - scores[labels]).mean(axis=0) + np.maximum(
        0, 1 + scores[~labels]
    ).mean(axis=0)


@pytest.mark.parametrize("precision", [np.float32, np.float64])
@pytest.mark.parametrize("distance", [0, 2, 20])
def test_least_violation_planes_match_linear_program_optimum(distance, precision):
    inputs, labels = generate_classification_data(60, distance)
    inputs[:, 2] = 1
    train_masks = np.arange(60) % 2 == np.arange(2)[:, None]
    planes = fit_least_violation_planes(
        inputs.T[None].astype(precision), labels, train_masks[None, None]
    )
    for plane, mask in zip(planes[0, 0], train_masks):
        train_inputs = inputs[mask]
        train_labels = labels[mask]
        triples = np.array(list(combinations(range(30), 3)))
        vertices = np.linalg.solve(
            train_inputs[triples], np.where(train_labels, 1.0, -1.0)[triples][..., None]
        )[..., 0]
        min_violation = violation(vertices.T, train_inputs, train_labels).min()
        assert violation(plane, train_inputs, train_labels) == pytest.approx(
            min_violation, abs=0.005
        )


def test_tree_search_selects_best_features_and_plane_count(spark):
    inputs = np.random.default_rng(4).normal(size=(3000, 3))
    labels = np.abs(inputs[:, 0] + inputs[:, 2] + 0.75) > 1.25
    df = make_labelled_table(
        spark,
        inputs,
        labels,
        [(-1, None, NAN, None, 0.0), (-2, False, NAN, None, -1e300)],
    )
    results = search_plane_trees(
        df, col("label"), INPUTS, "id", max_features=2, n_finalists=1
    )
    results = by(results, "features", "n_planes")
    assert sorted(row.search_rank for row in results.values()) == list(range(1, 19))
    assert (
        results["a,c", 3].search_rank == 1
        and results["a,c", 3].accuracy > 0.97 > results["a,c", 1].accuracy > 0.8
    )
    assert results["b", 1].accuracy == pytest.approx(1 - labels.mean(), abs=0.06)
    assert [row.n_records for row in results.values()] == [3001] * 18
    worst_first = sorted(results.values(), key=lambda row: -row.search_rank)
    best_by_complexity = {(row.n_features, row.n_planes): row for row in worst_first}
    assert len(best_by_complexity) == 6 and all(
        row.is_finalist == (row in best_by_complexity.values()) for row in worst_first
    )


def test_tree_search_breaks_sample_ties_using_full_data(spark):
    ids_df = spark.range(2000)
    unsampled_ids = [row.id for row in ids_df.orderBy(xxhash64("id").desc()).take(300)]
    df = ids_df.selectExpr("id", "id % 2 = 1 AS label", "double(id % 2) AS b")
    df = df.withColumn(
        "a", when(col("id").isin(unsampled_ids), 1 - col("b")).otherwise(col("b"))
    )
    results = search_plane_trees(
        df, col("label"), ["a", "b"], "id", max_features=1, n_finalists=1
    )
    results = (
        results.orderBy("search_rank")
        .select("features", "n_correct", "sample_accuracy")
        .collect()
    )
    assert results == [("b", 2000, 1.0)] * 3 + [("a", 1700, 1.0)] * 3


def test_tree_search_evaluates_staged_trees_without_refitting(
    spark, any_size, monkeypatch
):
    staged_tables = []
    original_stage = plane_trees.stage
    original_fit = plane_trees._fit
    driver_pid = os.getpid()

    def recording_stage(frame, **metrics):
        staged = original_stage(frame, **metrics)
        staged_tables.append(staged.frame.collect())
        return staged

    def fit_on_executors_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("A tree was fitted outside the tasks")
        return original_fit(*args)

    monkeypatch.setattr(plane_trees, "stage", recording_stage)
    monkeypatch.setattr(plane_trees, "_fit", fit_on_executors_only)
    monkeypatch.setattr(plane_trees, "_SUBSETS_PER_BLOCK", 4, raising=False)
    monkeypatch.setattr(plane_trees, "_ROWS_AT_ONCE", 11, raising=False)
    df = make_labelled_table(spark, *generate_classification_data(100, 1))
    results = search_plane_trees(
        df, col("label"), INPUTS, "id", max_features=2, folds=3, max_training_rows=60
    )
    rows = staged_tables[0]
    trees = staged_tables[1]
    expected = Counter()
    for tree, row in product(trees, rows):
        if tree.fold == row.fold:
            root, lower, upper = (
                np.reshape(tree.planes, (3, -1)) @ np.take(row.inputs, tree.places) > 0
            )
            feature_names = ",".join(
                INPUTS[index] for index in tree.places if index < len(INPUTS)
            )
            for n_planes, leaves in enumerate(np.reshape(tree.predictions, (3, 4)), 1):
                expected[feature_names, n_planes] += int(
                    leaves[2 + int(upper) if root else int(lower)] == row["class"]
                )
    assert (len(rows), len(trees)) == (100, 6 * 3)
    assert {
        key: row.n_correct for key, row in by(results, "features", "n_planes").items()
    } == expected


def test_tree_search_handles_empty_input_with_many_columns(spark):
    feature_names = [f"c{i}" for i in range(40)]
    empty_df = spark.range(0).selectExpr(
        "id", *(f"double(id) AS {name}" for name in feature_names)
    )
    results = search_plane_trees(empty_df, col("id") > 3, feature_names, "id")
    summary = results.agg(
        count("*"), count_distinct("features"), F.max("accuracy")
    ).first()
    assert tuple(summary) == (3 * 102_090, 102_090, None)
