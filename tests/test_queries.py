"""Test the built-in reports on the stored tables against equivalent SQL or a brute-force reference."""

from __future__ import annotations

import inspect
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pytest

from shapescan.functions.labels import NORMALITY_CLASSES
from shapescan.jobs.diagnosis import PLANE_FEATURES
from shapescan.queries import (
    categorical,
    categorical_sql,
    columns,
    columns_sql,
    distributions,
    distributions_sql,
    estimates,
    files,
    files_sql,
    fits,
    normality,
    numeric,
    numeric_sql,
    upkeep,
    upkeep_sql,
)
from shapescan.sources.layout import FEATURES, MEASURES
from tests import brute_force, expectations
from tests.brute_force import describe, finite
from tests.support import assert_fields, assert_matches_sql, by

SQL_PARITY_CASES = [
    pytest.param(getattr(report_module, name.lower()), sql, id=name.lower())
    for report_module, sql_module in [
        (columns, columns_sql),
        (numeric, numeric_sql),
        (categorical, categorical_sql),
        (distributions, distributions_sql),
        (files, files_sql),
        (upkeep, upkeep_sql),
    ]
    for name, sql in vars(sql_module).items()
    if name.isupper()
    and inspect.getmodule(getattr(report_module, name.lower(), None)) is report_module
]


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def medium(data_root):
    """Return the path of a dataset large enough to reach the normality test's sample cap."""
    return f"{data_root}/sf0.01"


@cache
def load(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def expected_shapiro_wilk_fields(values, *field_names):
    result = brute_force.shapiro_wilk(values)
    return {name: result[name] for name in field_names}


def biopsy_columns(data_dir):
    return dict(load(data_dir, "biopsies")[list(FEATURES)].items())


def nucleus_columns(data_dir):
    return dict(load(data_dir, "nuclei")[list(MEASURES)].items())


def read_specimen_groups(data_dir):
    specimens = (
        load(data_dir, "nuclei").drop_duplicates("nucleus_id").groupby("specimen_id")
    )
    return {
        (specimen_id, name): finite(nuclei[name])
        for specimen_id, nuclei in specimens
        for name in MEASURES
    }


def read_plane_training_records(data_dir):
    biopsies = load(data_dir, "biopsies")
    return biopsies[
        biopsies.diagnosis.isin(["B", "M"])
        & np.isfinite(biopsies[list(PLANE_FEATURES)]).all(axis=1)
    ]


@pytest.mark.parametrize(("report", "sql"), SQL_PARITY_CASES)
def test_report_matches_sql(spark, small, report, sql):
    assert_matches_sql(report(spark, small), sql, small)


def test_capped_sample(spark, medium):
    sample = normality.capped_sample(spark, medium).toPandas()
    nuclei = load(medium, "nuclei")
    for name in MEASURES:
        feature_sample = sample[sample.feature == name]
        population = nuclei[np.isfinite(nuclei[name])]
        assert len(feature_sample) == min(5000, len(population))
        population_counts = Counter(zip(population.nucleus_id, population[name]))
        assert (
            Counter(zip(feature_sample.nucleus_id, feature_sample.measurement))
            <= population_counts
        )
        assert (
            brute_force.ks_distance(feature_sample.measurement, population[name]) < 0.04
        )
        assert (
            brute_force.ks_distance(feature_sample.nucleus_id, population.nucleus_id)
            < 0.04
        )


def test_shapiro_wilk_of_scanner_features(spark, small):
    results = by(normality.shapiro_wilk(spark, small), "feature")
    verdicts = by(normality.normality_verdict(spark, small), "feature")
    for name, readings in load(small, "scanner_readings").groupby("feature"):
        assert_fields(
            results[name],
            brute_force.shapiro_wilk(readings.drop_duplicates("reading_id").reading),
        )
        assert_fields(
            verdicts[name],
            expected_shapiro_wilk_fields(readings.reading, "p_value", "is_normal"),
        )


def test_shapiro_wilk_by_specimen(spark, medium):
    results = by(
        normality.shapiro_wilk_by_specimen(spark, medium), "specimen_id", "feature"
    )
    groups = read_specimen_groups(medium)
    assert set(results) == set(groups)
    for key, values in groups.items():
        assert_fields(
            results[key], {"n": len(values), **brute_force.shapiro_wilk(values)}
        )


def test_normality_label_agreement(spark, small):
    outcomes = {(name, label): [] for name in MEASURES for label in NORMALITY_CLASSES}
    for (_, name), values in read_specimen_groups(small).items():
        if (is_normal := brute_force.shapiro_wilk(values)["is_normal"]) is not None:
            max_abs_moment = max(
                abs(describe(values)[moment]) for moment in ("skewness", "kurtosis")
            )
            outcomes[name, NORMALITY_CLASSES[min(2, int(2 * max_abs_moment))]].append(
                is_normal
            )
    agreement = by(
        normality.normality_label_agreement(spark, small),
        "feature",
        "normality_description",
    )
    for key, passed in outcomes.items():
        assert tuple(agreement[key][2:]) == (
            len(passed),
            sum(passed),
            np.mean(passed) if passed else None,
        )


def test_normality_test(spark, medium):
    results = by(normality.normality_test(spark, medium), "feature")
    ids = load(medium, "biopsies").id
    for name, values in biopsy_columns(medium).items():
        sample = brute_force.sample_by_hash(dict(zip(ids, values)), 5000)
        expected_counts = {"n": len(finite(values)), "n_tested": len(sample)}
        assert_fields(results[name], expected_counts | brute_force.shapiro_wilk(sample))


def test_full_data_normality(spark, medium):
    results = by(normality.full_data_normality(spark, medium), "feature")
    for name, values in nucleus_columns(medium).items():
        assert_fields(results[name], brute_force.full_data_normality(values))


def test_distribution_report_numeric_and_formatted_output(spark, small):
    stats = by(normality.distribution_report(spark, small), "feature")
    formatted_stats = by(normality.format_statistics(spark, small), "feature")
    summary = normality.distribution_summary(spark, small).collect()
    for (name, values), summary_row in zip(
        biopsy_columns(small).items(), summary, strict=True
    ):
        expected = describe(values) | expected_shapiro_wilk_fields(
            values, "statistic", "p_value"
        )
        assert_fields(stats[name], expected)
        assert formatted_stats[name].skewness == f"{expected['skewness']:.4f}"
        assert formatted_stats[name].statistic == f"{expected['statistic']:.6f}"
        assert_fields(
            summary_row,
            {"Feature": name, "Shapiro-Wilk p-value": f"{expected['p_value']:.6f}"},
        )


def test_lab_summary_export(spark, small):
    summaries = by(normality.lab_summary_export(spark, small), "lab_id", "feature")
    biopsies = load(small, "biopsies").merge(
        load(small, "specimens"), "left", left_on="id", right_on="specimen_id"
    )
    labs = biopsies.groupby("lab_id", dropna=False)
    assert len(summaries) == 30 * labs.ngroups
    for lab_id, records in labs:
        for name in FEATURES:
            row = summaries[None if pd.isna(lab_id) else lab_id, name]
            assert_fields(
                row,
                describe(records[name])
                | expected_shapiro_wilk_fields(records[name], "p_value"),
            )


@pytest.mark.parametrize(
    ("report", "check", "values"),
    [
        (
            estimates.approx_quantiles,
            expectations.check_approx_quantiles,
            nucleus_columns,
        ),
        (estimates.density_curves, expectations.check_density_curves, nucleus_columns),
        (fits.distribution_family_fit, expectations.check_family_fits, nucleus_columns),
        (fits.box_cox_normalization, expectations.check_box_cox, biopsy_columns),
        (fits.two_normal_mixture, expectations.check_mixtures, biopsy_columns),
    ],
)
def test_estimate_is_within_error_bounds(spark, medium, report, check, values):
    check(report(spark, medium), values(medium))


def test_bootstrap_shape_intervals(spark, small):
    intervals_df = estimates.bootstrap_shape_intervals(spark, small)
    expectations.check_bootstrap(intervals_df, biopsy_columns(small), resamples=3000)


def test_approx_distinct_counts_and_frequent_categories(spark, medium):
    specimens = load(medium, "specimens").drop(columns=["flags", "image_size"])
    distinct_counts = by(estimates.approx_distinct_counts(spark, medium), "feature")
    for name, values in specimens.items():
        assert tuple(distinct_counts[name][1:]) == (
            values.count(),
            pytest.approx(values.nunique(), rel=0.05),
        )
    frequent_categories = by(
        estimates.approx_frequent_categories(spark, medium), "feature", "category"
    )
    for name in ("patient_ref", "side", "stain", "note"):
        frequencies = specimens[name].value_counts(normalize=True)
        actual = {
            category for feature, category in frequent_categories if feature == name
        }
        assert (
            set(frequencies[frequencies >= 0.01].index)
            <= actual
            <= set(frequencies[frequencies >= 0.005].index)
        )


def test_merged_quantile_summaries(spark, medium):
    readings = load(medium, "scanner_readings")
    readings = readings[np.isfinite(readings.reading) & readings.measured_at.notna()]
    week_starts = readings.measured_at.dt.to_period("W").dt.start_time.dt.date
    groups = {
        key: group for key, group in readings.groupby(["feature", week_starts]).reading
    }
    groups |= {
        (name, None): group for name, group in readings.groupby("feature").reading
    }
    merged = by(
        estimates.merged_quantile_summaries(spark, medium), "feature", "week_start"
    )
    assert set(merged) == set(groups)
    for key, values in groups.items():
        assert tuple(merged[key][2:5]) == (len(values), values.min(), values.max())
        for p, estimate in zip((0.25, 0.5, 0.75), merged[key][5:]):
            assert brute_force.is_within_rank_error(estimate, values, p, 0.02)


def test_sigma_clipped_profile(spark, medium):
    profile = by(estimates.sigma_clipped_profile(spark, medium), "feature")
    for name, readings in load(medium, "scanner_readings").groupby("feature").reading:
        assert_fields(profile[name], brute_force.sigma_clip(readings))


def test_separating_plane_fit(spark, medium):
    records = read_plane_training_records(medium)
    plane = fits.fit_diagnosis_plane(spark, medium).first()
    feature_matrix = records[list(PLANE_FEATURES)].values
    expectations.check_plane(
        plane, PLANE_FEATURES, feature_matrix, (records.diagnosis == "M").values
    )


def test_cross_validated_plane_outperforms_nearest_centroid(spark, medium):
    records = read_plane_training_records(medium)
    scored = fits.cross_validate_diagnosis_plane(spark, medium).toPandas()
    assert sorted(zip(scored.id, scored.diagnosis)) == sorted(
        zip(records.id, records.diagnosis)
    )
    assert scored.fold.value_counts(normalize=True).between(0.08, 0.12).all()
    scaled = records[list(PLANE_FEATURES)] / records[list(PLANE_FEATURES)].std()
    means = scaled.groupby(records.diagnosis).mean()
    baseline = pd.DataFrame(
        {label: ((scaled - mean) ** 2).sum(axis=1) for label, mean in means.iterrows()}
    ).T.idxmin()
    assert (scored.predicted == scored.diagnosis).mean() > (
        baseline == records.diagnosis
    ).mean()


def test_predictions_are_at_least_as_accurate_as_best_single_threshold(spark, medium):
    scores = (
        fits.predict_pending_diagnoses(spark, medium)
        .toPandas()
        .merge(load(medium, "biopsies"), "outer")
    )
    assert (
        scores.p_malignant.between(0, 1).all()
        and (scores.is_labelled == scores.diagnosis.isin(["B", "M"])).all()
    )
    labelled = scores[scores.is_labelled]
    for name in FEATURES:
        is_benign = (
            labelled.dropna(subset=name).sort_values(name).diagnosis == "B"
        ).values
        n_correct = np.cumsum(is_benign) + (~is_benign).sum() - np.cumsum(~is_benign)
        assert (labelled.predicted == labelled.diagnosis).sum() >= max(
            n_correct.max(), len(n_correct) - n_correct.min()
        )


def test_plane_tree_feature_search(spark, medium):
    results = (
        fits.search_plane_tree_features(spark, medium)
        .toPandas()
        .sort_values("search_rank")
    )
    finalists = results[results.is_finalist]
    assert results.search_rank.tolist() == list(range(1, 3 * 31_930 + 1))
    assert finalists.groupby(["n_features", "n_planes"]).size().tolist() == [20] * 12
    assert finalists.accuracy.is_monotonic_decreasing
    assert (
        finalists.n_records == load(medium, "biopsies").diagnosis.isin(["B", "M"]).sum()
    ).all()
    assert (
        results.accuracy.iloc[0]
        > finalists[finalists.n_features == 1].accuracy.max()
        > 0.85
    )
    baseline = fits.cross_validate_diagnosis_plane(spark, medium).toPandas()
    assert (
        results.accuracy.iloc[0]
        >= (baseline.predicted == baseline.diagnosis).mean() - 0.005
    )
