"""Distributions and classifiers fitted to the lab tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapescan.jobs import diagnosis
from shapescan.models import box_cox, families, mixture
from shapescan.models.plane_trees import search_plane_trees
from shapescan.plans.staging import new_scratch_path
from shapescan.queries.inputs import read_biopsy_features
from shapescan.sources.layout import FEATURES, MEASURES
from shapescan.sources.tables import read_table


def box_cox_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the optimal Box-Cox lambda for each biopsy feature and report the transformed distribution's shape."""
    return box_cox.box_cox_normalization(
        read_table(spark, data_dir, "biopsies"), FEATURES
    ).drop("feature_no")


def distribution_family_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a normal, log-normal, gamma or Weibull distribution best fits each nucleus measure."""
    return families.distribution_family_fit(
        read_table(spark, data_dir, "nuclei"), MEASURES
    ).drop("feature_no")


def two_normal_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component Gaussian mixture to each biopsy feature to detect subpopulations."""
    return mixture.two_normal_mixture(read_biopsy_features(spark, data_dir)).drop(
        "feature_no"
    )


def fit_diagnosis_plane(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a plane separating malignant from benign biopsies on worst area, worst smoothness and mean texture."""
    biopsies = read_table(spark, data_dir, "biopsies", spread=False)
    return diagnosis.fit_separating_plane(biopsies, new_scratch_path(spark, output_dir))


def cross_validate_diagnosis_plane(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each biopsy's out-of-fold prediction from 10-fold cross-validation of the separating plane."""
    biopsies = read_table(spark, data_dir, "biopsies")
    return diagnosis.cross_validate_separating_plane(
        biopsies, new_scratch_path(spark, output_dir)
    )


def predict_pending_diagnoses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of malignancy for every biopsy, including those without a valid diagnosis."""
    return diagnosis.predict_diagnoses(
        read_table(spark, data_dir, "biopsies"), new_scratch_path(spark, output_dir)
    )


def search_plane_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all subsets of one to four features for the best decision trees of one to three separating planes."""
    return search_plane_trees(
        read_table(spark, data_dir, "biopsies"),
        diagnosis.is_malignant(),
        FEATURES,
        "id",
    )
