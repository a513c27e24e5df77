"""Shared helpers that load the lab tables and their features for the reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shapescan.operators.features import Features
from shapescan.plans.concurrency import run_concurrently
from shapescan.sources.layout import FEATURES, MEASURES
from shapescan.sources.tables import read_table


def read_biopsy_features(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> Features:
    return Features.wide(read_table(spark, data_dir, "biopsies"), FEATURES, by=by)


def read_biopsy_features_by_specimen_attribute(
    spark: SparkSession, data_dir: str, expr: str, alias: str
) -> Features:
    """Read biopsy features grouped by the SQL expression ``expr`` on specimens; unmatched biopsies get a null key."""
    specimens = read_table(spark, data_dir, "specimens", spread=False)
    attributes = specimens.selectExpr("specimen_id AS id", f"{expr} AS {alias}")
    return Features.wide(
        read_table(spark, data_dir, "biopsies").join(attributes, "id", "left"),
        FEATURES,
        by=[alias],
    )


def read_nucleus_measures(
    spark: SparkSession, data_dir: str, by: Sequence[str] = (), spread: bool = True
) -> Features:
    return Features.wide(read_table(spark, data_dir, "nuclei", spread), MEASURES, by=by)


def read_specimen_measures(spark: SparkSession, data_dir: str) -> Features:
    return Features.wide(
        read_table(spark, data_dir, "nuclei", spread=False),
        MEASURES,
        by=["specimen_id"],
    )


def read_scanner_features(spark: SparkSession, data_dir: str) -> Features:
    return Features.long(
        read_table(spark, data_dir, "scanner_readings", spread=False),
        "feature",
        "reading",
    )


def union_table_reports(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
    spread: bool = True,
) -> DataFrame:
    """Run ``report_fn`` on each table and union the results, with ``table_name`` as the first column."""

    def run_report(name: str) -> DataFrame:
        return report_fn(read_table(spark, data_dir, name, spread)).select(
            lit(name).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(run_report, name) for name in table_names)),
    )
