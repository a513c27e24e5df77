"""Validation and incremental updates of stored records, profiles and dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapescan.jobs.dictionaries import DictionaryStore
from shapescan.jobs.readings import DailyProfileStore
from shapescan.jobs.revisions import RecordStore, refresh_profile_history
from shapescan.jobs.validation import validate_records
from shapescan.plans.staging import new_scratch_path
from shapescan.queries.categorical import TEXT_COLUMNS
from shapescan.sources.arrivals import iter_incremental_batches
from shapescan.sources.layout import FEATURES
from shapescan.sources.tables import read_table

DICTIONARY_CUTOFF = "2024-07-01 00:00:00"


def record_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each biopsy's data dictionary violations and write valid and invalid records separately."""
    return validate_records(
        read_table(spark, data_dir, "biopsies"), new_scratch_path(spark, output_dir)
    )


def merge_biopsy_revisions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge all revisions in monthly batches, in arrival order, and return the updated biopsies."""
    store = RecordStore(spark, new_scratch_path(spark, output_dir))
    store.create(read_table(spark, data_dir, "biopsies"))
    for batch_df in iter_incremental_batches(
        read_table(spark, data_dir, "biopsy_revisions", spread=False), "month"
    ):
        store.apply(batch_df)
    return store.read()


def refresh_biopsy_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the biopsy profile as of each day on which revisions were received."""
    history_df = refresh_profile_history(
        read_table(spark, data_dir, "biopsies"),
        read_table(spark, data_dir, "biopsy_revisions", spread=False),
        FEATURES,
        new_scratch_path(spark, output_dir),
    )
    return history_df.select("as_of", "feature", "n", "mean", "variance")


def incremental_daily_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build exact daily profiles of the scanner features incrementally from monthly batches."""
    store = DailyProfileStore(spark, new_scratch_path(spark, output_dir))
    store.catch_up(
        read_table(spark, data_dir, "scanner_readings", spread=False), "month"
    )
    return store.read().select(
        "feature", "measured_on", "n", "mean", "variance", "q25", "median", "q75"
    )


def refresh_category_dictionary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge later specimens into the mid-2024 category dictionary and return the old-to-new code mapping."""
    specimens_df = read_table(spark, data_dir, "specimens", spread=False)
    is_before_cutoff = f"registered_at < TIMESTAMP_NTZ '{DICTIONARY_CUTOFF}'"
    store = DictionaryStore(spark, new_scratch_path(spark, output_dir), TEXT_COLUMNS)
    store.merge(specimens_df.filter(is_before_cutoff), load_no=0)
    store.merge(specimens_df.filter(f"NOT {is_before_cutoff}"), load_no=1)
    return store.read().selectExpr(
        "feature", "code AS new_code", "category", "old_code", "n_rows_to_recode"
    )
