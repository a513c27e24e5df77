"""CSV ingestion of lab deliveries and CSV exports for the labs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shapescan.jobs import deliveries
from shapescan.jobs.specimens import publish_specimen_features
from shapescan.operators.columns import select_columns
from shapescan.operators.numeric import numeric_profile
from shapescan.plans.staging import new_scratch_path
from shapescan.queries.inputs import read_scanner_features
from shapescan.sources.csv import read_written_csv, write_csv
from shapescan.sources.records import get_malformed_lines
from shapescan.sources.stores import replace_table
from shapescan.sources.tables import read_table

EXPORTED_COLUMNS = (
    "specimen_id",
    "lab_id",
    "patient_ref",
    "collected_on",
    "registered_at",
    "age_years",
    "mass_mm",
    "fixative_ph",
    "side",
    "stain",
    "is_repeat",
    "note",
)


def csv_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV lines into a typed table, quarantining malformed lines."""
    loader = deliveries.DeliveryLoader(spark, new_scratch_path(spark, output_dir))
    loader.load(_read_biopsy_lines(spark, data_dir))
    return loader.records.read()


def csv_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write malformed lines to the quarantine table with the rejection reason and the offending field."""
    return replace_table(
        get_malformed_lines(_read_biopsy_lines(spark, data_dir)),
        f"{new_scratch_path(spark, output_dir)}/quarantine",
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type per delivery to detect non-numeric values in feature columns."""
    return deliveries.infer_delivery_types(_read_biopsy_lines(spark, data_dir))


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, missing values, and blank, short and malformed lines in each delivery."""
    return deliveries.audit_deliveries(
        _read_biopsy_lines(spark, data_dir), read_table(spark, data_dir, "deliveries")
    )


def report_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record IDs delivered more than once, as exact duplicates or conflicting versions."""
    return deliveries.find_duplicate_ids(
        read_table(spark, data_dir, "biopsy_lines", spread=False)
    )


def backfill_delivery_profiles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the numeric profile of every delivery in two runs of about half the files each."""
    lines = _read_biopsy_lines(spark, data_dir)
    output_path = new_scratch_path(spark, output_dir)
    deliveries.DeliveryProfiles(spark, output_path).backfill(
        lines, steps=2, stop_after=1
    )
    resumed_job = deliveries.DeliveryProfiles(spark, output_path)
    resumed_job.backfill(lines)
    return resumed_job.read().select(
        "delivery_id",
        "feature",
        "n",
        "mode",
        "mean",
        "variance",
        "q25",
        "median",
        "q75",
    )


def csv_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the specimens table as CSV with a header and read it back."""
    specimens = select_columns(
        read_table(spark, data_dir, "specimens"), EXPORTED_COLUMNS
    )
    return _read_export(specimens, new_scratch_path(spark, output_dir))


def export_scanner_profile_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the numeric profile of the scanner features as CSV and read it back."""
    return _read_export(
        numeric_profile(read_scanner_features(spark, data_dir)),
        new_scratch_path(spark, output_dir),
    )


def derive_specimen_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Derive each specimen's 30 features from its nuclei and also write them as CSV records."""
    nuclei = read_table(spark, data_dir, "nuclei", spread=False)
    return publish_specimen_features(nuclei, new_scratch_path(spark, output_dir))


def _read_biopsy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "biopsy_lines")


def _read_export(table: DataFrame, output_dir: str) -> DataFrame:
    write_csv(table, f"{output_dir}/export")
    return read_written_csv(table.sparkSession, f"{output_dir}/export", table.schema)
