"""Persisted category dictionaries for string columns. Codes follow sort order, so new categories can shift them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shapescan.operators.category_counts import count_text_categories, with_codes
from shapescan.plans.staging import scratch_scope, stage
from shapescan.sources.stores import VersionedTable


class DictionaryStore:
    """Stores ``code`` and ``frequency`` per feature and category, along with changes from the latest merge.

    ``old_code`` is the code before that merge, or null for a new category. ``n_rows_to_recode``
    counts the previously loaded rows whose code changed.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, columns: Sequence[str]
    ) -> None:
        self._columns = columns
        self._entries = VersionedTable(spark, f"{base_dir}/dictionaries")

    def merge(self, batch_df: DataFrame, load_no: int | None = None) -> None:
        """Merge a batch without rescanning earlier rows. Skip it if the store is already at or past ``load_no``."""
        counts_df = count_text_categories(batch_df, self._columns).selectExpr(
            "*", "bigint(NULL) AS old_code"
        )
        if self._entries.exists():
            counts_df = counts_df.union(
                self.read().select("feature", "category", "frequency", "code")
            )
        merged_df = counts_df.groupBy("feature", "category").agg(
            expr("sum(frequency) AS frequency"),
            expr("max(old_code) AS old_code"),
            expr("sum(if(old_code IS NULL, 0, frequency)) AS old_frequency"),
        )
        with scratch_scope(batch_df.sparkSession):
            encoded_df = with_codes(stage(merged_df), ["feature"], ["category"])
            updated_df = encoded_df.selectExpr(
                "*", "if(old_code != code, old_frequency, 0) AS n_rows_to_recode"
            )
            self._entries.replace(updated_df.drop("old_frequency"), load_no)

    def read(self) -> DataFrame:
        return self._entries.read()
