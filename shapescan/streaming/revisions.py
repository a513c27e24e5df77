"""Per-group statistics, updated incrementally from a change stream of corrections and withdrawals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from shapescan.jobs.revisions import RecordStore
from shapescan.operators.columns import working_name
from shapescan.operators.exact_sums import (
    exact_statistics,
    exact_sums,
    merge_exact_sums,
)
from shapescan.operators.features import Features
from shapescan.streaming.base import StreamingJob


class StreamingRevisedProfile(StreamingJob):
    """Maintains the count, mean and variance of ``columns`` over the current records, grouped by ``by``.

    Each micro-batch aggregates only the records it revises: it subtracts their old values from the stored sums
    and adds the new ones. The sums are exact, so retracting a value leaves no rounding error.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, columns: Sequence[str], by: str
    ) -> None:
        super().__init__(spark, output_dir)
        self._columns = columns
        self._by = by
        self._keys = (working_name(by), "feature_no")
        self._records = RecordStore(spark, f"{output_dir}/records", sorted_by_id=True)
        self._sums = self._table(
            "sums", fold=lambda sums: merge_exact_sums(sums, self._keys)
        )
        self._profile = self._table("profile")

    def create(self, records: DataFrame) -> None:
        """Store the initial records and publish their profile, unless a profile already exists."""
        if not self._profile.exists():
            self._records.create(records)
            self._publish(
                self._add_to_sums(
                    self._records.read().withColumn("_sign", lit(1)), step=0
                )
            )

    def current(self) -> DataFrame:
        return self._profile.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"profile": self._each_batch(stream, self._add_batch)}

    def _add_batch(self, revisions: DataFrame, batch_id: int) -> None:
        """Write the sums once per batch, before updating the records, so that replays are idempotent."""
        effective_revisions = self._records.decisive(revisions)
        features = self._add_to_sums(
            self._records.difference(effective_revisions), step=batch_id + 1
        )
        self._records.commit(effective_revisions)
        self._publish(features)
        self._records.compact_if_worthwhile()

    def _add_to_sums(self, signed_records: DataFrame, step: int) -> Features:
        features = Features.wide(signed_records, self._columns, by=[self._by])
        self._sums.append(
            exact_sums(features.values(carry=["_sign"]), self._keys, "_sign"), step
        )
        return features

    def _publish(self, features: Features) -> None:
        self._profile.replace(
            features.named(exact_statistics(self._sums.read(), self._keys))
        )
