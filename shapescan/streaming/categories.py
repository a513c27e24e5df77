"""Streaming value counts, ordinal codes and modes for string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from shapescan.operators.category_counts import count_text_categories
from shapescan.operators.columns import select_columns
from shapescan.plans.ranking import with_ranks
from shapescan.plans.staging import stage
from shapescan.streaming.base import StreamingJob


class StreamingCategoryCounts(StreamingJob):
    """Appends only each micro-batch's own counts to a stored table, regardless of existing cardinality.

    A new category shifts all subsequent codes, so codes are assigned at read time.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, columns: Sequence[str]
    ) -> None:
        super().__init__(spark, output_dir)
        self._columns = columns
        self._counts = self._table("counts", fold=_sum_counts)

    def current(self) -> DataFrame:
        """Return ``code``, ``frequency`` and ``is_mode`` (lowest code on ties) per feature and category."""
        mode_aggregate = {"modal": (F.min, struct(-col("frequency"), "category"))}
        ranked = with_ranks(
            stage(_sum_counts(self._counts.read())),
            ["feature"],
            ["category"],
            lit(1),
            mode_aggregate,
        )
        return ranked.selectExpr(
            "feature",
            "n_before AS code",
            "category",
            "frequency",
            "category = modal.category AS is_mode",
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "counts": self._each_batch(
                select_columns(stream, self._columns), self._add_batch
            )
        }

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.append(count_text_categories(batch_df, self._columns), batch_id)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feature", "category").agg(
        expr("sum(frequency) AS frequency")
    )
