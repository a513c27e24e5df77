"""Per-feature moments, updated incrementally from a stream of raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shapescan.operators.features import Features
from shapescan.operators.moments import moment_summaries, with_moment_statistics
from shapescan.plans.staging import stage
from shapescan.sources.layout import FEATURES
from shapescan.sources.records import get_malformed_lines, parse_records
from shapescan.streaming.base import StreamingJob

_STATISTICS = ("minimum", "maximum", "mean", "variance", "skewness", "kurtosis")


class StreamingDeliveryProfile(StreamingJob):
    """Profiles a stream with a ``line_text`` column. The state is one moment summary per feature."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._profile = self._table("profile")

    def current(self) -> DataFrame:
        return self._profile.read()

    def quarantine(self) -> DataFrame:
        """Return the malformed lines seen so far, each with its rejection reason."""
        return self._appended("quarantine")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        features = Features.wide(parse_records(stream), FEATURES)

        def publish_profile(summaries: DataFrame, _: int) -> None:
            # Stage first: a partition commits its state only when fully consumed, and a join may skip partitions.
            staged_summaries = stage(summaries).frame
            feature_stats = with_moment_statistics(
                features.listing().join(staged_summaries, "feature_no", "left")
            )
            self._profile.replace(
                features.named(feature_stats, "coalesce(n, 0) AS n", *_STATISTICS)
            )

        running_summaries = moment_summaries(features.values(), features.keys)
        return {
            "profile": self._each_batch(running_summaries, publish_profile).outputMode(
                "complete"
            ),
            "quarantine": self._appending(get_malformed_lines(stream), "quarantine"),
        }
