"""Continuously updated normality test results for each column of an unbounded stream."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from shapescan.functions.labels import SIGNIFICANCE_LEVEL
from shapescan.functions.literals import quoted
from shapescan.functions.missing import is_finite
from shapescan.operators.columns import select_columns
from shapescan.operators.features import Features
from shapescan.operators.normality import run_digest_sample_test, validate_sample_cap
from shapescan.operators.sampling import (
    DIGEST_COLUMNS,
    SAMPLE_CAP,
    digest_sample,
    with_digest,
)
from shapescan.plans.concurrency import run_concurrently
from shapescan.plans.staging import stage
from shapescan.streaming.base import StreamingJob


class StreamingNormalityTest(StreamingJob):
    """Tests each column on a bottom-k sample: the ``cap`` finite values with the smallest id digests so far.

    The sample is the only state kept between micro-batches. Rows with the same id must be exact duplicates:
    a duplicate either matches a row already in the sample or is rejected for the same reason as the original.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        id_column: str,
        columns: Sequence[str],
        cap: int = SAMPLE_CAP,
    ) -> None:
        validate_sample_cap(cap)
        super().__init__(spark, output_dir)
        self._id_column = id_column
        self._columns = columns
        self._cap = cap
        self._sample = self._table("sample")
        self._verdicts = self._table("verdicts")

    def current(self) -> DataFrame:
        return self._verdicts.read()

    def sample(self) -> DataFrame:
        """Return the ``feature_no``, ``digest`` and ``value`` of each sampled value, for auditing."""
        return self._sample.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        hashed_stream = with_digest(
            select_columns(stream, [self._id_column, *self._columns]), self._id_column
        )
        return {"verdicts": self._each_batch(hashed_stream, self._add_batch)}

    def _add_batch(self, batch_df: DataFrame, _: int) -> None:
        candidates = stage(self._contenders(batch_df).distinct())
        features = Features.wide(candidates.frame, self._columns)
        values = features.values(DIGEST_COLUMNS)
        if self._sample.exists():
            retained_sample = self.sample().join(
                candidates.frame.select("digest"), "digest", "left_anti"
            )
            values = values.unionByName(retained_sample)
        sample = digest_sample(values, features.keys, self._cap)
        results = features.named(
            run_digest_sample_test(sample, features.keys, SIGNIFICANCE_LEVEL).drop("n")
        )
        run_concurrently(
            self._spark,
            lambda: self._sample.replace(
                sample.frame.filter("value IS NOT NULL").drop("n")
            ),
            lambda: self._verdicts.replace(results),
        )

    def _contenders(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows eligible for at least one column's sample. Very few qualify once the samples are full."""
        if not self._sample.exists():
            return batch_df
        max_digests = (
            self.sample()
            .groupBy("feature_no")
            .agg(F.max("digest"))
            .filter(count("digest") >= self._cap)
        )
        thresholds = dict(max_digests.collect())
        predicates = (
            is_finite(quoted(name))
            & (
                col("digest") < thresholds[feature_no]
                if feature_no in thresholds
                else lit(True)
            )
            for feature_no, name in enumerate(self._columns, 1)
        )
        return batch_df.filter(reduce(or_, predicates))
