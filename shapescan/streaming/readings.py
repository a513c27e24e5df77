"""Streaming jobs over scanner readings. Rows with the same ``reading_id`` are exact duplicates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date
from pyspark.sql.streaming import DataStreamWriter

from shapescan.functions.missing import finite_or_null, is_finite
from shapescan.jobs.readings import is_measured_on, collect_measurement_days
from shapescan.operators.features import Features
from shapescan.operators.histograms import BINS, with_bin
from shapescan.operators.moments import (
    merge_summaries,
    moment_summaries,
    with_moment_statistics,
)
from shapescan.operators.numeric import quantiles
from shapescan.operators.outliers import outlier_direction
from shapescan.plans.arrays import deduplicate_within_batches
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import measure_table, scratch_scope, stage
from shapescan.sources.stores import DatePartitionedTable, overwrite_partitions
from shapescan.streaming.base import StreamingJob

_DAY_KEYS = ("feature", "measured_on")
_DAY_SCHEMA = (
    "feature string, n bigint, n_missing bigint, minimum double, maximum double, mean double, "
    "std double, skewness double, measured_on date"
)


class StreamingDailyProfile(StreamingJob):
    """Computes moments per feature and measurement date. Undated and late rows go to a side table.

    Lateness depends only on a row's own timestamps and there is no watermark, so rows may arrive out of order.
    Rows are deduplicated against the stored ids for the dates in each micro-batch. Each micro-batch overwrites
    those date partitions, so the latest days are published without waiting for their window to close.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, late_after_hours: int = 48
    ) -> None:
        super().__init__(spark, output_dir)
        self._late_after_hours = late_after_hours
        self._ids = DatePartitionedTable(
            spark, f"{output_dir}/reading_ids", "measured_on"
        )
        self._summaries = self._table("batch_summaries", fold=_merge_daily_summaries)

    def current(self) -> DataFrame:
        return self._spark.read.schema(_DAY_SCHEMA).parquet(
            f"{self._folder}/daily_profiles"
        )

    def set_aside(self) -> DataFrame:
        """Return the late and undated rows seen so far."""
        return self._appended("set_aside")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_on_time = expr(
            f"(received_at - measured_at <= INTERVAL {self._late_after_hours} HOURS) <=> true"
        )
        on_time_readings = stream.filter(is_on_time).select(
            "reading_id",
            "feature",
            to_date("measured_at").alias("measured_on"),
            finite_or_null(col("reading")).alias("value"),
        )
        return {
            "daily_profiles": self._each_batch(on_time_readings, self._add_batch),
            "set_aside": self._appending(stream.filter(~is_on_time), "set_aside"),
        }

    def _add_batch(self, readings: DataFrame, batch_id: int) -> None:
        """Write the batch's summaries once, before its ids, so a replay neither loses nor double-counts rows."""
        staged = stage(
            readings.distinct(),
            days=collect_measurement_days(),
            low=F.min("reading_id"),
            high=F.max("reading_id"),
        )
        ids = staged.frame.select("reading_id", "measured_on")
        affected_days = staged.observed["days"]
        in_id_range = col("reading_id").between(
            staged.observed["low"], staged.observed["high"]
        )
        existing_ids = self._ids.read(affected_days, ids.schema).filter(in_id_range)
        new_readings = stage(
            staged.frame.join(existing_ids, "reading_id", "left_anti")
        ).frame
        n_missing = expr("count_if(value IS NULL) AS n_missing")
        self._summaries.append(
            moment_summaries(new_readings, _DAY_KEYS, n_missing), batch_id
        )
        self._ids.add(new_readings.select(*ids.columns), affected_days)
        daily_stats = with_moment_statistics(
            _merge_daily_summaries(
                self._summaries.read().filter(is_measured_on(affected_days))
            )
        )
        daily_profiles = daily_stats.drop("m2", "m3", "m4", "variance", "kurtosis")
        overwrite_partitions(
            daily_profiles, f"{self._folder}/daily_profiles", "measured_on"
        )


class StreamingHistogram(StreamingJob):
    """Counts readings per feature and bin over the operating ranges in ``limits``.

    Bin -1 is the underflow bin, and the bin after the last is the overflow bin. Duplicates can
    arrive arbitrarily late, so every id is kept in the on-disk state store.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, limits: DataFrame, bins: int = BINS
    ) -> None:
        super().__init__(spark, output_dir)
        self._limits = limits
        self._bins = bins
        self._counts = self._table("counts")

    def current(self) -> DataFrame:
        return self._counts.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        ranges = self._limits.selectExpr(
            "feature", "lower_limit AS low", "upper_limit AS high"
        )
        ranges = ranges.filter(
            is_finite("low") & is_finite("high") & (col("low") < col("high"))
        )
        readings = stream.filter(is_finite("reading")).selectExpr(
            "reading_id", "feature", "reading AS value"
        )
        bin_expr = f"bigint(CASE WHEN value < low THEN -1 WHEN value > high THEN {self._bins} ELSE bin END) AS bin"
        binned = with_bin(
            skew_aware_join(readings, measure_table(ranges), ["feature"]), self._bins
        )
        counts = (
            deduplicate_within_batches(
                binned.selectExpr("reading_id", "feature", bin_expr), "reading_id"
            )
            .dropDuplicates(["reading_id"])
            .groupBy("feature", "bin")
            .agg(expr("count(1) AS frequency"))
        )
        writer = self._each_batch(
            counts, lambda batch_df, _: self._counts.replace(batch_df)
        )
        return {"counts": writer.outputMode("complete")}


class StreamingOutlierAlerts(StreamingJob):
    """Emits one alert per reading received at or after ``since`` that is outside its feature's baseline IQR fences.

    Deduplication runs after the outlier filter, so only the ids of alerts are kept in state.
    """

    def __init__(self, spark: SparkSession, output_dir: str, since: datetime) -> None:
        super().__init__(spark, output_dir)
        self._since = since
        self._baseline = self._table("baseline")

    def store_baseline(self, history: DataFrame) -> None:
        """Store the quartiles of the readings received before ``since``. An existing baseline is never updated."""
        if self._baseline.exists():
            return
        baseline_rows = history.filter(~self._is_judged() & is_finite("reading"))
        readings = baseline_rows.select("reading_id", "feature", "reading").distinct()
        with scratch_scope(self._spark):
            self._baseline.replace(
                quantiles(
                    Features.long(readings, "feature", "reading"),
                    {"q1": 0.25, "q3": 0.75},
                )
            )

    def current(self) -> DataFrame:
        return self._appended("alerts")

    def _is_judged(self) -> Column:
        return expr(f"received_at >= TIMESTAMP_NTZ '{self._since.isoformat()}'")

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        monitored_readings = stream.filter(self._is_judged() & is_finite("reading"))
        alerts = (
            skew_aware_join(
                monitored_readings,
                measure_table(self._baseline.read()),
                ["feature"],
                "n",
            )
            .selectExpr("reading_id", "lab_id", "feature", "reading", "q1", "q3")
            .withColumn("direction", outlier_direction("reading"))
            .filter("direction IS NOT NULL")
        )
        return {
            "alerts": self._appending(
                deduplicate_within_batches(alerts, "reading_id").dropDuplicates(
                    ["reading_id"]
                ),
                "alerts",
            )
        }


def _merge_daily_summaries(summaries: DataFrame) -> DataFrame:
    return merge_summaries(summaries, _DAY_KEYS, expr("sum(n_missing) AS n_missing"))
