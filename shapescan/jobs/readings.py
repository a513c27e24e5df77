"""Persisted daily profiles of scanner readings: incrementally updated exact profiles and mergeable sketches."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, to_date

from shapescan.functions.missing import is_finite
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.operators.numeric import PROFILE_QUANTILES
from shapescan.operators.sketches import merge_quantile_summaries, quantile_summaries
from shapescan.plans.staging import scratch_scope, stage
from shapescan.sources.arrivals import period_start, filter_received_between
from shapescan.sources.files import Location
from shapescan.sources.stores import (
    DatePartitionedTable,
    VersionedTable,
    overwrite_partitions,
    replace_table,
)

_DAY_KEYS = ("measured_on", "feature")
_STATISTICS = ("n", "mean", "variance", "q25", "median", "q75")
_PROFILE_SCHEMA = (
    "feature string, n bigint, mean double, variance double, q25 double, median double, q75 double, "
    "measured_on date"
)
_ONE_MICROSECOND = timedelta(microseconds=1)


def get_dated_readings(readings: DataFrame) -> DataFrame:
    """Return the finite readings that have a measurement timestamp, with its date as ``measured_on``."""
    valid_readings = readings.filter(
        is_finite("reading") & col("measured_at").isNotNull()
    )
    return valid_readings.selectExpr(
        "reading_id", "feature", "reading", "to_date(measured_at) AS measured_on"
    )


def to_daily_features(dated_readings: DataFrame) -> Features:
    return Features.long(dated_readings, "feature", "reading", by=["measured_on"])


def collect_measurement_days() -> Column:
    """Return an aggregate expression that collects the distinct measurement dates as strings."""
    return collect_set(col("measured_on").cast("string"))


def is_measured_on(days: Iterable[str]) -> Column:
    """Return a measurement date predicate that can be pushed down to Parquet to skip row groups."""
    return col("measured_on").isin([lit(day).cast("date") for day in days])


class DailyProfileStore:
    """Exact profiles per feature and measurement date, updated for late-arriving readings.

    Readings are partitioned by measurement date. A load reads only the affected partitions, skips ids
    they already contain, and recomputes the dates that gain readings. Progress is tracked as a row count
    and checksum per arrival date, so backdated rows are detected. Profiles are written first, then
    readings, then progress, and each step is safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._readings = DatePartitionedTable(
            spark, f"{folder}/readings", "measured_on"
        )
        self._progress = VersionedTable(
            spark, f"{folder}/progress", fold=DataFrame.distinct
        )
        self._profiles_path = f"{folder}/daily_profiles"

    def loaded_until(self) -> datetime | None:
        """Return the latest arrival time across completed loads, or None before the first load."""
        return (
            self._progress.read().agg(F.max("last_arrival")).first()[0]
            if self._progress.exists()
            else None
        )

    def catch_up(self, readings: DataFrame, period: str = "day") -> None:
        """Load all new ``readings``, one calendar ``period`` of arrival dates at a time."""
        with scratch_scope(self._spark):
            pending = self._pending(readings).withColumn(
                "period", period_start(col("received_on"), period)
            )
            for row in pending.select("period").distinct().orderBy("period").collect():
                self._load(
                    readings, pending.filter(col("period") == row.period).drop("period")
                )

    def load(self, readings: DataFrame, until: datetime | None = None) -> None:
        """Load the new rows in a batch of ``readings``, optionally only those received up to ``until``."""
        batch = filter_received_between(readings, None, until)
        with scratch_scope(self._spark):
            self._load(batch, self._pending(batch))

    def _pending(self, readings: DataFrame) -> DataFrame:
        """Return statistics for the arrival dates that are new or have changed since they were loaded."""
        arrival_stats = readings.groupBy(
            to_date("received_at").alias("received_on")
        ).agg(
            expr("count(1) AS n_rows"),
            expr("sum(cast(xxhash64(reading_id) AS decimal(28))) AS id_sum"),
            expr("cast(min(received_at) AS timestamp_ntz) AS first_arrival"),
            expr("cast(max(received_at) AS timestamp_ntz) AS last_arrival"),
        )
        return stage(
            arrival_stats.subtract(self._progress.read())
            if self._progress.exists()
            else arrival_stats
        ).frame

    def _load(self, readings: DataFrame, arrival_stats: DataFrame) -> None:
        first_arrival, last_arrival = arrival_stats.agg(
            F.min("first_arrival"), F.max("last_arrival")
        ).first()
        if first_arrival is None:
            return
        with scratch_scope(self._spark):
            valid_readings = get_dated_readings(
                filter_received_between(
                    readings, first_arrival - _ONE_MICROSECOND, last_arrival
                )
            )
            incoming = stage(valid_readings.distinct(), days=collect_measurement_days())
            existing = self._readings.read(
                incoming.observed["days"], incoming.frame.schema
            )
            new = stage(
                incoming.frame.join(existing, "reading_id", "left_anti"),
                days=collect_measurement_days(),
            )
            if new.n_rows:
                combined = new.frame.unionByName(
                    self._readings.read(new.observed["days"], new.frame.schema)
                )
                profiles = Frequencies.of(to_daily_features(combined)).describe(
                    PROFILE_QUANTILES
                )
                overwrite_partitions(
                    profiles.select(*_DAY_KEYS, *_STATISTICS),
                    self._profiles_path,
                    "measured_on",
                )
                self._readings.add(new.frame, new.observed["days"])
        self._progress.append(arrival_stats)

    def read(self) -> DataFrame:
        if not Location(self._spark, self._profiles_path).exists():
            return self._spark.createDataFrame([], _PROFILE_SCHEMA)
        return self._spark.read.schema(_PROFILE_SCHEMA).parquet(self._profiles_path)


def store_daily_summaries(readings: DataFrame, folder: str) -> DataFrame:
    """Store one quantile sketch per feature and day, and return the stored table."""
    summaries = quantile_summaries(to_daily_features(get_dated_readings(readings)))
    return replace_table(summaries, f"{folder}/daily_summaries")


def estimate_weekly_quartiles(daily_summaries: DataFrame) -> DataFrame:
    """Estimate quartiles per feature and week, plus all-time quartiles with a null ``week_start``."""
    periods = daily_summaries.selectExpr(
        "*", "explode(array(trunc(measured_on, 'week'), NULL)) AS week_start"
    )
    return merge_quantile_summaries(periods, ["feature", "week_start"])
