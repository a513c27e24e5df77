"""Frequency tables used to compute all exact order statistics.

The input is scanned once and counted by group and value, with partial aggregation before the
shuffle. Duplicate values collapse into one row and the counts are partitioned by value, so neither
a large group nor a frequent value causes task skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, lit, when

from shapescan.functions.literals import double
from shapescan.operators.features import Features
from shapescan.operators.moments import (
    power_sums,
    summaries_from_sums,
    with_moment_statistics,
)
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.ranking import with_ranks
from shapescan.plans.staging import StagedTable, stage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
EXTREMES = {"minimum": 0.0, "maximum": 1.0}

_MAX_SPLITTABLE_VALUE = 2.0**960


@dataclass(frozen=True)
class Frequencies:
    """A table with one ``frequency`` per unique combination of the ``keys`` and ``order`` columns.

    Missing values are kept as rows with a null value and frequency 0, so that a group with no
    values still appears in the results.
    """

    table: StagedTable
    keys: tuple[str, ...]
    order: tuple[str, ...] = ("value",)

    @classmethod
    def of(cls, features: Features) -> Frequencies:
        """Count the values of ``features`` in a single scan of the source table."""
        return cls.counted(features.values(), features.keys)

    @classmethod
    def counted(
        cls, values: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> Frequencies:
        """Count long-format rows by ``keys`` and ``value``, adding a column for each of ``extra_aggs``."""
        counts = values.groupBy(*keys, "value").agg(
            expr("count(value) AS frequency"), *extra_aggs
        )
        return cls(stage(counts), tuple(keys))

    @classmethod
    def summed(cls, counts: DataFrame, keys: Sequence[str]) -> Frequencies:
        """Build a frequency table by summing an existing ``frequency`` column by ``keys`` and ``value``."""
        totals = counts.groupBy(*keys, "value").agg(expr("sum(frequency) AS frequency"))
        return cls(stage(totals), tuple(keys))

    @classmethod
    def for_quantiles(
        cls, features: Features, probabilities: Mapping[str, float]
    ) -> Frequencies:
        """Build a compact table that is exact for the given quantiles, using two scans that shuffle only counts.

        The first scan counts values in bins about 1% wide to find the bins containing the quantiles. The
        second counts each distinct value in only those bins; all other bins are represented by their minimum.
        """
        keys = features.keys
        frequency = col("frequency")
        values = features.values().withColumn(
            "_cell", _round_to_leading_bits(col("value"))
        )
        bins = stage(
            values.groupBy(*keys, "_cell").agg(
                expr("min(value) AS value"),
                expr("max(value) AS _last"),
                expr("count(value) AS frequency"),
            )
        )
        is_target_bin = _quantile_rank_filter(probabilities)(
            col("n_before"), frequency
        ) & expr("(value < _last) <=> true")
        flagged = bins.reworked(
            with_ranks(bins, keys, ["value"], frequency).withColumn(
                "_is_opened", is_target_bin
            )
        )
        target_bins = flagged.projected(
            flagged.frame.filter("_is_opened").selectExpr(
                *keys, "_cell", "frequency AS _size"
            )
        )
        target_values = skew_aware_join(
            values, target_bins, [*keys, "_cell"], "_size"
        ).groupBy(*keys, "value")
        coarse_counts = flagged.frame.filter("NOT _is_opened").select(
            *keys, "value", "frequency"
        )
        return cls(
            stage(
                target_values.agg(expr("count(1) AS frequency")).union(coarse_counts)
            ),
            keys,
        )

    @property
    def frame(self) -> DataFrame:
        return self.table.frame

    def regrouped(self, keys: Sequence[str]) -> Frequencies:
        """Roll up the frequencies to ``keys``, summing over all other keys."""
        totals = self.frame.groupBy(*keys, "value").agg(
            expr("sum(frequency) AS frequency")
        )
        return Frequencies(self.table.reworked(totals), tuple(keys))

    def ranked(
        self, rank_filter: Callable[[Column, Column], Column] | None = None
    ) -> DataFrame:
        """Return the rows with ``n_before`` and their group's ``n``, ``mode_count`` and mean (``centre``)."""
        frequency = col("frequency")
        group_aggs = {
            "centre": (F.sum, expr("frequency * value")),
            "mode_count": (F.max, frequency),
        }
        ranked = with_ranks(
            self.table, self.keys, self.order, frequency, group_aggs, rank_filter
        )
        return ranked.withColumn("centre", expr("try_divide(centre, n)"))

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Compute ``n`` and the named quantiles per group. Oversized groups sort only slices containing a quantile."""
        ranked = self.ranked(_quantile_rank_filter(probabilities)).filter(
            "n_before IS NOT NULL"
        )
        return ranked.groupBy(*self.keys).agg(
            expr("max(n) AS n"), *_quantile_columns(probabilities)
        )

    def describe(
        self, probabilities: Mapping[str, float], *extra_aggs: Column
    ) -> DataFrame:
        """Compute the named quantiles, moment statistics, mode statistics and ``extra_aggs`` per group.

        Catalyst prunes any columns the caller does not select.
        """
        return describe_ranked(
            self.ranked(_quantile_rank_filter(probabilities)),
            self.keys,
            probabilities,
            *extra_aggs,
        )

    def moments(self, *extra_aggs: Column) -> DataFrame:
        """Run ``describe`` without quantiles, which avoids sorting oversized groups."""
        return self.describe({}, *extra_aggs)


def describe_ranked(
    ranked: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the statistics of ``Frequencies.describe`` from rows that are already ranked."""
    sums = ranked.groupBy(*keys).agg(
        *power_sums(),
        expr("count(value) AS n_distinct"),
        expr("min(value) FILTER (WHERE frequency = mode_count) AS mode"),
        expr("max(frequency) AS mode_count"),
        expr("count(value) FILTER (WHERE frequency = mode_count) AS n_modes"),
        *_quantile_columns(probabilities),
        *extra_aggs,
    )
    return with_moment_statistics(summaries_from_sums(sums))


def quantile_at(probability: str) -> Column:
    """Build an aggregate over ranked rows that linearly interpolates the value at 0-based position (n - 1) * p."""
    lower, upper = (
        f"min(if(n_before + frequency > {round_fn}((n - 1) * {probability}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    position = f"((max(n) - 1) * {probability})"
    return expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")


def _round_to_leading_bits(value: Column) -> Column:
    """Round to eight significant bits using Veltkamp splitting. The rounding is monotonic."""
    clamped = (
        when(value > _MAX_SPLITTABLE_VALUE, _MAX_SPLITTABLE_VALUE)
        .when(value < -_MAX_SPLITTABLE_VALUE, -_MAX_SPLITTABLE_VALUE)
        .otherwise(value)
    )
    scaled = clamped * float((1 << 45) + 1)
    return scaled - (scaled - clamped)


def _quantile_columns(probabilities: Mapping[str, float]) -> list[Column]:
    return [quantile_at(double(p)).alias(name) for name, p in probabilities.items()]


def _quantile_rank_filter(
    probabilities: Mapping[str, float],
) -> Callable[[Column, Column], Column]:
    """Build a predicate that checks whether a rank range is needed for any of the given quantiles."""
    if not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError(
            f"Quantiles must lie between 0 and 1, got {dict(probabilities)}"
        )

    def contains_quantile(n_before: Column, weight: Column) -> Column:
        probability_array = lit([float(p) for p in probabilities.values()]).cast(
            "array<double>"
        )
        return exists(
            probability_array,
            lambda p: ((col("n") - 1) * p).between(n_before - 1, n_before + weight),
        )

    return contains_quantile
