"""Equal-width histograms whose edges and counts match NumPy's exactly.

Edge i is ``i * ((high - low) / bins) + low`` and the last edge is exactly ``high``. Each bin includes
its lower edge; the last bin also includes its upper edge. Empty bins are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_divide

from shapescan.operators.features import Features
from shapescan.operators.frequencies import EXTREMES, QUARTILES, Frequencies
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.projections import with_bucket
from shapescan.plans.staging import frees_scratch, stage

BINS = 30

_BIN_COLUMNS = ("bin", "bin_lower", "bin_upper", "frequency")
_MARKERS = ("q1", "median", "q3", "iqr")


@frees_scratch
def histogram(source: Features | DataFrame, bins: int = BINS) -> DataFrame:
    """Compute each feature's frequency and share per bin, between its minimum and maximum.

    All groups of a feature use the same bins, so that they can be overlaid. The range is the value
    plus and minus 0.5 for a constant feature, and 0 to 1 for an empty one. Scans the input twice
    and shuffles only bin counts.
    """
    features = Features.of(source)
    values = features.values()
    key = features.feature_key
    extremes = values.groupBy(key).agg(
        expr("min(value) AS minimum"),
        expr("max(value) AS maximum"),
        expr("count(1) AS n"),
    )
    ranges = stage(extremes.select(key, "n", *_range_columns()))
    joined = skew_aware_join(values, ranges, [key], "n").selectExpr(
        "*", "bigint(value IS NOT NULL) AS frequency"
    )
    return features.named(
        _count_bins(joined, features.keys, bins), *_BIN_COLUMNS, "share"
    )


@frees_scratch
def annotated_histogram(source: Features | DataFrame, bins: int = BINS) -> DataFrame:
    """Compute separate bins, quartiles and the interquartile range per feature and group, for plotting."""
    features = Features.of(source)
    return features.named(
        annotated_histogram_from_frequencies(Frequencies.of(features), bins)
    )


def annotated_histogram_from_frequencies(
    frequencies: Frequencies, bins: int = BINS
) -> DataFrame:
    """Compute ``annotated_histogram`` from a frequency table shared with other results."""
    keys = frequencies.keys
    quantiles = frequencies.quantiles(QUARTILES | EXTREMES)
    markers = quantiles.select(
        *keys, "n", *_range_columns(), *QUARTILES, expr("q3 - q1 AS iqr")
    )
    joined = skew_aware_join(
        frequencies.frame, frequencies.table.reworked(markers), keys, "n"
    )
    return _count_bins(joined, keys, bins, _MARKERS).select(
        *keys, *_BIN_COLUMNS, *_MARKERS
    )


def with_bin(df: DataFrame, bins: int) -> DataFrame:
    """Add the ``bin`` index of ``value`` within the range given by the ``low`` and ``high`` columns.

    The value is compared directly with the bin edges. Dividing by the bin width instead, as
    ``width_bucket`` does, rounds differently and misplaces values that lie on an edge.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, got {bins}")
    df = df.withColumn("width", (col("high") - col("low")) / bins)
    return with_bucket(df, "bin", bins - 1, lambda k: f"{_bin_edge_sql(k)} <= value")


def _range_columns() -> list[Column]:
    return [
        expr("coalesce(if(minimum = maximum, minimum - 0.5D, minimum), 0) AS low"),
        expr("coalesce(if(minimum = maximum, maximum + 0.5D, maximum), 1) AS high"),
    ]


def _bin_edge_sql(index_sql: str) -> str:
    return f"({index_sql}) * width + low"


def _count_bins(
    df: DataFrame,
    keys: Sequence[str],
    bins: int,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Sum ``frequency`` per bin and add the empty bins. ``passthrough_columns`` must be constant per group."""
    passthrough_aggs = [
        expr(f"max({name}) AS {name}")
        for name in ("low", "high", "width", *passthrough_columns)
    ]
    return (
        with_bin(df, bins)
        .groupBy(*keys, "bin")
        .agg(expr("sum(frequency) AS frequency"), *passthrough_aggs)
        .groupBy(*keys)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(bigint(bin), frequency))) AS filled"
            ),
            expr("sum(frequency) AS n"),
            *passthrough_aggs,
        )
        .withColumn("bin", expr(f"explode(sequence(0L, {bins - 1}L))"))
        .withColumns(
            {
                "bin_lower": expr(_bin_edge_sql("bin")),
                "bin_upper": expr(
                    f"if(bin = {bins - 1}, high, {_bin_edge_sql('bin + 1')})"
                ),
                "frequency": expr("coalesce(try_element_at(filled, bin), 0)"),
            }
        )
        .withColumn("share", try_divide("frequency", "n"))
    )
