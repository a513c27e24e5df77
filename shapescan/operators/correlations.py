"""Covariances and correlations of all column pairs, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shapescan.functions.literals import quoted
from shapescan.operators.columns import NUMERIC, resolve_columns_by_kind, name_at
from shapescan.operators.features import append_null_row
from shapescan.plans.arrays import as_matrix, register_module_by_value
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.staging import stage

register_module_by_value(__name__)

_PAIR_KEYS = ("a", "b")
_PARTIAL_COLUMNS = [
    *_PAIR_KEYS,
    "n",
    "cross",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
]
_PARTIAL_SCHEMA = ", ".join(
    f"{name} {'int' if name in _PAIR_KEYS else 'double'}" for name in _PARTIAL_COLUMNS
)
_CANCELLATION_THRESHOLD = 1e-3


def correlations(
    table: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, sample covariance and Pearson correlation for each pair of numeric columns.

    Matrix products reduce each batch to one partial aggregate per column pair, which Spark then
    merges. The table is scanned once, and rows are never exploded into pairs.
    """
    names = resolve_columns_by_kind(table, NUMERIC, columns, exclude)
    numeric_df = table.selectExpr(
        *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(names))
    )
    partials = stage(
        append_null_row(numeric_df).mapInArrow(_summarize_batches, _PARTIAL_SCHEMA)
    )
    global_means = partials.frame.groupBy(*_PAIR_KEYS).agg(
        expr("count(1) AS n_parts"),
        *(
            expr(f"try_divide(sum(n * mean_{side}), sum(n)) AS centre_{side}")
            for side in _PAIR_KEYS
        ),
    )
    merged = (
        skew_aware_join(
            partials.frame, partials.reworked(global_means), _PAIR_KEYS, "n_parts"
        )
        .selectExpr("*", "mean_a - centre_a AS shift_a", "mean_b - centre_b AS shift_b")
        .groupBy(*_PAIR_KEYS)
        .agg(
            expr("bigint(sum(n)) AS n"),
            expr("sum(cross + n * shift_a * shift_b) AS cross"),
            expr("sqrt(sum(squares_a + n * shift_a * shift_a)) AS norm_a"),
            expr("sqrt(sum(squares_b + n * shift_b * shift_b)) AS norm_b"),
            expr(" AND ".join(map(_has_variance_sql, _PAIR_KEYS))).alias("both_vary"),
        )
    )
    return merged.select(
        name_at(names, "a").alias("feature_a"),
        name_at(names, "b").alias("feature_b"),
        "n",
        expr("if(n > 1, if(both_vary, cross / (n - 1), 0), NULL) AS covariance"),
        expr(
            "if(both_vary, greatest(-1, least(1, try_divide(cross, norm_a * norm_b))), NULL) AS correlation"
        ),
    )


def _has_variance_sql(side: str) -> str:
    """Build a SQL predicate that checks one side of a pair for nonzero variance.

    The check is exact: a constant batch has exactly that constant as its mean and a zero sum of squares.
    """
    mean = f"if(n > 0, mean_{side}, NULL)"
    return f"(max(squares_{side}) > 0 OR min({mean}) < max({mean}))"


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates for every column pair in each batch.

    Matrix entry (i, j) describes column i over the rows where column j is also finite. If those rows
    are far enough from the column's median to cause catastrophic cancellation, the pair is
    recomputed separately.
    """
    for batch in batches:
        values = as_matrix(batch)
        is_finite = np.isfinite(values)
        indicator = is_finite.astype(float)
        pivot = np.array(
            [_upper_median(column[mask]) for column, mask in zip(values.T, is_finite.T)]
        )
        centred = np.where(is_finite, values - pivot, 0.0)
        n = indicator.T @ indicator
        shift = centred.T @ indicator / np.maximum(n, 1)
        mean = pivot[:, None] + shift
        sum_sq = (centred * centred).T @ indicator - n * shift * shift
        comoment = centred.T @ centred - n * shift * shift.T
        for i, j in np.argwhere(sum_sq < _CANCELLATION_THRESHOLD * n * shift * shift):
            pair = values[np.ix_(is_finite[:, i] & is_finite[:, j], [i, j])]
            pair_mean = pair[0] + (pair - pair[0]).mean(axis=0)
            mean[i, j] = pair_mean[0]
            sum_sq[i, j], comoment[i, j] = (pair[:, 0] - pair_mean[0]) @ (
                pair - pair_mean
            )
            comoment[j, i] = comoment[i, j]
        a, b = np.triu_indices(values.shape[1], 1)
        columns = [np.int32(a + 1), np.int32(b + 1), n[a, b], comoment[a, b]]
        yield pa.record_batch(
            [*columns, mean[a, b], mean[b, a], sum_sq[a, b], sum_sq[b, a]],
            _PARTIAL_COLUMNS,
        )


def _upper_median(values: np.ndarray) -> float:
    return (
        np.partition(values, len(values) // 2)[len(values) // 2] if len(values) else 0.0
    )
