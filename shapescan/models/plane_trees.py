"""Exhaustive search for the most accurate feature subset and small oblique decision tree.

A tree's root plane splits all rows. A second plane splits the side with more training errors, and a
third splits the other side (Bennett, 1992). Each is the least-violation plane for the rows that
reach its node, and each leaf predicts its majority class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    expr,
    get,
    lit,
    row_number,
    transform,
    xxhash64,
)

from shapescan.models.least_violation import fit_least_violation_planes
from shapescan.models.linear import assign_fold, prepare_training_rows
from shapescan.models.scaling import fit_robust_scales, standardize
from shapescan.operators.features import Features
from shapescan.operators.frequencies import Frequencies
from shapescan.plans.arrays import as_matrix, register_module_by_value
from shapescan.plans.ranking import with_ranks
from shapescan.plans.settings import get_task_rows
from shapescan.plans.staging import StagedTable, frees_scratch, stage

register_module_by_value(__name__)

_SUBSET_BATCH_SIZE = 8
_SUBSETS_PER_TASK = 1024
_SUBSETS_PER_BLOCK = 1 << 15
_ROWS_AT_ONCE = 2048
_TASKS_PER_CORE = 4
_SINGLE_PRECISION_LIMIT = 1e4
_TREES_SCHEMA = (
    "subset bigint, fold int, places array<bigint>, planes array<double>, predictions array<boolean>, "
    "sample_correct array<bigint>"
)
_CORRECT_COUNTS_SCHEMA = "subset bigint, correct array<bigint>"


class _Trees(NamedTuple):
    """Fitted trees, indexed by subset and held-out fold: the root, lower and upper planes, and the
    predictions of the one-, two- and three-plane trees for each of the four leaves."""

    planes: np.ndarray
    predictions: np.ndarray


@frees_scratch
def search_plane_trees(
    table: DataFrame,
    is_positive: Column,
    columns: Sequence[str],
    id_column: str,
    max_features: int = 4,
    folds: int = 10,
    max_training_rows: int = 600,
    n_finalists: int = 20,
) -> DataFrame:
    """Rank trees of one, two and three planes on every subset of up to ``max_features`` columns by accuracy.

    Trees are fitted to a shared sample of ``max_training_rows`` rows, once per held-out fold. Every candidate
    is then scored on all labelled rows using out-of-fold predictions. ``n_records``, ``n_correct``,
    ``accuracy`` and ``search_rank`` cover all labelled rows, and ties go to the simpler candidate.
    ``is_finalist`` flags the top ``n_finalists`` for each feature count and plane count, and
    ``sample_accuracy`` is the held-out accuracy within the sample; neither affects the ranking.
    Missing values are imputed with the column median.
    """
    labelled = table.withColumns(
        {"fold": assign_fold(id_column, folds), "is_positive": is_positive}
    )
    labelled = labelled.filter("is_positive IS NOT NULL")
    scales = fit_robust_scales(
        Frequencies.of(Features.wide(labelled, columns)), columns
    )
    inputs = concat(standardize(scales), lit([0.0, 1.0]))
    rows = stage(
        prepare_training_rows(labelled, inputs, xxhash64(id_column).alias("priority"))
    )
    sample = _sample(rows, max_training_rows)
    trees = stage(
        _fit_subset_trees(table, sample, len(columns), max_features, folds),
        last_subset=F.max("subset"),
    )
    subsets = trees.frame.filter("fold = 0").selectExpr(
        "subset",
        "places",
        f"size(filter(places, no -> no < {len(columns)})) AS n_features",
        "sample_correct",
    )
    candidates = stage(
        subsets.join(_evaluate_held_out(rows, trees, folds), "subset")
        .selectExpr("*", "posexplode(correct) AS (pos, n_correct)")
        .withColumns(
            {"n_planes": expr("pos + 1"), "sample_correct": expr("sample_correct[pos]")}
        )
        .drop("pos", "correct")
    )

    rank_window = Window.partitionBy("n_features", "n_planes").orderBy(
        desc("n_correct"), "subset"
    )
    scored = candidates.frame.withColumn(
        "is_finalist", row_number().over(rank_window) <= n_finalists
    )
    scored = scored.selectExpr("*", "0 AS search", "-n_correct AS rarity")
    sort_keys = ["rarity", "n_planes", "n_features", "subset"]
    feature_indices = F.slice("places", 1, col("n_features")).cast("array<int>")
    names = transform(feature_indices, lambda index: get(lit(list(columns)), index))
    ranked = with_ranks(
        candidates.reworked(scored), ["search"], sort_keys, lit(1)
    ).withColumn("names", names)
    return ranked.selectExpr(
        "n_before + 1 AS search_rank",
        "array_join(names, ',') AS features",
        "n_features",
        "n_planes",
        "is_finalist",
        f"{rows.n_rows}L AS n_records",
        "n_correct",
        "try_divide(n_correct, n_records) AS accuracy",
        f"try_divide(sample_correct, {len(sample)}) AS sample_accuracy",
    )


def _sample(rows: StagedTable, max_rows: int) -> np.ndarray:
    """Collect the rows with the lowest ``priority``, prefiltering so only slightly over ``max_rows`` are sorted."""
    fraction = min(1.0, (max_rows + 8 * math.sqrt(max_rows) + 16) / max(1, rows.n_rows))
    prefiltered = rows.frame.filter(col("priority") / 2.0**64 + 0.5 <= fraction)
    sampled = (
        prefiltered.orderBy("priority", "inputs")
        .limit(max_rows)
        .drop("priority")
        .toArrow()
        .combine_chunks()
    )
    return as_matrix(sampled.to_batches()[0]) if len(sampled) else np.empty((0, 0))


def _fit_subset_trees(
    table: DataFrame, sample: np.ndarray, n_columns: int, max_features: int, folds: int
) -> DataFrame:
    """Fit the trees and return one row per subset and held-out fold.

    Subsets are decoded from integer ids, so the full list is never materialized in one process.
    ``sample_correct`` is the subset's total over all folds. An empty sample gives one placeholder tree per subset.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subsets = np.array(
                [
                    _decode_subset(i, n_columns, max_features)
                    for i in batch["id"].to_pylist()
                ]
            )
            if len(sample):
                planes, predictions = map(
                    np.vstack,
                    zip(
                        *(
                            _fit(sample, subset_batch, folds)
                            for subset_batch in _split_into_batches(subsets)
                        )
                    ),
                )
                correct = sum(
                    _count_correct(
                        sample[sample[:, 0] == fold],
                        subsets,
                        planes[:, fold],
                        predictions[:, fold],
                    )
                    for fold in range(folds)
                )
            else:
                planes = np.zeros((len(subsets), 1, 3, max_features + 1))
                predictions, correct = np.zeros(
                    (len(subsets), 1, 3, 4), bool
                ), np.zeros((len(subsets), 3), np.int64)
            for fold in range(planes.shape[1]):
                yield pa.record_batch(
                    {
                        "subset": batch["id"],
                        "fold": np.full(len(subsets), fold, np.int32),
                        "places": _to_list_array(subsets),
                        "planes": _to_list_array(planes[:, fold]),
                        "predictions": _to_list_array(predictions[:, fold]),
                        "sample_correct": _to_list_array(correct),
                    }
                )

    n_subsets = sum(math.comb(n_columns, size) for size in range(1, max_features + 1))
    subset_ids = table.sparkSession.range(
        n_subsets, numPartitions=1 + n_subsets // _SUBSETS_PER_TASK
    )
    return subset_ids.mapInArrow(fit_partition, _TREES_SCHEMA)


def _evaluate_held_out(rows: StagedTable, trees: StagedTable, folds: int) -> DataFrame:
    """Count each subset's correct out-of-fold predictions for one, two and three planes, as the array ``correct``.

    Within a fold, every row block is cogrouped with every tree block. Block sizes are bounded, so more rows or
    subsets increase the task count, not the task size. Rows are assigned to blocks by position, since ids may repeat.
    """
    spark = rows.frame.sparkSession
    n_row_blocks = 1 + rows.n_rows // get_task_rows(spark)
    min_tree_blocks = (
        _TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // (folds * n_row_blocks)
    )
    n_tree_blocks = 1 + max(
        min_tree_blocks, (trees.observed["last_subset"] or 0) // _SUBSETS_PER_BLOCK
    )
    row_blocks = rows.frame.drop("priority").selectExpr(
        "*",
        f"int(pmod(xxhash64(monotonically_increasing_id()), {n_row_blocks})) AS row_block",
    )
    tree_blocks = trees.frame.drop("sample_correct").selectExpr(
        "*", f"int(subset % {n_tree_blocks}) AS tree_block"
    )
    keys = ["fold", "row_block", "tree_block"]

    def replicate(blocks: DataFrame, block_column: str, n_replicas: int) -> GroupedData:
        replicated = blocks.selectExpr(
            "*", f"explode(sequence(0, {n_replicas - 1})) AS {block_column}"
        )
        return replicated.repartition(
            folds * n_row_blocks * n_tree_blocks, *keys
        ).groupBy(*keys)

    pairs = replicate(row_blocks, "tree_block", n_tree_blocks).cogroup(
        replicate(tree_blocks, "row_block", n_row_blocks)
    )
    totals = array(*(F.sum(col("correct")[i]) for i in range(3)))
    return (
        pairs.applyInArrow(_evaluate_block, _CORRECT_COUNTS_SCHEMA)
        .groupBy("subset")
        .agg(totals.alias("correct"))
    )


def _evaluate_block(rows: pa.Table, trees: pa.Table) -> pa.Table:
    def to_ndarray(name: str, *shape: int) -> np.ndarray:
        return (
            trees[name]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(trees), *shape)
        )

    correct = np.zeros((len(trees), 3), np.int64)
    if len(rows) and len(trees):
        held_out = as_matrix(
            rows.select(["fold", "class", "inputs"]).combine_chunks().to_batches()[0]
        )
        planes = to_ndarray("planes", 3, -1)
        predictions = to_ndarray("predictions", 3, 4)
        correct = _count_correct(
            held_out, to_ndarray("places", -1), planes, predictions
        )
    return pa.table({"subset": trees["subset"], "correct": _to_list_array(correct)})


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert to an Arrow list array with one flattened list per entry along the first axis."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * math.prod(values.shape[1:])
    return pa.ListArray.from_arrays(offsets, values.ravel())


def _decode_subset(number: int, n_columns: int, max_features: int) -> list[int]:
    """Decode a subset id into input indices, padded with the zero input and ending with the intercept input."""
    size = 1
    while number >= (n_combinations := math.comb(n_columns, size)):
        number, size = number - n_combinations, size + 1
    indices = []
    for index in range(n_columns):
        n_with_column = (
            math.comb(n_columns - index - 1, size - len(indices) - 1)
            if len(indices) < size
            else 0
        )
        if number < n_with_column:
            indices.append(index)
        else:
            number -= n_with_column
    return [*indices, *[n_columns] * (max_features - size), n_columns + 1]


def _split_into_batches(subsets: np.ndarray) -> list[np.ndarray]:
    return np.split(
        subsets, range(_SUBSET_BATCH_SIZE, len(subsets), _SUBSET_BATCH_SIZE)
    )


def _fit(sample: np.ndarray, subsets: np.ndarray, folds: int) -> _Trees:
    """Fit trees per subset and held-out fold. Each row of ``sample`` holds a record's fold, class and inputs."""
    labels = sample[:, 1] > 0
    inputs = sample[:, 2:].T[subsets]
    if np.abs(sample).max() < _SINGLE_PRECISION_LIMIT:
        inputs = inputs.astype(np.float32)
    train_mask = (sample[:, 0] != np.arange(folds)[:, None])[None, :, None]
    root = fit_least_violation_planes(inputs, labels, train_mask)
    above_root = root @ inputs[:, None] > 0
    side_masks = np.concatenate([~above_root, above_root], axis=2) & train_mask
    planes = np.concatenate(
        [root, fit_least_violation_planes(inputs, labels, side_masks)], axis=2
    )

    leaf_masks = (
        _leaf_indices(planes @ inputs[:, None])[:, :, None] == np.arange(4)[:, None]
    ) & train_mask
    leaf_counts = np.stack(
        [
            np.count_nonzero(leaf_masks & (labels == label), axis=-1)
            for label in (False, True)
        ]
    )
    side_counts = leaf_counts[..., ::2] + leaf_counts[..., 1::2]
    side_preds = np.repeat(side_counts[1] > side_counts[0], 2, axis=-1)
    leaf_preds = leaf_counts[1] > leaf_counts[0]
    is_split_first = (
        side_counts.min(axis=0).argmax(axis=-1)[..., None] == np.arange(4) // 2
    )
    return _Trees(
        planes,
        np.stack(
            [side_preds, np.where(is_split_first, leaf_preds, side_preds), leaf_preds],
            axis=2,
        ),
    )


def _leaf_indices(scores: np.ndarray) -> np.ndarray:
    root, lower, upper = np.moveaxis(scores > 0, -2, 0)
    return 2 * root + np.where(root, upper, lower)


def _count_correct(
    held_out: np.ndarray, subsets: np.ndarray, planes: np.ndarray, predicted: np.ndarray
) -> np.ndarray:
    """Count correct predictions on one held-out fold, per subset and number of planes."""
    leaf_counts = np.zeros((2, len(subsets), 4), np.int64)
    batches = list(zip(_split_into_batches(subsets), _split_into_batches(planes)))
    for label in (0, 1):
        class_inputs = held_out[held_out[:, 1] == label, 2:]
        for start in range(0, len(class_inputs), _ROWS_AT_ONCE):
            inputs = np.ascontiguousarray(class_inputs[start : start + _ROWS_AT_ONCE].T)
            leaf_counts[label] += np.vstack(
                [
                    _leaf_counts(weights @ inputs[indices])
                    for indices, weights in batches
                ]
            )
    return np.where(predicted, leaf_counts[1, :, None], leaf_counts[0, :, None]).sum(
        axis=-1
    )


def _leaf_counts(scores: np.ndarray) -> np.ndarray:
    """Count rows per subset in each of the four leaves (see ``_leaf_indices``) using bit-packed masks."""
    root, lower, upper = np.packbits(scores > 0, axis=-1).swapaxes(0, 1)
    counts = np.bitwise_count(
        np.stack([~root & lower, root & ~upper, root & upper])
    ).sum(axis=-1, dtype=np.int32)
    return np.vstack([scores.shape[-1] - counts.sum(axis=0), counts]).T
