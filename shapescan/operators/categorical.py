"""Dictionaries, counts and code statistics of categorical columns.

A category's *code* is its zero-based index among the column's sorted categories. Only
``categorical_profile`` collects a dictionary into a single row or task; the other operators support
high-cardinality columns with as many categories as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from shapescan.functions.literals import quoted
from shapescan.operators.category_counts import (
    SLOT_PREFIX,
    CategoryCounts,
    category_text,
    unpivot_categories,
    mode_category,
    with_codes,
)
from shapescan.operators.columns import (
    CATEGORICAL,
    resolve_columns_by_kind,
    name_at,
    restore_group_names,
    alias_group_columns,
)
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.ranking import with_ranks
from shapescan.plans.staging import StagedTable, frees_scratch, stage

_CODE_QUANTILES = {
    "median_code": 0.5,
    "q25_code": 0.25,
    "q50_code": 0.5,
    "q75_code": 0.75,
}
_CODE_COLUMNS = (
    "mean_code",
    "median_code",
    "variance_code",
    "q25_code",
    "q50_code",
    "q75_code",
)


def distinct_categories(
    table: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return each column's distinct categories, sorted by column position and then by ascending category."""
    names, counts = _count_categories(table, columns, exclude)
    present = counts.table.frame.filter("frequency > 0").orderBy(
        "feature_no", *counts.slots
    )
    return present.select(*_feature_columns(names), category_text(counts.slots))


def category_dictionary(
    table: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return one row per column and category, with its ``code`` and ``frequency``."""
    names, counts = _count_categories(table, columns, exclude)
    dictionary = with_codes(counts.table, counts.keys, counts.slots).filter(
        "frequency > 0"
    )
    return dictionary.select(
        *_feature_columns(names), "code", category_text(counts.slots), "frequency"
    )


def value_counts(
    table: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return each category's frequency, share and rank (by descending frequency, then ascending category)."""
    names, counts = _count_categories(table, columns, exclude)
    present = counts.table.frame.filter("frequency > 0").withColumn(
        "rarity", -col("frequency")
    )
    ranked = with_ranks(
        counts.table.projected(present),
        counts.keys,
        ["rarity", *counts.slots],
        lit(1),
        {"n_present": (F.sum, col("frequency"))},
    )
    return ranked.select(
        *_feature_columns(names),
        expr("n_before + 1 AS frequency_rank"),
        category_text(counts.slots),
        "frequency",
        expr("frequency / n_present AS share"),
    )


@frees_scratch
def categorical_mode(
    table: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return each column's mode and its count without a ranking pass. Ties go to the smallest category."""
    names, counts = _count_categories(table, columns, exclude)
    mode_agg = F.min(struct((-col("frequency")).alias("rarity"), *counts.slots)).alias(
        "top"
    )
    modes = (
        counts.table.frame.groupBy("feature_no")
        .agg(mode_agg)
        .select("feature_no", "top.*")
    )
    return modes.select(
        *_feature_columns(names),
        category_text(counts.slots).alias("mode"),
        expr("-rarity AS mode_count"),
    )


@frees_scratch
def code_statistics(
    table: DataFrame,
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the mode (lowest code on ties), mean, variance and quartiles of the rows' category codes.

    With ``by``, codes are still assigned over the whole table so that groups are comparable.
    """
    names, counts = _count_categories(table, columns, exclude, by)
    statistics = "n", "n_categories", "mode", "mode_code", "mode_count", *_CODE_COLUMNS
    return restore_group_names(
        _describe_codes(counts).select(
            *counts.keys[:-1], *_feature_columns(names), *statistics
        )
    )


def categorical_profile(
    table: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the code statistics, plus all categories and their counts as two arrays in code order.

    If a column has too many categories to fit in one row, use ``category_dictionary`` and
    ``code_statistics`` to get the same information.
    """
    names, counts = _count_categories(table, columns, exclude)
    entries = "sort_array(collect_list(if(frequency > 0, struct(value, category, frequency), NULL)))"
    return _describe_codes(counts, expr(entries).alias("entries")).select(
        *_feature_columns(names),
        "n",
        col("entries.category").alias("categories"),
        col("entries.frequency").alias("category_counts"),
        "mode",
        *_CODE_COLUMNS,
    )


def ordinal_encode(
    table: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Add a ``<name>_code`` column for each categorical column, preserving nulls."""
    selected = resolve_columns_by_kind(table, CATEGORICAL, columns, exclude)
    existing = {name.lower() for name in table.columns}
    conflicts = [name for name in selected if f"{name}_code".lower() in existing]
    if conflicts:
        raise ValueError(
            f"The table already has a <name>_code column for {conflicts}; rename or drop it"
        )
    names, counts = _count_categories(table, columns, exclude)
    text_bytes = f"coalesce(octet_length({SLOT_PREFIX}string), 0)"
    entry_bytes = (
        f"32L + {text_bytes}" if f"{SLOT_PREFIX}string" in counts.slots else "32L"
    )
    size_metrics = {
        f"bytes_{feature_no}": expr(
            f"sum(if(feature_no = {feature_no}, {entry_bytes}, 0))"
        )
        for feature_no in range(1, len(names) + 1)
    }
    codes = stage(with_codes(counts.table, counts.keys, counts.slots), **size_metrics)
    lookups = []
    for feature_no, name in enumerate(names, 1):
        slot = SLOT_PREFIX + table.schema[name].dataType.typeName()
        entries = codes.frame.filter(f"feature_no = {feature_no}").selectExpr(
            f"{slot} AS _category",
            f"code AS {quoted(name + '_code')}",
            "n_rows AS _n_rows",
        )
        lookups.append(
            (
                name,
                StagedTable(
                    entries, codes.n_rows, codes.observed[f"bytes_{feature_no}"]
                ),
            )
        )
    encoded = _look_up_codes(table, lookups)
    return encoded.selectExpr(
        *map(quoted, [*table.columns, *(f"{name}_code" for name in names)])
    )


def _look_up_codes(
    rows: DataFrame, lookups: Sequence[tuple[str, StagedTable]]
) -> DataFrame:
    """Join each dictionary to ``rows``, staging between consecutive shuffle joins as each reads its input twice."""
    previous_needs_shuffle = False
    for name, dictionary in sorted(lookups, key=lambda lookup: -lookup[1].n_bytes):
        needs_shuffle = not dictionary.fits_broadcast()
        if previous_needs_shuffle and needs_shuffle:
            rows = stage(rows).frame
        with_join_key = rows.withColumn("_category", col(quoted(name)))
        rows = skew_aware_join(
            with_join_key, dictionary, ["_category"], "_n_rows"
        ).drop("_category", "_n_rows")
        previous_needs_shuffle = needs_shuffle
    return rows


def _count_categories(
    table: DataFrame,
    columns: Sequence[str] | None,
    exclude: Sequence[str],
    by: Sequence[str] = (),
) -> tuple[tuple[str, ...], CategoryCounts]:
    names = resolve_columns_by_kind(table, CATEGORICAL, columns, [*exclude, *by])
    table, by = alias_group_columns(table, by)
    return names, CategoryCounts.counted(
        unpivot_categories(table, names, by), [*by, "feature_no"]
    )


def _describe_codes(counts: CategoryCounts, *extra_aggs: Column) -> DataFrame:
    stats = counts.code_frequencies().describe(
        _CODE_QUANTILES, mode_category(), *extra_aggs
    )
    code_stats = stats.withColumnsRenamed(
        {name: f"{name}_code" for name in ("mean", "variance", "mode")}
    )
    return code_stats.withColumnsRenamed(
        {"n_distinct": "n_categories", "mode_category": "mode"}
    )


def _feature_columns(names: Sequence[str]) -> list[Column]:
    return [name_at(names, "feature_no").alias("feature"), col("feature_no")]
