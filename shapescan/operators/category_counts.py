"""Category counts and ordinal codes used to compute all categorical statistics.

Categories are sorted ascending by their native type: strings by code point, false before true, and
dates and timestamps chronologically. A category's *code* is its 0-based index in that order. Null
is not a category.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shapescan.functions.literals import quoted
from shapescan.operators.columns import CATEGORICAL, resolve_columns_by_kind
from shapescan.operators.features import append_null_row
from shapescan.operators.frequencies import Frequencies
from shapescan.plans.lookup import skew_aware_join
from shapescan.plans.ranking import with_ranks
from shapescan.plans.staging import StagedTable, stage

SLOT_PREFIX = "_as_"


@dataclass(frozen=True)
class CategoryCounts:
    """Row counts per group, feature and category, as ``n_rows`` and ``frequency`` (0 for nulls).

    Features of different types share the table through one *slot* column per data type. Each row
    populates the slot for its feature's type, which preserves the native sort order and defers the
    cast to string until after aggregation.
    """

    table: StagedTable
    keys: tuple[str, ...]

    @classmethod
    def counted(cls, values: DataFrame, keys: Sequence[str]) -> CategoryCounts:
        """Count categories in the long-format output of ``unpivot_categories``."""
        slots = _slot_columns(values)
        counts = values.groupBy(*keys, *slots).agg(expr("count(1) AS n_rows"))
        is_not_null = " OR ".join(f"{slot} IS NOT NULL" for slot in slots)
        return cls(
            stage(counts.selectExpr("*", f"if({is_not_null}, n_rows, 0) AS frequency")),
            tuple(keys),
        )

    @property
    def slots(self) -> list[str]:
        return _slot_columns(self.table.frame)

    def coded(self) -> StagedTable:
        """Return the counts with a ``code`` column. All groups of a feature share the same encoding."""
        category_keys = ["feature_no", *self.slots]
        if self.keys == ("feature_no",):
            return self.table.reworked(with_codes(self.table, self.keys, self.slots))
        totals = self.table.frame.groupBy(*category_keys).agg(
            expr("sum(frequency) AS frequency"), expr("count(1) AS n_groups")
        )
        codes = with_codes(self.table.reworked(totals), ["feature_no"], self.slots)
        code_lookup = self.table.reworked(codes.drop("frequency"))
        return self.table.reworked(
            skew_aware_join(self.table.frame, code_lookup, category_keys, "n_groups")
        )

    def code_frequencies(self) -> Frequencies:
        """Return the frequency table of the codes, including each ``category`` as a string."""
        encoded = self.coded()
        frequencies_df = encoded.frame.select(
            *self.keys,
            expr("double(code) AS value"),
            "frequency",
            category_text(self.slots),
        )
        return Frequencies(encoded.projected(frequencies_df), self.keys)


def unpivot_categories(
    table: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into rows of ``by``, ``feature_no`` and the slot columns.

    Ungrouped input is padded with a null row so that every column has a result even if the table is empty.
    """
    type_names = [table.schema[name].dataType.typeName() for name in names]
    if not names:
        return table.selectExpr(
            *by, "0 AS feature_no", f"'' AS {SLOT_PREFIX}string"
        ).filter("false")

    def build_struct_sql(index: int) -> str:
        column = quoted(names[index])
        slots = (
            f"{column if dtype == type_names[index] else f'cast(NULL AS {dtype})'} AS {SLOT_PREFIX}{dtype}"
            for dtype in sorted(set(type_names))
        )
        return f"struct({index + 1} AS feature_no, {', '.join(slots)})"

    table = table.selectExpr(*by, *map(quoted, dict.fromkeys(names)))
    table = table if by else append_null_row(table)
    return table.selectExpr(
        *by, f"inline(array({', '.join(map(build_struct_sql, range(len(names))))}))"
    )


def count_text_categories(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``frequency`` per ``feature`` and ``category`` for string columns, suitable for storing and merging."""
    names = resolve_columns_by_kind(table, CATEGORICAL, columns)
    if any(table.schema[name].dataType.typeName() != "string" for name in names):
        raise TypeError(f"Columns {list(names)} must all hold text")
    values = table.unpivot([], list(map(quoted, names)), "feature", "category")
    return (
        values.filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(expr("count(1) AS frequency"))
    )


def with_codes(
    counts: StagedTable, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``code``, the 0-based rank within each group of the rows with a positive ``frequency``."""
    ranked = with_ranks(counts, keys, order_by, expr("bigint(frequency > 0)"))
    return ranked.selectExpr(
        *counts.frame.columns, "if(frequency > 0, n_before, NULL) AS code"
    )


def mode_category() -> Column:
    """Return an extra aggregate that gives the mode's category label when describing ``code_frequencies``."""
    return expr(
        "min_by(category, value) FILTER (WHERE frequency = mode_count) AS mode_category"
    )


def category_text(slots: Sequence[str]) -> Column:
    """Cast the non-null slot to string. Timestamps get six fractional digits, with no time zone conversion."""

    def to_string_sql(slot: str) -> str:
        if "timestamp" not in slot:
            return f"string({slot})"
        seconds, fraction = (
            f"split_part(string({slot}), '.', {part})" for part in (1, 2)
        )
        return f"concat({seconds}, '.', rpad({fraction}, 6, '0'))"

    return expr(f"coalesce({', '.join(map(to_string_sql, slots))}) AS category")


def _slot_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(SLOT_PREFIX)]
