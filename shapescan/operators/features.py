"""The numeric features to analyse, from a table in wide or long format.

Every statistic is computed on long-format rows of ``(keys..., value)``, so that all features and
groups share one Spark job instead of running one each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shapescan.functions.literals import quoted
from shapescan.functions.missing import finite_or_null
from shapescan.operators.columns import (
    NUMERIC,
    resolve_columns_by_kind,
    name_at,
    require_columns,
    validate_passthrough_columns,
    restore_group_names,
    alias_group_columns,
)


@dataclass(frozen=True)
class Features:
    """Numeric features of ``table``, analysed separately for each combination of ``by``.

    Results have one row per group and feature, starting with the ``by`` columns and ``feature``. For
    a wide table they also include ``feature_no``, the feature's 1-based position. Group columns may
    have any name; one that collides with a result column, such as ``mean``, is returned as ``by_mean``.
    """

    table: DataFrame
    by: tuple[str, ...]
    names: tuple[str, ...] | None

    @classmethod
    def wide(
        cls,
        table: DataFrame,
        columns: Sequence[str] | None = None,
        exclude: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> Features:
        """Create one feature per column in ``columns``, defaulting to all numeric columns."""
        return cls(
            *alias_group_columns(table, by),
            resolve_columns_by_kind(table, NUMERIC, columns, [*exclude, *by]),
        )

    @classmethod
    def long(
        cls,
        table: DataFrame,
        feature: str = "feature",
        value: str = "value",
        by: Sequence[str] = (),
    ) -> Features:
        """Create one feature per distinct value of column ``feature``. Supports millions of features."""
        table, group_cols = alias_group_columns(table, by)
        require_columns(table, [feature])
        resolve_columns_by_kind(table, NUMERIC, [value])
        canonical_cols = {
            "feature": col(quoted(feature)),
            "value": col(quoted(value)).cast("double"),
        }
        return cls(table.withColumns(canonical_cols), group_cols, None)

    @classmethod
    def of(cls, source: Features | DataFrame) -> Features:
        """Coerce ``source`` to ``Features``, using all numeric columns if it is a DataFrame."""
        return source if isinstance(source, Features) else cls.wide(source)

    @property
    def feature_key(self) -> str:
        """The column identifying a feature. Wide tables use positions, which are cheaper to hash and sort than names."""
        return "feature" if self.names is None else "feature_no"

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a value's group and feature in long format."""
        return (*self.by, self.feature_key)

    @property
    def record_keys(self) -> tuple[str, ...]:
        """The subset of ``keys`` that are columns of ``table``."""
        return self.keys if self.names is None else self.by

    @property
    def value_columns(self) -> tuple[str, ...]:
        return ("value",) if self.names is None else self.names

    def raw_values(self, carry: Sequence[str] = (), padded: bool = False) -> DataFrame:
        """Return the keys, the ``carry`` passthrough columns and the raw ``value`` in long format.

        With ``padded``, each feature of an ungrouped wide table gets an extra null value, so that
        it appears in the results even if the table is empty.
        """
        if self.names is None:
            return self.table.select(*self.keys, *carry, "value")
        id_cols = [*self.by, *carry]
        casts_sql = ", ".join(f"double({quoted(name)})" for name in self.names)
        array_df = self.table.selectExpr(
            *id_cols, f"cast(array({casts_sql}) AS array<double>) AS _values"
        )
        if padded and not self.by:
            array_df = append_null_row(
                array_df, f"array_repeat(double(NULL), {len(self.names)}) AS _values"
            )
        return array_df.selectExpr(
            *id_cols, "posexplode(_values) AS (_position, value)"
        ).selectExpr(*self.by, "_position + 1 AS feature_no", *carry, "value")

    def values(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return long-format rows with NaN and infinite values set to null, so that aggregates skip them."""
        long_df = self.raw_values(carry, padded=not self.table.isStreaming)
        return long_df.withColumn("value", finite_or_null(col("value")))

    def listing(self) -> DataFrame:
        """Return one row per feature, containing its ``feature_key``."""
        if self.names is None:
            return self.table.select("feature").distinct()
        positions = self.table.sparkSession.range(
            1, len(self.names) + 1, numPartitions=1
        )
        return positions.selectExpr("int(id) AS feature_no")

    def named(self, result: DataFrame, *columns: str) -> DataFrame:
        """Add feature names to a result keyed by ``keys``, followed by the SQL ``columns`` (all by default)."""
        columns = columns or tuple(
            name for name in result.columns if name not in self.keys
        )
        group_cols = [name for name in self.by if name in result.columns]
        named = self.with_feature(result).selectExpr(
            *group_cols, *dict.fromkeys(["feature", self.feature_key]), *columns
        )
        return restore_group_names(named) if group_cols else named

    def with_feature(self, df: DataFrame) -> DataFrame:
        """Add the feature name as ``feature`` to a DataFrame containing ``feature_key``."""
        return (
            df
            if self.names is None
            else df.withColumn("feature", name_at(self.names, "feature_no"))
        )


def append_null_row(table: DataFrame, *fill_exprs: str) -> DataFrame:
    """Append a row that is null except for the columns set by the SQL expressions ``fill_exprs``.

    Aggregates skip the nulls, but the row ensures their groups exist even when the table is empty.
    """
    null_row = table.sparkSession.sql(
        f"SELECT {', '.join(fill_exprs) or 'NULL AS ' + quoted(table.columns[0])}"
    )
    return table.unionByName(null_row, allowMissingColumns=True)


def unpivot_features(
    source: Features | DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the raw ``value`` and the ``carry`` columns."""
    features = Features.of(source)
    validate_passthrough_columns(features.table, carry)
    return features.named(features.raw_values(carry))


def drop_missing(values: DataFrame) -> DataFrame:
    """Drop long-format rows whose ``value`` is null or NaN, keeping the source record's other features."""
    return values.filter("value IS NOT NULL AND NOT isnan(value)")
