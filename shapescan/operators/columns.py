"""Selection, validation and renaming of the columns to profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from shapescan.functions.literals import quoted

NUMERIC = "numeric"
CATEGORICAL = "categorical"
OTHER = "other"

_CATEGORICAL_TYPES = (
    StringType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_RESERVED_VALUE_NAMES = frozenset(
    "feature feature_no value frequency category code bin n n_before n_rows centre rank score z "
    "minimum maximum mode mean median variance std low high width share statistic".split()
)
_RESERVED_GROUP_NAMES = _RESERVED_VALUE_NAMES | frozenset(
    "skewness kurtosis iqr q1 q3 d m2 m3 m4 s1 s2 s3 s4 age depth direction pct verdict conclusion "
    "fate squares power total whole".split()
)
_GROUP_ALIAS_PREFIX = "_by_"


def get_column_kind(data_type: DataType) -> str:
    """Classify a data type for profiling. No semantics are inferred, so numeric IDs count as numeric."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return CATEGORICAL if isinstance(data_type, _CATEGORICAL_TYPES) else OTHER


def require_columns(table: DataFrame, names: Sequence[str]) -> None:
    missing = [name for name in names if name not in table.columns]
    if missing:
        raise ValueError(f"Unknown columns {missing}; the table has {table.columns}")


def validate_passthrough_columns(table: DataFrame, names: Sequence[str]) -> None:
    """Check that passthrough columns, such as IDs, exist and are named with plain, unreserved identifiers."""
    require_columns(table, names)
    invalid = [
        name
        for name in names
        if not _is_unreserved_identifier(name, _RESERVED_VALUE_NAMES)
    ]
    if invalid:
        raise ValueError(
            f"Rename {invalid} to plain identifiers other than {sorted(_RESERVED_VALUE_NAMES)}"
        )


def working_name(name: str) -> str:
    """Return a group column's internal name, aliasing names that are reserved or not plain identifiers."""
    return (
        name
        if _is_unreserved_identifier(name, _RESERVED_GROUP_NAMES)
        else _GROUP_ALIAS_PREFIX + name.encode().hex()
    )


def alias_group_columns(
    table: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, tuple[str, ...]]:
    """Add aliased copies of the ``by`` columns where needed, and return the table and their internal names."""
    require_columns(table, by)
    aliases = {
        working_name(name): col(quoted(name))
        for name in by
        if working_name(name) != name
    }
    return table.withColumns(aliases) if aliases else table, tuple(
        map(working_name, by)
    )


def restore_group_names(result: DataFrame) -> DataFrame:
    """Restore the original group column names, using ``by_<name>`` on a collision with a result column."""
    existing_names = {name.lower() for name in result.columns}
    aliases = [name for name in result.columns if name.startswith(_GROUP_ALIAS_PREFIX)]
    originals = {
        alias: bytes.fromhex(alias.removeprefix(_GROUP_ALIAS_PREFIX)).decode()
        for alias in aliases
    }
    renames = {
        alias: f"by_{name}" if name.lower() in existing_names else name
        for alias, name in originals.items()
    }
    return result.withColumnsRenamed(renames) if renames else result


def resolve_columns_by_kind(
    table: DataFrame,
    kind: str,
    columns: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> tuple[str, ...]:
    """Return ``columns``, which must be of ``kind``, minus ``exclude``. Defaults to all of that kind in schema order."""
    require_columns(table, [*(columns or ()), *exclude])
    matching = [
        field.name for field in table.schema if get_column_kind(field.dataType) == kind
    ]
    invalid = [name for name in columns or () if name not in matching]
    if invalid:
        raise TypeError(f"Columns {invalid} are not {kind}")
    return tuple(
        name
        for name in (matching if columns is None else columns)
        if name not in exclude
    )


def name_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the columns by position."""
    if len(names) != len(table.columns) or len(set(names)) != len(names):
        raise ValueError(
            f"Expected {len(table.columns)} different names, got {list(names)}"
        )
    return table.toDF(*names)


def select_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns in the given order. Names may contain dots or spaces."""
    require_columns(table, names)
    return table.selectExpr(*map(quoted, names))


def exclude_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column does not exist."""
    require_columns(table, names)
    return table.drop(*names)


def select_numeric(table: DataFrame) -> DataFrame:
    """Select the integer, floating-point and decimal columns."""
    return select_columns(table, resolve_columns_by_kind(table, NUMERIC))


def select_categorical(table: DataFrame) -> DataFrame:
    """Select the string, boolean, date and timestamp columns."""
    return select_columns(table, resolve_columns_by_kind(table, CATEGORICAL))


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up the element of ``names`` at the 1-based index in column ``index_col``."""
    return element_at(lit(list(names)).cast("array<string>"), col(index_col))


def _is_unreserved_identifier(name: str, reserved: frozenset[str]) -> bool:
    return name.isidentifier() and name.isascii() and name.lower() not in reserved
