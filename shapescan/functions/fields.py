"""Classification of raw CSV field values as missing, integer, number or text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from shapescan.functions.missing import is_finite

# The default pandas NA markers. Matching is sensitive to case and whitespace.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
FIELD_CLASSES = ("missing", "integer", "number", "text")

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_missing(text: Column) -> Column:
    return text.isNull() | text.isin(*MISSING_MARKERS)


def unless_missing(text: Column) -> Column:
    return when(~text.isin(*MISSING_MARKERS), text)


def is_integer(text: Column) -> Column:
    """Check whether the text is a signed 64-bit integer, allowing surrounding spaces."""
    return when(
        text.rlike(_INTEGER_PATTERN), text.try_cast("bigint").isNotNull()
    ).otherwise(False)


def is_number(text: Column) -> Column:
    """Check for a decimal number that is finite as a double. Spark's cast would also accept ``1d`` or ``0x1p3``."""
    return when(
        text.rlike(_NUMBER_PATTERN), is_finite(text.try_cast("double"))
    ).otherwise(False)


def classify_field(text: Column) -> Column:
    """Classify a field value as one of ``FIELD_CLASSES``."""
    return (
        when(is_missing(text), "missing")
        .when(is_integer(text), "integer")
        .when(is_number(text), "number")
        .otherwise("text")
    )
