"""Pieces of SQL text, for expressions that are generated once per column of a wide table."""

from __future__ import annotations

import math
from collections.abc import Sequence


def quoted(name: str) -> str:
    """A column name as an identifier, whatever dots, spaces or backticks it holds."""
    return "`" + name.replace("`", "``") + "`"


def double(number: float) -> str:
    """A number as a double literal. A bare ``0.5`` would be a decimal."""
    return (
        f"{float(number)!r}D" if math.isfinite(number) else f"double('{float(number)}')"
    )


def polynomial_sql(variable: str, coefficients: Sequence[float]) -> str:
    """The polynomial with these coefficients, constant term first, in Horner's form."""
    text = double(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        text = f"({double(coefficient)} + {variable} * {text})"
    return text
