"""Helpers for building expressions as SQL strings.

A feature table repeats a few formulas over hundreds of columns. Passing them to ``selectExpr`` as
strings is much faster than building every expression node through the Column API.
"""

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without loss of precision."""
    if value is None:
        return "double(null)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array_literal(values: Iterable[float | None]) -> str:
    """Format ``values`` as a SQL array of doubles."""
    return f"array({', '.join(map(double, values))})"


def string(value: str) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
