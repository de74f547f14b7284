"""Helpers for converting between named columns and array columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_FUSED_ELEMENTS = 16


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return ``names`` as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quote, names))


def without_codegen(expr: str) -> str:
    """Add a zero term to the double expression ``expr`` to exclude its projection from whole-stage code generation.

    A fused projection becomes one Java method, which is too large to JIT-compile when it has hundreds of terms. Any
    higher-order function makes Spark generate the projection separately, split into short methods.
    """
    return f"({expr} + aggregate(array(), 0D, (zero, nothing) -> zero))"


def array_of(exprs: Iterable[str]) -> Column:
    """Build an array column from any number of double-typed SQL expressions."""
    elements = list(exprs)
    if len(elements) > _MAX_FUSED_ELEMENTS:
        elements[0] = without_codegen(elements[0])
    return F.expr(
        f"array({', '.join(elements)})"
        if elements
        else "CAST(array() AS ARRAY<DOUBLE>)"
    )


def double_array(columns: Iterable[str], fill_value: float | None = None) -> Column:
    """Combine ``columns`` into an array of doubles, replacing null and NaN with ``fill_value``."""
    exprs = (f"nanvl(double({quote(column)}), NULL)" for column in columns)
    return array_of(
        exprs
        if fill_value is None
        else (f"coalesce({expr}, {fill_value}D)" for expr in exprs)
    )


def name_array(names: Iterable[str]) -> Column:
    """Build a constant array of ``names`` for looking up a name by its array index."""
    return F.from_json(F.lit(json.dumps(list(names))), "array<string>")
