"""Transform hooks that turn a source into its expected table.

A hook is any function DataFrame -> DataFrame applied with
``DataFrame.transform``.  Hooks can also be given as data - a row filter and
per-column SQL expressions - so a suite spec can carry them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expression_hook(columns: Mapping[str, str] | None = None, where: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """A hook from SQL text: keep rows matching ``where``, then set each column to its expression.

    ``expression_hook({"first_name": "upper(first_name)"}, "employee_id IS NOT NULL")``
    """
    def hook(df: DataFrame) -> DataFrame:
        out = df.where(F.expr(where)) if where else df
        if columns:
            out = out.withColumns({name: F.expr(text) for name, text in columns.items()})
        return out

    return hook


def identity(df: DataFrame) -> DataFrame:
    """The hook that leaves the source as it is."""
    return df
