"""The null-like predicate.

A cell is null-like when it is NULL, or - for text - empty after removing
U+0020 spaces at both ends, exactly ``NULL`` or ``NONE`` in any letter case
(untrimmed), or text that reads as NaN ignoring case and surrounding spaces; a
floating-point cell is also null-like when it is NaN.  Other types are
null-like only when NULL.  The predicate is chosen by type, so it never raises
under ANSI mode, whatever the column holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text tokens that stand for a missing value when they are the whole cell.
NULL_TOKENS = ("NULL", "NONE")


def is_null_like(col: Column, dtype: T.DataType) -> Column:
    """Return a boolean column that is never NULL: true when ``col`` is null-like."""
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return (
            col.isNull()
            | (F.trim(col) == F.lit(""))
            | F.upper(col).isin(*NULL_TOKENS)
            | (F.lower(F.trim(col)) == F.lit("nan"))
        )
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()
