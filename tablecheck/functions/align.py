"""Name resolution, common types and helper column names.

Column names are matched ignoring case, as the checks treat ``Surname`` and
``surname`` as the same column.  Values of two columns are compared in one
common type chosen explicitly, so results never depend on implicit casts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_counter = itertools.count()


def fresh_name(taken: Iterable[str], stem: str) -> str:
    """Return a column name starting with ``stem`` that no column in ``taken`` uses."""
    lowered = {name.lower() for name in taken}
    while True:
        candidate = f"__{stem}_{next(_counter)}"
        if candidate.lower() not in lowered:
            return candidate


def resolve_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Map each requested name to the DataFrame's own spelling, ignoring case."""
    by_lower: dict[str, str] = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    resolved = []
    for name in names:
        if name.lower() not in by_lower:
            raise ValueError(f"column {name!r} not found among {df.columns}")
        resolved.append(by_lower[name.lower()])
    return resolved


def _numeric_rank(dtype: T.DataType) -> int | None:
    order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
    for rank, cls in enumerate(order):
        if isinstance(dtype, cls):
            return rank
    return None


def common_type(left: T.DataType, right: T.DataType) -> T.DataType:
    """Choose the type both sides are cast to before comparing them.

    Equal types stay; integers widen to the wider integer; an integer and a
    decimal widen to a decimal that holds both; any float makes it double;
    a date and a timestamp compare as timestamps; anything else compares as text.
    """
    if left == right:
        return left
    li, ri = _numeric_rank(left), _numeric_rank(right)
    if li is not None and ri is not None:
        return left if li >= ri else right
    floats = (T.FloatType, T.DoubleType)
    numeric = li is not None or isinstance(left, (T.DecimalType, *floats))
    numeric_r = ri is not None or isinstance(right, (T.DecimalType, *floats))
    if numeric and numeric_r:
        if isinstance(left, floats) or isinstance(right, floats):
            return T.DoubleType()
        digits = {0: 3, 1: 5, 2: 10, 3: 20}

        def as_decimal(dtype: T.DataType, rank: int | None) -> tuple[int, int]:
            if isinstance(dtype, T.DecimalType):
                return dtype.precision - dtype.scale, dtype.scale
            return digits[rank], 0

        lw, ls = as_decimal(left, li)
        rw, rs = as_decimal(right, ri)
        scale = max(ls, rs)
        return T.DecimalType(min(38, max(lw, rw) + scale), scale)
    times = (T.DateType, T.TimestampType, T.TimestampNTZType)
    if isinstance(left, times) and isinstance(right, times):
        if isinstance(left, T.TimestampNTZType) and isinstance(right, T.TimestampNTZType):
            return T.TimestampNTZType()
        return T.TimestampType()
    return T.StringType()
