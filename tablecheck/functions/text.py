"""Text forms of typed values, for reports and for grouping across types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.cells import READ, SPLIT, kind_of, split_text


def as_text(col: Column, dtype: T.DataType) -> Column:
    """Render a value as text the way reports show it.

    Decimals keep their scale (``510.00``), dates are ``yyyy-MM-dd``, timestamps
    are ``yyyy-MM-dd HH:mm:ss[.fraction]`` in UTC, integers are
    plain digits.  NULL stays NULL.  Complex values become JSON text.  Cells made
    comparable across types show their value, or the text that couldn't be read.
    """
    if kind_of(dtype) == READ:
        value = as_text(col.getField(READ[1]), dtype[READ[1]].dataType)
        return F.coalesce(col.getField(READ[0]), value)
    if kind_of(dtype) == SPLIT:
        return split_text(col, dtype)
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return col
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(col)
    if isinstance(dtype, T.TimestampType):
        # Counted from the epoch without a time zone, as a zone's clock changes would repeat or skip hours.
        return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit("1970-01-01").cast("timestamp_ntz")).cast("string")
    return col.cast("string")


def comparable_text(col: Column, dtype: T.DataType) -> Column:
    """Text that is equal exactly when the typed values are equal.

    Used to bring values of different columns into one column (for example
    after ``unpivot``) without losing typed equality: ``-0.0`` and ``0.0`` map to
    the same text, as they are equal numbers.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (col + F.lit(0.0)).cast("string")
    if kind_of(dtype) == READ:
        return F.coalesce(col.getField(READ[0]), comparable_text(col.getField(READ[1]), dtype[READ[1]].dataType))
    return as_text(col, dtype)
