"""Cells of two columns with different types, brought to one form that compares by value.

A plain cast serves most pairs of types.  Three pairs need more than one type can hold, and
become structs whose equality and order are those of the values:

* **Text against a typed column.**  A cell is NULL, a value of the column's type, or text
  that doesn't read as one.  Such text equals no value and not NULL, and sorts after all values.
* **64-bit integers against floating point.**  Beyond 2^53 a double can't hold every integer.
* **Decimals whose digits don't fit one decimal together.**
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.align import common_type

INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATS = (T.FloatType, T.DoubleType)
TEXTS = (T.StringType, T.VarcharType, T.CharType)
TIMES = (T.DateType, T.TimestampType, T.TimestampNTZType)
READABLE = (*INTEGERS, *FLOATS, T.DecimalType, T.BooleanType, *TIMES)

#: Field names of the two kinds of struct.
READ, SPLIT = ("__unreadable", "__value"), ("__whole", "__rest")
WHOLE = T.DecimalType(38, 0)


def kind_of(dtype: T.DataType) -> tuple[str, ...] | None:
    """``READ`` or ``SPLIT`` for the structs made here, else None."""
    names = tuple(dtype.names) if isinstance(dtype, T.StructType) else ()
    return names if names in (READ, SPLIT) else None


def read_exactly(text: Column, dtype: T.DataType) -> Column:
    """``text`` as a value of ``dtype``, or NULL where it doesn't denote exactly one.

    ``007`` and ``7.0`` are the integer 7, and ``1.0`` is the decimal 1.00, but ``7.5`` is no
    integer and ``1.005`` no decimal with two places.  Dates and timestamps need year, month and
    day; a date may carry the time midnight.  Spaces around a value are allowed.
    """
    if isinstance(dtype, T.DecimalType):
        value, spare = text.try_cast(dtype), 38 - dtype.precision
        excess = text.rlike(rf"\.\d{{{dtype.scale}}}\d*[1-9]")
        scientific = text.try_cast(T.DecimalType(38, dtype.scale + spare)) == value
        return F.when(F.when(text.rlike("[eE]"), scientific).otherwise(~excess), value)
    if isinstance(dtype, INTEGERS):
        return read_exactly(text, T.DecimalType(20, 0)).try_cast(dtype)
    if isinstance(dtype, TIMES):
        whole = F.when(text.rlike(r"^\s*[+-]?\d+-\d+-\d+"), text)
        if isinstance(dtype, T.DateType):
            moment = whole.try_cast("timestamp_ntz")
            return F.when(moment == F.date_trunc("day", moment), moment.cast("date"))
        return whole.try_cast(dtype)
    return text.try_cast(dtype)


def _split(col: Column, dtype: T.DataType, rest_type: T.DataType) -> Column:
    """A number as its whole part and the rest; a rest of 1 or more stands for a number beyond 64 bits."""
    whole, rest = col, F.lit(0)
    if isinstance(dtype, FLOATS):
        small, number = (col >= F.lit(-2.0 ** 63)) & (col < F.lit(2.0 ** 63)), col.cast("double")
        whole = F.when(small, col.try_cast("bigint")).when(col < 0, F.lit(-2 ** 63)).otherwise(F.lit(2 ** 63 - 1))
        rest = F.when(small, number - col.try_cast("bigint").cast("double") + 0.0).otherwise(number)
    elif isinstance(dtype, T.DecimalType):
        whole, rest = F.when(col < 0, F.ceil(col)).otherwise(F.floor(col)), col % 1
    return F.when(col.isNotNull(), F.struct(whole.cast(WHOLE).alias(SPLIT[0]), rest.cast(rest_type).alias(SPLIT[1])))


def comparable(col: Column, own: T.DataType, other: T.DataType) -> Column:
    """``col`` of type ``own`` in the form in which it compares with a column of type ``other``."""
    if own == other:
        return col
    for text, typed in ((own, other), (other, own)):
        if isinstance(text, TEXTS) and isinstance(typed, READABLE):
            value = read_exactly(col, typed) if own is text else col
            unread = F.when(value.isNull(), col.cast("string"))
            return F.when(col.isNotNull(), F.struct(unread.alias(READ[0]), value.alias(READ[1])))
    common = common_type(own, other)
    if isinstance(common, T.DecimalType):
        whole_digits = max(x.precision - x.scale if isinstance(x, T.DecimalType) else 20 for x in (own, other))
        return _split(col, own, T.DecimalType(38, 38)) if whole_digits + common.scale > 38 else col.cast(common)
    if any(isinstance(x, T.LongType) for x in (own, other)) and any(isinstance(x, FLOATS) for x in (own, other)):
        return _split(col, own, T.DoubleType())
    return col.cast(common)


def split_text(col: Column, dtype: T.StructType) -> Column:
    """The text of a number made by splitting it."""
    whole, rest = col.getField(SPLIT[0]), col.getField(SPLIT[1])
    if isinstance(dtype[SPLIT[1]].dataType, T.DoubleType):
        number = F.when(F.abs(rest) >= 1, rest).otherwise(whole.cast("double") + rest).cast("string")
    else:
        sign = F.when((whole == 0) & (rest < 0), F.lit("-")).otherwise(F.lit(""))
        number = F.concat(sign, whole.cast("string"), F.regexp_extract(F.format_string("%s", rest), r"(\.\d*[1-9])0*$", 1))
    return F.when(rest == 0, whole.cast("string")).otherwise(number)
