"""Bag (multiset) differences between two tables.

Both directions of EXCEPT ALL come from one aggregation: every source row
weighs +1 and every target row -1, rows are grouped by all compared columns and
the signed sum is kept where it is not zero.  The aggregation combines map-side,
so a row repeated millions of times costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.align import fresh_name

# Rows per inner array when a counted row is expanded into copies.  Bounds the
# memory of any single generated array, however large the count.
COPY_CHUNK = 4096


def signed_counts(source: DataFrame, target: DataFrame, columns: Sequence[str], weight: str, in_source: str | None = None) -> DataFrame:
    """Group both tables by ``columns`` and return ``columns + [weight]``.

    ``weight`` is (copies in source) - (copies in target), and rows where it is
    zero are dropped.  NULL equals NULL, as in grouping.  With ``in_source``,
    all rows are kept, and that column holds their copies in the source.
    """
    cols = list(columns)
    tagged = source.select(*cols, F.lit(1).cast("long").alias(weight)).unionByName(
        target.select(*cols, F.lit(-1).cast("long").alias(weight))
    )
    if in_source is not None:
        return tagged.groupBy(*cols).agg(F.sum(weight).alias(weight), F.count_if(F.col(weight) > 0).alias(in_source))
    return tagged.groupBy(*cols).agg(F.sum(weight).alias(weight)).where(F.col(weight) != 0)


def expand_copies(df: DataFrame, count_col: str, index_col: str | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count below 1 vanish).

    Copies are generated in two levels of at most ``COPY_CHUNK`` elements, so a
    row with a huge count never materialises one huge array.  With
    ``index_col`` each copy carries its 0-based copy number.
    """
    outer = fresh_name(df.columns, "chunk")
    inner = fresh_name(df.columns + [outer], "copy")
    count = F.col(count_col).cast("long")
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((count - 1) / COPY_CHUNK).cast("long"))
    staged = df.where(count >= 1).withColumn(outer, F.explode(chunks))
    in_chunk = F.least(F.lit(COPY_CHUNK).cast("long"), count - F.col(outer) * COPY_CHUNK)
    staged = staged.withColumn(inner, F.explode(F.sequence(F.lit(1).cast("long"), in_chunk)))
    if index_col is not None:
        staged = staged.withColumn(index_col, F.col(outer) * COPY_CHUNK + F.col(inner) - 1)
    return staged.drop(outer, inner)


def bag_difference(source: DataFrame, target: DataFrame, columns: Sequence[str], side_col: str = "data_from") -> DataFrame:
    """Symmetric bag difference of whole rows, tagged ``source`` or ``target``.

    A row with ``n_s`` copies in the source and ``n_t`` in the target appears
    ``max(n_s - n_t, 0)`` times tagged ``source`` and ``max(n_t - n_s, 0)`` times
    tagged ``target``.
    """
    weight = fresh_name(list(columns) + [side_col], "weight")
    diff = signed_counts(source, target, columns, weight)
    tagged = diff.select(
        *columns,
        F.when(F.col(weight) > 0, F.lit("source")).otherwise(F.lit("target")).alias(side_col),
        F.abs(F.col(weight)).alias(weight),
    )
    return expand_copies(tagged, weight).drop(weight)


def surplus_keys(source: DataFrame, target: DataFrame, keys: Sequence[str], in_target: bool = False) -> DataFrame:
    """Key tuples the source holds more often than the target, once per surplus copy.

    With ``in_target``, those that the target holds more often.  Both come from the same
    aggregation, which Spark runs once when one query asks for both.
    """
    weight = fresh_name(keys, "weight")
    copies = -F.col(weight) if in_target else F.col(weight)
    diff = signed_counts(source, target, keys, weight).withColumn(weight, copies).where(F.col(weight) > 0)
    return expand_copies(diff, weight).drop(weight)
