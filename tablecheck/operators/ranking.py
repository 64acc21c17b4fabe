"""Skew-safe ranking within groups.

Pairing the i-th row of a key on one side with the i-th row on the other needs
each row's rank inside its key.  A plain ``row_number()`` window sends a whole
key to one task, and a single key (a NULL or placeholder identifier) may hold a
third of a table.  Instead, rows are range-partitioned on (group, order), so a
hot group is spread over many partitions in order; each partition ranks its
slice locally, and a small per-(partition, group) total table supplies the
offset of each slice.  Only that total table is grouped by the bare group key,
and a group contributes at most one row per partition to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.functions.align import fresh_name
from tablecheck.session import checkpoint_root


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    count_col: str,
    rank_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the number of copies in the same group that sort earlier.

    Each row stands for ``count_col`` identical copies, so a row's copies occupy
    ranks ``rank_col`` .. ``rank_col + count - 1`` (0-based).  Rows must be
    distinct within a group under ``order_cols``; group columns must be
    non-NULL (wrap nullable keys in a struct, whose equality is null-safe).
    Ordering is ascending with NULLs first; text orders by code point.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    taken = list(df.columns) + [rank_col]
    pid = fresh_name(taken, "part")
    local = fresh_name(taken + [pid], "local")
    total = fresh_name(taken + [pid, local], "total")
    offset = fresh_name(taken + [pid, local, total], "offset")

    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(parts, *[F.col(c) for c in group_cols], *order)
    # Both branches below must see the same slices, so they are dealt out once and stored.
    checkpoint_root(spark)
    ranged = ranged.withColumn(pid, F.spark_partition_id()).checkpoint()

    slice_window = Window.partitionBy(pid, *group_cols)
    earlier = slice_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn(local, F.coalesce(F.sum(count_col).over(earlier), F.lit(0)).cast("long"))

    totals = ranked.groupBy(pid, *group_cols).agg(F.sum(count_col).cast("long").alias(total))
    before = Window.partitionBy(*group_cols).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn(offset, F.coalesce(F.sum(total).over(before), F.lit(0)).cast("long")).drop(total)

    joined = ranked.join(offsets, on=[pid, *group_cols], how="inner")
    return joined.withColumn(rank_col, F.col(offset) + F.col(local)).drop(pid, local, offset)
