"""References between the tables of a warehouse: which keys lead nowhere, and which rows joins would lose.

Rows are counted by key before they meet the table they refer to, so a key that very many rows
share, such as a placeholder, is one row in the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from graphlib import CycleError, TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecheck.operators.compare import status_of


class Reference(NamedTuple):
    """``table.column`` refers to ``to_table.to_column``."""

    table: str
    column: str
    to_table: str
    to_column: str


def check_references(tables: Mapping[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """One row for each reference.

    - ``row_count``, ``null_count``: rows of the referring table, and those without a key
    - ``failed_count``, ``missing_keys``: rows whose key leads nowhere, and the different keys among them
    - ``lost_count``: rows that an inner join along this reference and those that follow would lose: no key,
      one that leads nowhere, or one that leads only to rows lost in a reference of their own

    Tables may not refer to each other in a circle.
    """
    own = {name: [r for r in references if r.table == name] for name in tables}
    try:
        order = list(TopologicalSorter({name: {r.to_table for r in refs} for name, refs in own.items()}).static_order())
    except CycleError as error:
        raise ValueError(f"tables refer to each other in a circle: {' -> '.join(error.args[1])}") from None

    lost: dict[str, DataFrame] = {}  # tables with a column that tells which of their rows are lost
    for name in order:
        rows, flags = tables[name], []
        for i, reference in enumerate(own[name]):
            if not any(r.to_table == name for r in references):
                break  # nothing leads to this table, so no one asks
            rows = rows.join(_reached(lost, reference, f"__key{i}", f"__lost{i}"), F.col(reference.column) == F.col(f"__key{i}"), "left")
            flags.append(F.coalesce(f"__lost{i}", F.lit(True)))
        lost[name] = rows.withColumn("__lost", F.greatest(F.lit(False), F.lit(False), *flags))

    result = None
    for reference in references:
        keys = tables[reference.table].groupBy(F.col(reference.column).alias("key")).agg(F.count("*").alias("n"))
        met = keys.join(_reached(lost, reference, "__key", "__lost"), F.col("key") == F.col("__key"), "left")
        missing = F.col("key").isNotNull() & F.col("__key").isNull()
        rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
        row = met.agg(
            F.lit(f"{reference.table}.{reference.column}").alias("from_column"), F.lit(f"{reference.to_table}.{reference.to_column}").alias("to_column"),
            rows_where(F.lit(True)).alias("row_count"), rows_where(F.col("key").isNull()).alias("null_count"), rows_where(missing).alias("failed_count"),
            F.count_if(missing).alias("missing_keys"), rows_where(F.coalesce("__lost", F.lit(True))).alias("lost_count"))
        result = row if result is None else result.unionByName(row)
    return result.withColumn("status", status_of(F.col("failed_count")))


def _reached(lost: Mapping[str, DataFrame], reference: Reference, key: str, flag: str) -> DataFrame:
    """The keys a reference can lead to; one is lost when all rows that hold it are."""
    column = F.col(reference.to_column)
    return lost[reference.to_table].where(column.isNotNull()).groupBy(column.alias(key)).agg(F.min("__lost").alias(flag))
