"""Single-table quality checks: duplicates, uniqueness, null-like values.

Each check reads its columns in one pass whatever their number: per-column
work is expressed as one wide aggregation or one ``inline`` of an array of
(column, value) entries, never as one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.align import fresh_name, resolve_columns
from tablecheck.functions.nulls import is_null_like
from tablecheck.functions.text import as_text
from tablecheck.operators.compare import status_of


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Composite key values occurring more than once, with their number of rows.

    The raw tuple is grouped: no trimming, case matters, NULL equals NULL.
    """
    cols = resolve_columns(df, keys)
    tmp = fresh_name(df.columns, "n")
    counted = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias(tmp))
    return counted.where(F.col(tmp) > 1).withColumnRenamed(tmp, count_name)


def duplicate_rows(df: DataFrame, count_name: str = "occurrences") -> DataFrame:
    """Whole rows occurring more than once, with their number of copies."""
    return duplicate_keys(df, df.columns, count_name)


def repeated_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values repeated within each column, after trimming U+0020 spaces.

    A cell's value is its text form trimmed at both ends; case matters; NULL
    cells form one group.  Output: column_name, value (NULL for the NULL group),
    occurrences, one row per group with more than one row.
    """
    cols = resolve_columns(df, columns)
    types = _types(df)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.trim(as_text(F.col(f"`{c}`"), types[c])).alias("value"))
        for c in cols
    ])
    long = df.select(F.inline(entries))
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") > 1)


def per_column_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Complete a (column_name, failed_count) frame with zero rows for absent columns."""
    listed = F.array(*[F.lit(c) for c in columns])
    expected = counts.sparkSession.range(1).select(F.explode(listed).alias("column_name"))
    joined = expected.join(counts, on="column_name", how="left")
    failed = F.coalesce(F.col("failed_count"), F.lit(0)).cast("long")
    return joined.select("column_name", failed.alias("failed_count"), status_of(failed).alias("status"))


def uniqueness_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: the number of repeated-value groups (three NULLs count once)."""
    cols = resolve_columns(df, columns)
    groups = repeated_values(df, cols).groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("failed_count"))
    return per_column_counts(groups, cols)


def null_like_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows whose cell is null-like, and a verdict.  One aggregation."""
    cols = resolve_columns(df, columns if columns is not None else df.columns)
    types = _types(df)
    wide = df.agg(*[F.count_if(is_null_like(F.col(f"`{c}`"), types[c])).cast("long").alias(f"c{i}") for i, c in enumerate(cols)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failed_count")) for i, c in enumerate(cols)
    ])
    rows = wide.select(F.inline(entries))
    return rows.select("column_name", "failed_count", status_of(F.col("failed_count")).alias("status"))


def null_like_cells(df: DataFrame, columns: Sequence[str], key_cols: Sequence[str] = ()) -> DataFrame:
    """Every null-like cell: key columns, column_name and the raw value as text."""
    cols = resolve_columns(df, columns)
    keys = resolve_columns(df, key_cols)
    types = _types(df)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            as_text(F.col(f"`{c}`"), types[c]).alias("value"),
            is_null_like(F.col(f"`{c}`"), types[c]).alias("hit"),
        )
        for c in cols
    ])
    return df.select(*[F.col(f"`{k}`") for k in keys], F.inline(F.filter(entries, lambda e: e["hit"]))).drop("hit")


def dominant_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Key values holding at least ``min_share`` of all rows: key, occurrences, share.

    NULL counts as one value.  The table's row count is one scalar taken first,
    so the per-key counts never need a global window.
    """
    col = resolve_columns(df, [key])[0]
    total = df.count()
    counted = df.groupBy(F.col(f"`{col}`")).agg(F.count(F.lit(1)).alias("occurrences"))
    if total == 0:
        return counted.where(F.lit(False)).withColumn("share", F.lit(0.0))
    share = F.col("occurrences") / F.lit(float(total))
    return counted.where(F.col("occurrences") >= F.lit(min_share * total)).withColumn("share", share.cast("double"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in one pass over the table.

    Output per column: column_name, row_count, null_count, null_like_count,
    distinct_count (non-NULL values, exact as typed) and max_length (code
    points of the longest text form, NULL when all NULL).  Cells are unpivoted
    into (column, value) entries, counted per distinct value with map-side
    combining, then rolled up per column.
    """
    types = _types(df)
    cols = df.columns
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            as_text(F.col(f"`{c}`"), types[c]).alias("value"),
            is_null_like(F.col(f"`{c}`"), types[c]).alias("null_like"),
        )
        for c in cols
    ])
    long = df.select(F.inline(entries))
    per_value = long.groupBy("column_name", "value", "null_like").agg(F.count(F.lit(1)).alias("n"))
    rolled = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("null_like"), F.col("n"))), F.lit(0)).cast("long").alias("null_like_count"),
        F.count("value").cast("long").alias("distinct_count"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )
    order = F.array(*[F.lit(c) for c in cols])
    expected = df.sparkSession.range(1).select(F.posexplode(order).alias("pos", "column_name"))
    out = expected.join(rolled, on="column_name", how="left")
    return out.select(
        "column_name",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        F.coalesce("null_like_count", F.lit(0)).cast("long").alias("null_like_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "max_length",
    )
