"""Checks over layered, batch-stamped tables (``batch_id``, ``start_date``, ``update_date``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.text import as_text
from tablecheck.session import scratch_path

MICROS_PER_HOUR = 3_600_000_000
STAMPS = ("update_date", "start_date", "batch_id")


def version_order(df: DataFrame, stamp_cols: Sequence[str] = STAMPS, exclude: Sequence[str] = ()) -> Column:
    """A struct that orders versions of a row: newest stamps first, then the content.

    Compares ``stamp_cols`` in order, then every remaining column in table order
    as text by code point.  NULL sorts lowest in every field, so ``max`` of this
    struct picks the latest version deterministically.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    rest = [c for c in df.columns if c not in stamp_cols and c not in exclude]
    fields = [F.col(f"`{c}`").alias(f"o{i}") for i, c in enumerate(stamp_cols)]
    fields += [as_text(F.col(f"`{c}`"), types[c]).alias(f"t{i}") for i, c in enumerate(rest)]
    return F.struct(*fields)


def latest_versions(df: DataFrame, key: str, skip_keys: Sequence[str] = (), within: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest version by :func:`version_order`.

    Rows whose key is NULL or one of ``skip_keys`` (placeholders identifying no
    single entity) are left out.  With ``within``, one row per key and value of
    those columns.  ``max`` over a struct aggregates map-side, so a key with many
    versions costs one partial row per task.  The row is rebuilt from the struct
    that orders it; only columns ordered by their text travel a second time.
    """
    id_ = F.col(f"`{key}`")
    kept = df.where(id_.isNotNull() & ~id_.isin(*skip_keys)) if skip_keys else df.where(id_.isNotNull())
    types = {f.name: f.dataType for f in df.schema.fields}
    rest = [c for c in df.columns if c not in STAMPS]
    places = {c: f"o.o{i}" for i, c in enumerate(STAMPS)} | {
        c: f"o.t{i}" if isinstance(types[c], T.StringType) else f"v{i}" for i, c in enumerate(rest)}
    typed = [F.col(f"`{c}`").alias(place) for c, place in places.items() if place.startswith("v")]
    best = kept.groupBy(id_, *[F.col(f"`{c}`") for c in within]).agg(F.max(F.struct(version_order(kept).alias("o"), *typed)).alias("best"))
    return best.select(*[F.col(f"best.{places[c]}").alias(c) for c in df.columns])


def version_periods(df: DataFrame, key: str, skip_keys: Sequence[str] = (), time_col: str = "update_date") -> DataFrame:
    """From when to when each content of a key was valid.

    Of several rows with one ``time_col`` the greatest version counts.  A row that
    repeats the content before it starts no new period.  Returns the columns other
    than the stamps, ``valid_from``, ``valid_to`` (NULL for the last) and ``is_current``.
    """
    content = [c for c in df.columns if c not in STAMPS]
    versions = latest_versions(df, key, skip_keys, [time_col])
    in_time = Window.partitionBy(f"`{key}`").orderBy(time_col)
    whole = F.struct(*[F.col(f"`{c}`") for c in content])
    changes = versions.withColumn("__same", F.lag(whole).over(in_time).eqNullSafe(whole)).where(~F.col("__same"))
    return changes.select(
        *[F.col(f"`{c}`") for c in content], F.col(time_col).alias("valid_from"), F.lead(time_col).over(in_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def without_repeated_loads(df: DataFrame) -> DataFrame:
    """One row for each set of rows that differ in load times only.

    It keeps the stamps of the copy with the smallest ``start_date`` and, among those,
    the smallest ``update_date``; a NULL stamp counts as the latest.
    """
    times = ["start_date", "update_date"]
    content = [F.col(f"`{c}`") for c in df.columns if c not in times]
    first = F.min(F.struct(*[part for c in times for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))
    kept = df.groupBy(*content).agg(first.alias("__first"))
    return kept.select(*[F.col(f"__first.{c}") if c in times else F.col(f"`{c}`") for c in df.columns])


def batch_audit(df: DataFrame, batch_col: str = "batch_id", stamp_col: str = "start_date") -> DataFrame:
    """Per batch: rows, distinct whole rows, repeats, distinct load stamps, first and last stamp."""
    counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    return counted.groupBy(batch_col).agg(
        F.sum("__copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        (F.sum("__copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count_distinct(F.col(stamp_col)).cast("long").alias("load_stamps"),
        F.min(stamp_col).alias("first_start"),
        F.max(stamp_col).alias("last_start"),
    )


def late_rows(df: DataFrame, hours: int, key: str = "Identifier", batch_col: str = "batch_id", stamp_col: str = "start_date") -> DataFrame:
    """Rows stamped more than ``hours`` after the first load of their batch.

    ``batch_start`` is the batch's smallest stamp; ``delay_hours`` is rounded down.
    The starts, one row per batch, are stored before they are joined back: Spark then
    knows their size, and broadcasts them instead of shuffling all rows by batch.
    """
    path = scratch_path(df.sparkSession, "batch-starts")
    df.groupBy(batch_col).agg(F.min(stamp_col).alias("batch_start")).write.parquet(path)
    starts = df.sparkSession.read.parquet(path)
    joined = df.select(key, batch_col, stamp_col).join(starts, on=batch_col, how="inner")
    delay = F.unix_micros(F.col(stamp_col)) - F.unix_micros(F.col("batch_start"))
    return joined.where(delay > F.lit(hours * MICROS_PER_HOUR)).select(
        key, batch_col, stamp_col, "batch_start",
        F.floor(delay / F.lit(MICROS_PER_HOUR)).cast("long").alias("delay_hours"),
    )


def stamp_order_violations(df: DataFrame, key: str = "Identifier") -> DataFrame:
    """Rows whose update stamp is strictly earlier than their start stamp."""
    return df.where(F.col("update_date") < F.col("start_date")).select(key, "batch_id", "start_date", "update_date")


def stamp_batch(df: DataFrame, batch_id: int, load_time) -> DataFrame:
    """Set ``batch_id`` and both load stamps to one literal batch id and time."""
    ts = F.lit(load_time).cast(T.TimestampType())
    return df.withColumns({"batch_id": F.lit(batch_id).cast("int"), "start_date": ts, "update_date": ts})
