"""Quality figures of a growing table, kept current without reading old batches again.

After each loaded batch the figures describe all rows up to then.  Row counts and null-like
values add up from batch to batch.  For distinct values, the state holds a 128-bit hash of
every value seen in each column, and a new batch adds the ones it is first to bring.

A run writes the hashes of its new values first and the figures last, and only hashes of
runs whose figures are stored count.  So a run that stopped midway can be repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.functions.nulls import is_null_like
from tablecheck.operators.compare import status_of

SUITE = "growth"
FIGURES = ("run_ts timestamp, suite string, check_name string, column_name string, status string, failed_count bigint, "
           "batch_id int, place int, row_count bigint, null_like_count bigint, distinct_count bigint, run_id string")
VALUES = "place int, column_name string, a bigint, b bigint, run_id string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def figures_by_batch(spark: SparkSession, results_path: str) -> DataFrame:
    """The stored figures: one row per batch and column, for the table as it stood after that batch."""
    return _stored(spark, results_path, FIGURES).where(F.col("suite") == SUITE)


def _in_long_form(wide: DataFrame, keys: list[str], columns: list[str], parts: dict[str, str]) -> DataFrame:
    """Rows (keys, column_name, parts) from columns named like ``<part><place of column>``."""
    entries = [F.struct(F.lit(name).alias("column_name"), *[F.col(f"{prefix}{i}").alias(part) for part, prefix in parts.items()])
               for i, name in enumerate(columns)]
    return wide.select(*keys, F.inline(F.array(*entries)))


def check_new_batches(df: DataFrame, results_path: str, state_path: str, run_ts: dt.datetime) -> DataFrame:
    """Add figures for the batches of ``df`` that have none yet; returns those of all batches.

    ``df`` carries ``batch_id`` and ``start_date``.  New batches follow the stored ones, in order
    of their earliest ``start_date``, then ``batch_id``.  A batch counts once, with the rows it has
    when it is first seen.  Only its own rows are read, if ``df`` is partitioned by batch.
    """
    spark, columns, run_id = df.sparkSession, df.columns, uuid.uuid4().hex
    types = {field.name: field.dataType for field in df.schema.fields}
    known = figures_by_batch(spark, results_path)
    batches = {row.batch_id: row.place for row in known.select("batch_id", "place").distinct().collect()}
    new = df.where(~F.col("batch_id").isin(*batches)) if batches else df

    null_like = [F.count_if(is_null_like(F.col(f"`{name}`"), types[name])).alias(f"n{i}") for i, name in enumerate(columns)]
    counted = new.groupBy("batch_id").agg(F.min("start_date").alias("first_start"), F.count("*").alias("rows"), *null_like).collect()
    if not counted:
        return known
    counted.sort(key=lambda row: (row.first_start, row.batch_id))
    places = [(row.batch_id, place) for place, row in enumerate(counted, len(batches))]
    placed = new.join(F.broadcast(spark.createDataFrame(places, "batch_id int, place int")), "batch_id")

    # The first new batch that brings each value; the values of old batches are looked up in the state.
    cells = [F.struct(F.lit(name).alias("column_name"), F.xxhash64(F.lit(0), F.col(f"`{name}`")).alias("a"), F.xxhash64(F.lit(1), F.col(f"`{name}`")).alias("b"),
                      F.col(f"`{name}`").isNotNull().alias("here")) for name in columns]
    values = placed.select("place", F.inline(F.array(*cells))).where("here").groupBy("column_name", "a", "b").agg(F.min("place").alias("place"))
    runs = known.select("run_id").distinct()
    seen = _stored(spark, f"{state_path}/values", VALUES).join(F.broadcast(runs), "run_id", "left_semi").drop("place")
    fresh = values.join(seen, ["column_name", "a", "b"], "left_anti").withColumn("run_id", F.lit(run_id))
    fresh.write.mode("append").partitionBy("run_id").parquet(f"{state_path}/values")
    stored = _stored(spark, f"{state_path}/values", VALUES).where(F.col("run_id") == run_id)
    brought = stored.groupBy("place", "column_name").agg(F.count("*").alias("distinct_count"))

    grid = spark.createDataFrame([(row.batch_id, place, row.rows, *row[3:]) for row, (_, place) in zip(counted, places)],
                                 ", ".join(["batch_id int, place int, rows long", *[f"n{i} long" for i in range(len(columns))]]))
    added = _in_long_form(grid, ["batch_id", "place", "rows"], columns, {"null_like_count": "n"}).withColumnRenamed("rows", "row_count")
    counts = ["row_count", "null_like_count", "distinct_count"]
    added = added.join(brought, ["place", "column_name"], "left").fillna(0, ["distinct_count"])
    before = known.where(F.col("place") == len(batches) - 1).select("batch_id", "place", "column_name", *counts)
    so_far = Window.partitionBy("column_name").orderBy("place")
    summed = added.select(before.columns).unionByName(before).select(
        "batch_id", "place", "column_name", *[F.sum(name).over(so_far).alias(name) for name in counts]).where(F.col("place") >= len(batches))
    figures = summed.select(
        F.lit(run_ts).cast("timestamp").alias("run_ts"), F.lit(SUITE).alias("suite"), F.lit("null_like_so_far").alias("check_name"), "column_name",
        status_of(F.col("null_like_count")).alias("status"), F.col("null_like_count").alias("failed_count"), "batch_id", "place", *counts,
        F.lit(run_id).alias("run_id"))
    figures.coalesce(1).write.mode("append").partitionBy("run_id").parquet(results_path)
    return figures_by_batch(spark, results_path)
