"""Streaming loads and running quality counts over landing data.

* :func:`start_landing_to_raw` reads the landing folder as a file stream with
  the declared contact schema and appends each file's rows to the raw layer,
  stamped with its landing day's batch id and load time.  Spark's file sink
  commits each micro-batch in its metadata log and the source records every
  processed file in the checkpoint, so after a stop and restart no file is
  lost or loaded twice, whatever the arrival order or micro-batch size.
* :func:`quality_counts` keeps per-day counts of data lines, malformed lines,
  null-like identifiers and placeholder identifiers over a stream of lines.
* :func:`new_identifiers` finds identifiers in the line stream that the raw
  layer has never seen, with a stream-static anti join.
* :func:`repeated_deliveries` finds identifiers that come more than once on a landing day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablecheck.functions.nulls import is_null_like
from tablecheck.plans.contacts import CONTACT_COLUMNS, CONTACT_SCHEMA, PLACEHOLDER_ID
from tablecheck.plans.landing import landing_day_of
from tablecheck.sources.files import csv_options, white_space_rows

CONTACT_FIELD_COUNT = len(CONTACT_COLUMNS)
_QUOTED = r'"[^"]*(?:""[^"]*)*"'


def landing_file_stream(spark: SparkSession, landing_glob: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of landing CSV files, parsed like the batch landing reader, with landing_day.

    Two sources read the files: one for rows of data, one for lines of white space, which
    the first leaves out.  Each keeps its own record of files in the checkpoint.
    """
    limits = {"maxFilesPerTrigger": max_files_per_trigger, "maxBytesPerTrigger": max_bytes_per_trigger}
    limit = {name: value for name, value in limits.items() if value}
    day = landing_day_of(F.col("_metadata.file_path"))
    rows = spark.readStream.schema(CONTACT_SCHEMA).options(**csv_options(), header=True, **limit).csv(landing_glob)
    lines = spark.readStream.options(**limit).text(landing_glob)
    return rows.select(*CONTACT_COLUMNS, day.alias("landing_day")).unionAll(
        white_space_rows(lines, CONTACT_SCHEMA, keep={"landing_day": day}))


def start_landing_to_raw(
    spark: SparkSession,
    landing_glob: str,
    raw_path: str,
    checkpoint: str,
    day_batches: dict[dt.date, tuple[int, dt.datetime]],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that appends landing files to the raw layer (Parquet, by batch_id).

    ``day_batches`` maps each landing day to its batch id and load time; a
    file of an unmapped day stops the stream with an error rather than
    loading rows without a batch.  A micro-batch has a fixed cost, so where days hold many
    small files, bound it by ``max_bytes_per_trigger`` and not by files.
    """
    entries = []
    for day, (batch_id, load_time) in sorted(day_batches.items()):
        entries += [F.lit(day).cast("date"), F.struct(F.lit(batch_id).cast("int").alias("b"), F.lit(load_time).cast("timestamp").alias("t"))]
    mapping = F.create_map(*entries)
    stream = landing_file_stream(spark, landing_glob, max_files_per_trigger, max_bytes_per_trigger)
    stamp = mapping[F.col("landing_day")]
    checked = F.when(stamp.isNull(), F.raise_error(F.concat(F.lit("no batch id for landing day "), F.col("landing_day").cast("string")))).otherwise(stamp)
    stamped = stream.withColumn("__s", checked).select(
        *CONTACT_COLUMNS, F.col("__s.b").alias("batch_id"), F.col("__s.t").alias("start_date"), F.col("__s.t").alias("update_date"))
    writer = (stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("batch_id").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(raw_path)


def data_lines(lines: DataFrame) -> DataFrame:
    """Landing lines that carry data (not a file's first line, not empty), with
    landing_day, field_count, the unquoted first field as ``identifier`` and the whole line."""
    body = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    raw_first = F.regexp_extract(F.col("line"), f"^({_QUOTED}|[^,]*)", 1)
    staged = body.withColumn("__raw", raw_first)
    quoted = F.col("__raw").startswith('"') & F.col("__raw").endswith('"') & (F.length("__raw") >= 2)
    inner = F.regexp_replace(F.expr("substring(__raw, 2, length(__raw) - 2)"), '""', '"')
    unquoted_commas = F.regexp_replace(F.col("line"), _QUOTED, "")
    field_count = F.length(unquoted_commas) - F.length(F.regexp_replace(unquoted_commas, ",", "")) + 1
    return staged.select(
        landing_day_of(F.col("file_name")).alias("landing_day"),
        F.when(quoted, inner).otherwise(F.col("__raw")).alias("identifier"),
        field_count.alias("field_count"),
        "line",
    )


def quality_counts(lines: DataFrame) -> DataFrame:
    """Per landing day: data_lines, malformed_lines, null_identifier, placeholder_rows."""
    rows = data_lines(lines)
    return rows.groupBy("landing_day").agg(
        F.count(F.lit(1)).cast("long").alias("data_lines"),
        F.count_if(F.col("field_count") != CONTACT_FIELD_COUNT).cast("long").alias("malformed_lines"),
        F.count_if(is_null_like(F.col("identifier"), T.StringType())).cast("long").alias("null_identifier"),
        F.count_if(F.col("identifier") == PLACEHOLDER_ID).cast("long").alias("placeholder_rows"),
    )


def new_identifiers(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Identifiers of data lines absent from ``known`` (a static frame with ``Identifier``):
    Identifier, first_day, lines.  Empty and placeholder identifiers are left out."""
    rows = data_lines(lines).where((F.col("identifier") != "") & (F.col("identifier") != PLACEHOLDER_ID))
    seen = known.select(F.col("Identifier").alias("identifier")).where(F.col("identifier").isNotNull()).distinct()
    fresh = rows.join(seen, on="identifier", how="left_anti")
    return fresh.groupBy(F.col("identifier").alias("Identifier")).agg(
        F.min("landing_day").alias("first_day"), F.count(F.lit(1)).cast("long").alias("lines"))


def line_stream(spark: SparkSession, lines_path_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landing lines (file_name, line_no, line) from Parquet files."""
    reader = spark.readStream.schema("file_name string, line_no int, line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(lines_path_glob)


def run_to_table(result: DataFrame, output_path: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate until all available input is processed.

    Every micro-batch replaces the output table with the complete result, so
    a restart from the checkpoint converges to the same table.  Returns the
    table as a batch DataFrame.
    """
    def replace(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    query = (result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(replace).trigger(availableNow=True).start())
    query.awaitTermination()
    return result.sparkSession.read.parquet(output_path)


def deliveries(lines: DataFrame, days_open: int = 7) -> DataFrame:
    """Per landing day and identifier: the data lines that hold it, and whether they are all the same text.

    An empty identifier is NULL.  Over a stream, a day's counts are dropped from the state once
    lines of a day more than ``days_open`` later have arrived; lines that come even later don't count.
    """
    rows = data_lines(lines).withColumns({"day": F.col("landing_day").cast("timestamp"), "Identifier": F.nullif("identifier", F.lit(""))})
    counted = rows.withWatermark("day", f"{days_open} days").groupBy("day", "Identifier").agg(
        F.count("*").alias("occurrences"), F.min("line").alias("first_text"), F.max("line").alias("last_text"))
    return counted.select(F.col("day").cast("date").alias("landing_day"), "Identifier", "occurrences",
                          (F.col("first_text") == F.col("last_text")).alias("identical"))


def repeated_deliveries(lines: DataFrame, output_path: str, checkpoint: str, days_open: int = 7) -> DataFrame:
    """Identifiers delivered more than once on a landing day, over all lines that the stream has now.

    Each portion of the stream writes only the counts that it changed, under its own number, so a
    portion that is repeated after a restart replaces itself.  The state is kept in RocksDB, on
    the executors' disks and in ``checkpoint``.
    """
    spark = lines.sparkSession

    def write(portion: DataFrame, number: int) -> None:
        portion.write.mode("overwrite").parquet(f"{output_path}/portion={number}")

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (deliveries(lines, days_open).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .foreachBatch(write).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(provider, before)
    written = spark.read.schema("landing_day date, Identifier string, occurrences bigint, identical boolean, portion long").parquet(output_path)
    last = written.groupBy("landing_day", "Identifier").agg(F.max_by(F.struct("occurrences", "identical"), "portion").alias("last"))
    return last.select("landing_day", "Identifier", "last.*").where("occurrences > 1")
