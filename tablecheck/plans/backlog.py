"""Take every waiting landing day through raw, bronze and silver, once.

Days go in date order.  Each gets a batch id of its own, is loaded into raw, and replaces
bronze and then silver.  After every step the layer's rows of the batch are compared with
the landed files, and the verdict is appended to the results table.  That table is also
the record of what has been done: a run that stopped anywhere goes on from there, and a
finished day isn't loaded again.  A layer that differs from the files stops the run; the
next one begins with that layer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators.compare import FAIL, PASS
from tablecheck.plans.contacts import CONTACT_COLUMNS
from tablecheck.plans.landing import landing_day_of, load_landing_day, read_landing_files
from tablecheck.plans.layers import Sink, promote, read_sink

LAYERS = ("raw", "bronze", "silver")
SUITE = "landing_backlog"
RECORD = ("run_ts timestamp, suite string, check_name string, status string, failed_count bigint, landing_day date, batch_id int, "
          "row_count bigint, contacts bigint, run_id string")


class LayerDiffers(RuntimeError):
    """A layer doesn't hold what landed; the day goes no further, and neither do later ones."""


@dataclass(frozen=True)
class ContactLayers:
    """Where the layers and the results table are.  Promotions read a layer's first sink."""

    raw_path: str
    bronze: list[Sink]
    silver: list[Sink]
    results_path: str


def waiting_files(spark: SparkSession, landing: str) -> dict[dt.date, list[str]]:
    """The files under ``landing`` by the landing day in their path; only their names are read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing)
    days: dict[dt.date, list[str]] = {}
    for path, day in listed.select("path", landing_day_of(F.col("path"))).collect():
        if day is not None:
            days.setdefault(day, []).append(path)
    return dict(sorted(days.items()))


def compare_with_files(landed: DataFrame, layer: DataFrame) -> tuple[int, int, int]:
    """Rows of ``layer``, its distinct identifiers, and the rows in which it differs from ``landed`` as a bag."""
    side = lambda df, weight, held: df.select(*CONTACT_COLUMNS, F.lit(weight).alias("weight"), F.lit(held).alias("held"))
    rows = side(landed, 1, 0).unionByName(side(layer, -1, 1)).groupBy(*CONTACT_COLUMNS).agg(F.sum("weight").alias("weight"), F.sum("held").alias("held"))
    found = rows.agg(F.sum("held"), F.count_distinct(F.when(F.col("held") > 0, F.col("Identifier"))), F.sum(F.abs("weight"))).first()
    return tuple(count or 0 for count in found)


def recorded(spark: SparkSession, layers: ContactLayers) -> DataFrame:
    """The steps done so far; none before the first run."""
    try:
        return spark.read.schema(RECORD).parquet(layers.results_path).where(F.col("suite") == SUITE)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD)


def process_backlog(spark: SparkSession, landing: str, layers: ContactLayers, taken_batches: DataFrame,
                    now: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc)) -> DataFrame:
    """Load and promote what waits under ``landing``; returns the verdict of every day and layer so far.

    ``taken_batches`` has the ``batch_id`` values that raw holds from elsewhere.  New
    batches get the numbers after the largest one.  A day without data lines gives no verdict.
    """
    done = {(row.landing_day, row.check_name): row for row in recorded(spark, layers).orderBy("run_ts").collect()}
    last = max([taken_batches.agg(F.max("batch_id")).first()[0] or 0, *(row.batch_id for row in done.values())])

    def record(day: dt.date, step: str, batch: int, counts: tuple[int, int, int] = (0, 0, 0)) -> None:
        rows, contacts, failed = counts
        done[day, step] = Row(
            run_ts=now(), suite=SUITE, check_name=step, status=FAIL if failed else PASS, failed_count=failed,
            landing_day=day, batch_id=batch, row_count=rows, contacts=contacts, run_id=f"{day:%Y%m%d}")
        spark.createDataFrame([done[day, step]], RECORD).coalesce(1).write.mode("append").partitionBy("run_id").parquet(layers.results_path)

    for day, files in waiting_files(spark, landing).items():
        if (day, LAYERS[-1]) in done and done[day, LAYERS[-1]].status == PASS:
            continue
        if (day, "batch") not in done:  # kept first, so that a rerun replaces this batch instead of adding another
            last += 1
            record(day, "batch", last)
        batch = done[day, "batch"].batch_id
        landed = read_landing_files(spark, files).select(*CONTACT_COLUMNS).persist(StorageLevel.DISK_ONLY)
        try:
            for layer in LAYERS:
                if (day, layer) not in done or done[day, layer].status == FAIL:
                    held = _advance(spark, layer, files, batch, layers, now())
                    record(day, layer, batch, compare_with_files(landed, held.where(F.col("batch_id") == batch)))
                if done[day, layer].status == FAIL:
                    raise LayerDiffers(f"{layer} differs from the files of {day} in {done[day, layer].failed_count} rows")
                if not done[day, layer].row_count:
                    break
        finally:
            landed.unpersist()
    counts = F.struct("row_count", "contacts", "failed_count", "status")
    verdicts = recorded(spark, layers).where(F.col("check_name").isin(*LAYERS)).groupBy(
        "landing_day", F.col("check_name").alias("layer")).agg(F.max_by(counts, "run_ts").alias("last"))
    return verdicts.select("landing_day", "layer", "last.*").where("row_count + failed_count > 0")


def _advance(spark: SparkSession, layer: str, files: list[str], batch: int, layers: ContactLayers, now: dt.datetime) -> DataFrame:
    """Bring a batch into one layer and return that layer as readers see it."""
    if layer == "raw":
        load_landing_day(spark, files, batch, now, layers.raw_path)
        return spark.read.parquet(layers.raw_path)
    source = spark.read.parquet(layers.raw_path) if layer == "bronze" else read_sink(spark, layers.bronze[0])
    sinks = layers.bronze if layer == "bronze" else layers.silver
    promote(source, batch, now, sinks)
    return read_sink(spark, sinks[0])
