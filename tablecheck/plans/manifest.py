"""Check every pair of datasets that a manifest lists, in one run.

A manifest is a small table with the columns ``source``, ``target`` and ``key``, one pair to
a line.  Pairs run side by side.  A pair that can't be loaded, or whose checks break off, is
reported as an error and doesn't stop the others.  A dataset is read once, however many lines
name it, and lines that differ in their key only share one comparison of whole rows.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators import quality, reconcile
from tablecheck.operators.compare import Comparison, status_of
from tablecheck.operators.schema import schema_differences
from tablecheck.plans.suite import store_results

ERROR = "ERROR"
RESULT = "run_ts timestamp, suite string, line int, check_name string, column_name string, status string, failed_count bigint, sample string"


class SharedDataset:
    """A dataset that ``uses`` pairs name: loaded once, read once, and kept until all have released it.

    It is kept on disk, which leaves the memory to the checks.
    """

    def __init__(self, load: Callable[[], DataFrame], uses: int):
        self._load, self._uses, self._lock = load, uses, Lock()
        self._held: DataFrame | None = None
        self._stored = False

    def loaded(self) -> DataFrame:
        with self._lock:
            if self._held is None:
                self._held = self._load().persist(StorageLevel.DISK_ONLY)
            return self._held

    def store(self) -> None:
        """Read the dataset now, as checks that start together would each read it."""
        held = self.loaded()
        with self._lock:
            if not self._stored:
                held.count()
                self._stored = True

    def release(self) -> None:
        with self._lock:
            self._uses -= 1
            if not self._uses and self._held is not None:
                self._held.unpersist()


def pair_verdicts(source: DataFrame, target: DataFrame, key: Sequence[str], compared: Comparison | None = None) -> DataFrame:
    """One row per check over whole tables: ``check_name``, ``failed_count``, ``status``.

    Duplicates and null-like values are looked for in the target's key only.  ``compared`` is
    a comparison of the same tables on any key: whole rows differ alike whatever the key.
    """
    size = lambda df: df.agg(F.count(F.lit(1)).alias("failed_count"))
    counts = {
        "count": reconcile.count_check(source, target),
        "only_in_source": size(reconcile.keys_only_in_source(source, target, key)),
        "only_in_target": size(reconcile.keys_only_in_target(source, target, key)),
        "duplicates": size(quality.duplicate_keys(target, key)),
        "nulls": quality.null_like_counts(target, key).agg(F.sum("failed_count").alias("failed_count")),
        "schema": size(schema_differences(source, target)),
        "compare": (compared or Comparison.of(source, target, key)).difference_size(),
    }
    rows = None
    for check, found in counts.items():
        row = found.select(F.lit(check).alias("check_name"), F.col("failed_count").cast("long"))
        rows = row if rows is None else rows.unionByName(row)
    return rows.withColumn("status", status_of(F.col("failed_count")))


def run_manifest(spark: SparkSession, manifest: DataFrame, load: Callable[[str], DataFrame], results_path: str, run_id: str,
                 run_ts: dt.datetime, at_once: int = 4) -> DataFrame:
    """Check the pairs of ``manifest`` (``line``, ``source``, ``target``, ``key``) and store all verdicts as one run.

    ``load`` turns a dataset's name into a DataFrame.  Keys of several columns are separated by
    commas, and names ignore case.  Up to ``at_once`` pairs share the cluster at a time.  A line
    that fails gives one row: check ``load`` where a dataset can't be loaded, ``run`` where a
    check breaks off, with status ERROR, no count, and the reason as its sample.
    """
    pairs: dict[tuple[str, str], list] = {}
    for line in manifest.orderBy("line").collect():
        pairs.setdefault((line.source, line.target), []).append(line)
    uses = Counter(name for pair in pairs for name in set(pair))
    datasets = {name: SharedDataset(partial(load, name), count) for name, count in uses.items()}

    def check(line, compared: Comparison | None) -> tuple[list[tuple], Comparison | None]:
        told = lambda *verdict, sample=None: (run_ts, f"{line.source} / {line.target}", line.line, verdict[0], None, *verdict[1:], sample)
        step, held = "load", [datasets[line.source], datasets[line.target]]
        try:
            sides = [dataset.loaded() for dataset in held]
            step = "run"
            key = [column.strip() for column in line.key.split(",")]
            compared = compared or Comparison.of(*sides, key)
            for dataset in held:
                dataset.store()
            return [told(row.check_name, row.status, row.failed_count) for row in pair_verdicts(*sides, key, compared).collect()], compared
        except Exception as error:
            return [told(step, ERROR, None, sample=f"{type(error).__name__}: {error}".splitlines()[0])], compared

    def check_pair(pair: tuple[str, str]) -> list[tuple]:
        verdicts, compared = [], None
        try:
            for line in pairs[pair]:
                rows, compared = check(line, compared)
                verdicts += rows
        finally:
            for name in set(pair):
                datasets[name].release()
        return verdicts

    with ThreadPoolExecutor(at_once) as pool:
        verdicts = [row for rows in pool.map(check_pair, pairs) for row in rows]
    return store_results(spark, spark.createDataFrame(verdicts, RESULT), results_path, run_id)
