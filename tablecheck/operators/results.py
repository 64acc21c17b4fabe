"""Reading stored suite results across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.operators.compare import FAIL, PASS


def status_changes(results: DataFrame) -> DataFrame:
    """Checks whose status differs from the latest earlier run of their suite that holds them.

    ``results`` has ``suite``, ``run_id``, ``run_ts``, ``check_name``, ``column_name`` and
    ``status``.  Runs are ordered by their earliest ``run_ts``, then by id.  A check passes
    in a run when all its rows there do, so a run that was stored twice counts once.
    """
    checks = results.groupBy("suite", "run_id", "check_name", "column_name").agg(
        F.min("run_ts").alias("run_ts"),
        F.when(F.min(F.coalesce(F.col("status") == PASS, F.lit(False))), PASS).otherwise(FAIL).alias("status"))
    started = checks.withColumn("run_ts", F.min("run_ts").over(Window.partitionBy("suite", "run_id")))
    runs = Window.partitionBy("suite", "check_name", "column_name").orderBy("run_ts", "run_id")
    compared = started.withColumns({
        "previous_run_id": F.lag("run_id").over(runs), "previous_status": F.lag("status").over(runs)})
    return compared.where(F.col("status") != F.col("previous_status")).select(
        "suite", "check_name", "column_name", "run_id", "run_ts", "status", "previous_run_id", "previous_status")
