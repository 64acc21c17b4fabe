"""Layer jobs over the raw contact table: fan-out, promotion, gating, upserts.

Each job writes under fresh folders derived from the session's checkpoint
directory.  Jobs on one batch take :func:`~tablecheck.plans.contacts.default_batch`
unless they are given another.  Layers have a copy in a second sink: a table of the given database,
or else files in another folder, as every executor can reach those.  The fan-out
always writes to a database, which is an embedded one unless a profile is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators import quality
from tablecheck.operators.compare import status_of
from tablecheck.operators.history import latest_versions, stamp_batch
from tablecheck.plans.contacts import PLACEHOLDER_ID, RAW_COLUMNS, default_batch, raw
from tablecheck.plans.layers import FileSink, JdbcSink, Sink, VersionedSink, fan_out, merge_latest, promote, read_sink
from tablecheck.plans.suite import SuiteSpec, run_checks, store_results
from tablecheck.session import local_path, scratch_path
from tablecheck.sources.jdbc import ConnectionProfile, embedded_derby_profile

BRONZE_AT = dt.datetime(2026, 4, 23, 6, 0, 0, tzinfo=dt.timezone.utc)
SILVER_AT = dt.datetime(2026, 4, 23, 7, 0, 0, tzinfo=dt.timezone.utc)
FANOUT_AT = dt.datetime(2026, 4, 23, 5, 0, 0, tzinfo=dt.timezone.utc)


def _database(spark: SparkSession, profile: ConnectionProfile | None) -> ConnectionProfile:
    if profile is not None:
        return profile
    return embedded_derby_profile("layers", local_path(scratch_path(spark, "layers-db")))


def _copy_sink(spark: SparkSession, profile: ConnectionProfile | None, layer: str) -> Sink:
    """The second sink of a layer."""
    if profile is not None:
        return JdbcSink(profile, f"CONTACT_{layer.upper()}", partition_column="Phone")
    return VersionedSink(scratch_path(spark, f"{layer}-copy"), name="copy")


def write_fanout(spark: SparkSession, tables_dir: str, batch_id: int | None = None,
                 load_time: dt.datetime = FANOUT_AT, profile: ConnectionProfile | None = None) -> DataFrame:
    """Write one stamped batch to a Parquet folder and a database table; report both sinks."""
    contacts = raw(spark, tables_dir)
    batch_id = default_batch(contacts) if batch_id is None else batch_id
    batch = stamp_batch(contacts.where(F.col("batch_id") == F.lit(batch_id)), batch_id, load_time).select(*RAW_COLUMNS)
    sinks = [FileSink(scratch_path(spark, "fanout")), JdbcSink(_database(spark, profile), "CONTACT_BATCH", partition_column="Phone")]
    return fan_out(batch, sinks, "overwrite")


def bronze_sinks(spark: SparkSession, profile: ConnectionProfile | None = None) -> list[Sink]:
    return [VersionedSink(scratch_path(spark, "bronze")), _copy_sink(spark, profile, "bronze")]


def promote_contacts_bronze(spark: SparkSession, tables_dir: str, batch_id: int | None = None,
                            promoted_at: dt.datetime = BRONZE_AT, profile: ConnectionProfile | None = None) -> DataFrame:
    """Replace bronze with raw batch ``batch_id``, both stamps reset; return bronze read back."""
    contacts, sinks = raw(spark, tables_dir).select(*RAW_COLUMNS), bronze_sinks(spark, profile)
    promote(contacts, default_batch(contacts) if batch_id is None else batch_id, promoted_at, sinks)
    return read_sink(spark, sinks[0])


def promote_contacts_silver(spark: SparkSession, tables_dir: str, batch_id: int | None = None,
                            bronze_at: dt.datetime = BRONZE_AT, silver_at: dt.datetime = SILVER_AT,
                            profile: ConnectionProfile | None = None) -> DataFrame:
    """Promote batch ``batch_id`` to bronze, then bronze to silver; return silver read back."""
    batch_id = default_batch(raw(spark, tables_dir)) if batch_id is None else batch_id
    bronze = promote_contacts_bronze(spark, tables_dir, batch_id, bronze_at, profile)
    sinks = [VersionedSink(scratch_path(spark, "silver")), _copy_sink(spark, profile, "silver")]
    promote(bronze, batch_id, silver_at, sinks)
    return read_sink(spark, sinks[0])


def reconcile_promoted_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Reconcile silver against its batch in raw, ignoring the reset stamps."""
    contacts = raw(spark, tables_dir)
    batch_id = default_batch(contacts) if batch_id is None else batch_id
    silver = promote_contacts_silver(spark, tables_dir, batch_id)
    contact_cols = [c for c in RAW_COLUMNS if c not in ("start_date", "update_date")]
    source = contacts.where(F.col("batch_id") == F.lit(batch_id)).select(*contact_cols)
    target = silver.select(*contact_cols)
    spec = SuiteSpec("promoted_batch", ["Identifier"], checks=("count", "only_in_source", "only_in_target", "compare"))
    summary, _ = run_checks(source, target, spec)
    return summary.select("check_name", "column_name", "status", "failed_count")


def gated_promotion(spark: SparkSession, tables_dir: str, batch_id: int | None = None,
                    promoted_at: dt.datetime = BRONZE_AT, results_path: str | None = None,
                    profile: ConnectionProfile | None = None) -> DataFrame:
    """Check one raw batch and promote it to bronze only when every check passes.

    Checks: null-like Identifier rows, and whole rows occurring more than once.
    The verdicts are stored in the results table before any promotion.
    """
    contacts = raw(spark, tables_dir).select(*RAW_COLUMNS)
    batch_id = default_batch(contacts) if batch_id is None else batch_id
    batch = contacts.where(F.col("batch_id") == F.lit(batch_id))
    nulls = quality.null_like_counts(batch, ["Identifier"]).select(F.lit("nulls").alias("check_name"), "failed_count")
    dups = quality.duplicate_rows(batch).agg(F.count(F.lit(1)).cast("long").alias("failed_count")).select(
        F.lit("duplicates").alias("check_name"), "failed_count")
    verdicts = nulls.unionByName(dups).withColumn("status", status_of(F.col("failed_count")))
    stored = store_results(
        spark,
        verdicts.select(F.lit(promoted_at).cast("timestamp").alias("run_ts"), F.lit("gated_promotion").alias("suite"),
                        "check_name", F.lit(None).cast("string").alias("column_name"), "status", "failed_count"),
        results_path or scratch_path(spark, "results"),
        f"gate-{batch_id}-{promoted_at:%Y%m%d%H%M%S}",
    )
    outcome = stored.select("check_name", "failed_count", "status")
    if outcome.where(F.col("status") != "PASS").limit(1).count() == 0:
        promote_contacts_bronze(spark, tables_dir, batch_id, promoted_at, profile)
    return outcome


def batches_in_load_order(df: DataFrame) -> DataFrame:
    """Batch ids with their earliest start stamp (one row per batch)."""
    return df.groupBy("batch_id").agg(F.min("start_date").alias("first_start"))


def upsert_contacts_silver(spark: SparkSession, tables_dir: str, cutoff_batch: int | None = None,
                           silver_path: str | None = None, log_path: str | None = None) -> DataFrame:
    """Merge every batch loaded no later than ``cutoff_batch`` into the keyed silver table.

    The list of batches comes from a per-batch aggregate (one row per batch);
    merged batches are logged beside the table so a rerun merges nothing twice.
    """
    contacts = raw(spark, tables_dir).select(*RAW_COLUMNS)
    order = batches_in_load_order(contacts)
    cutoff_batch = default_batch(contacts) if cutoff_batch is None else cutoff_batch
    cutoff = order.where(F.col("batch_id") == F.lit(cutoff_batch)).select(F.col("first_start").alias("cutoff"))
    chosen = order.join(cutoff, how="inner", on=F.col("first_start") <= F.col("cutoff")).select("batch_id")
    batch_ids = sorted(r[0] for r in chosen.collect())
    base = silver_path or scratch_path(spark, "silver-upsert")
    return merge_latest(spark, contacts, base, log_path or f"{base}_log", "Identifier", batch_ids, [PLACEHOLDER_ID])


def reconcile_upsert_against_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the incrementally merged silver table against a full rebuild from raw.

    Silver is merged up to the most recently loaded batch; the rebuild takes
    the latest version of every contact straight from raw.  Both must hold the
    same rows: the count, key and null-safe compare verdicts (key Identifier,
    one compare row per other column) are all zero when the merge is right.
    """
    contacts = raw(spark, tables_dir).select(*RAW_COLUMNS)
    last = batches_in_load_order(contacts).orderBy(F.col("first_start").desc(), F.col("batch_id").desc()).first()
    if last is None:
        merged = latest_versions(contacts, "Identifier", [PLACEHOLDER_ID])
    else:
        merged = upsert_contacts_silver(spark, tables_dir, cutoff_batch=last["batch_id"])
    rebuilt = latest_versions(contacts, "Identifier", [PLACEHOLDER_ID])
    spec = SuiteSpec("upsert_vs_rebuild", ["Identifier"], checks=("count", "only_in_source", "only_in_target", "compare"))
    summary, _ = run_checks(rebuilt, merged.select(*RAW_COLUMNS), spec)
    return summary.select("check_name", "column_name", "status", "failed_count")


# All checks pass with zero failures when the merged silver equals the rebuild.
UPSERT_MATCHES_REBUILD_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"('{c}', NULL, 'PASS', 0::BIGINT)" for c in ("count", "only_in_source", "only_in_target", "compare")]
    + [f"('compare', '{c}', 'PASS', 0::BIGINT)" for c in RAW_COLUMNS if c != "Identifier"]
) + ") v(check_name, column_name, status, failed_count)"
