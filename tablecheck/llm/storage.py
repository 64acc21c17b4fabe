"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablecheck.session import checkpoint_root, scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder, and read back.

    Later reads prune columns and never repeat the work behind ``df``.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the session's checkpoint folder, for small tables."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
