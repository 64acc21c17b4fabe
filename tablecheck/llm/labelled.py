"""Labelled texts to learn from, gathered within a stated bound."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """The fold of a key, the same on every run: ``crc32`` of its text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def sample_texts(docs: DataFrame, most: int, id_col: str = "doc_id", text_col: str = "text", folds: int = 10) -> list[str]:
    """At most ``most`` texts outside fold 0, chosen by a hash of their keys."""
    keys = docs.select(F.col(id_col).alias("chosen")).where(fold(F.col("chosen"), folds) != 0)
    chosen = keys.orderBy(F.xxhash64("chosen"), "chosen").limit(most).distinct()
    texts = docs.select(F.col(id_col).alias("chosen"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return [row.text for row in texts.join(F.broadcast(chosen), "chosen").orderBy("chosen", "text").select("text").collect()]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    id_col: str = "doc_id", text_col: str = "text", folds: int = 5) -> pd.DataFrame:
    """At most ``most`` labelled texts outside fold 0, as columns ``text`` and ``label``.

    The choice follows a hash of the key, so it is spread evenly and is the same on
    every run.  Labels are cut down to the sample before texts are read.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & (fold(F.col(id_col), folds) != 0))
              .select(F.col(id_col).alias("chosen"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("chosen"), "chosen", "label").limit(most))
    texts = docs.select(F.col(id_col).alias("chosen"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "chosen").orderBy("chosen", "text", "label").select("text", "label").toPandas()
