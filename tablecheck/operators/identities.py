"""Which rows belong to the same entity, by identifiers and by traits they share.

Identifiers and traits (such as phone and name together) form a graph with an edge for every
pair that a row brings together.  Each identifier carries a label, at first itself.  In every
round the smallest label passes over the traits to all identifiers that share one, and labels
are then replaced by the labels of the identifiers they name, so even long chains settle in
few rounds.  Only distinct pairs take part, however many rows repeat them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.session import checkpoint_root


def _settled(pairs: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id that can be reached over pairs of ``id`` and ``trait``."""
    labels = pairs.select("id", F.col("id").alias("label")).distinct().checkpoint()
    while True:
        of_trait = pairs.join(labels, "id").groupBy("trait").agg(F.min("label").alias("label"))
        reached = pairs.join(of_trait, "trait").groupBy("id").agg(F.min("label").alias("label")).checkpoint()
        named = reached.select(F.col("id").alias("label"), F.col("label").alias("further"))
        after = reached.join(named, "label").select("id", F.least("label", "further").alias("label")).checkpoint()
        changed = labels.join(after.withColumnRenamed("label", "new"), "id").where("label <> new")
        if changed.isEmpty():
            return after
        labels = after


def resolve_identities(df: DataFrame, identifier: Column, trait: Column, name: str) -> DataFrame:
    """``df`` with the column ``name``: the smallest identifier among all rows of the same entity.

    Two rows belong together when they share an identifier or a trait, and belonging carries on
    from row to row.  A NULL identifier or trait is shared with no one.  An entity without any
    identifier has none in ``name`` either.  Rows that share a placeholder should have NULL for it.
    """
    checkpoint_root(df.sparkSession)
    rows = df.withColumns({"__id": identifier, "__trait": trait})
    pairs = rows.where("__id is not null and __trait is not null").select(F.col("__id").alias("id"), F.col("__trait").alias("trait")).distinct().checkpoint()
    labels = _settled(pairs)
    of_trait = pairs.join(labels, "id").groupBy(F.col("trait").alias("__trait")).agg(F.min("label").alias(name))
    identified = rows.where("__id is not null").join(labels.withColumnRenamed("id", "__id"), "__id", "left").withColumn(name, F.coalesce("label", "__id"))
    # Rows without either key would all meet in one task of a join.
    by_trait = rows.where("__id is null and __trait is not null").join(of_trait, "__trait", "left")
    alone = rows.where("__id is null and __trait is null").withColumn(name, F.lit(None).cast(df.select(identifier).schema[0].dataType))
    columns = [*df.columns, name]
    return identified.select(columns).unionByName(by_trait.select(columns)).unionByName(alone.select(columns))
