"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  The stages
are written one by one, so each reads what its predecessor kept from stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm import decontamination, jobs, packing, repeated_text, simhash, toxicity
from tablecheck.llm.storage import checkpointed, stored
from tablecheck.plans.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that are likelier toxic than not."""
    model = jobs.toxicity_model(docs, table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so different texts under one id are different
    documents.  A missing id comes last; null and empty texts are near duplicates of each
    other; of rows that are equal in id and text one stays.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(F.lit(0), text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    keyed = docs.withColumn("__row", row)
    groups = simhash.near_duplicates(keyed, id_col="__row")
    kept = (F.min("component_id") == F.col("__row")).alias("kept")
    marks = checkpointed(groups.groupBy("__row").agg(kept, F.count("*").alias("n")).where("not kept or n > 1"))
    repeated = keyed.join(marks.where("kept"), "__row", "left_semi").dropDuplicates(["__row"])
    return keyed.join(marks, "__row", "left_anti").unionByName(repeated).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 200 bytes that occur more than once."""
    kept = repeated_text.remove_repeats(docs).withColumn("text", F.when(F.col("text").isNotNull(), F.col("deduplicated.text")))
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents of which benchmark passages make up a twentieth or more."""
    matched = decontamination.match_benchmark(docs, table(spark, tables_dir, "benchmark"))
    return matched.where(~decontamination.contaminated()).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all pieces, with their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
