"""The corpus operators bound to a folder of tables.

Each job takes ``(spark, tables_dir)``, runs one operator over a whole table and
derives short, comparable columns from the operator's output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm import (
    centroids,
    decontamination,
    exact_copies,
    language_model,
    licenses,
    packing,
    quality_rules,
    quality_trees,
    repeated_text,
    simhash,
    toxicity,
)
from tablecheck.llm.labelled import fold, labelled_sample
from tablecheck.plans.tables import table

#: Most labelled texts that a classifier learns from.
TRAINING_TEXTS = 8000


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def weigh_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth keeping?

    Very short and mostly repeated texts fail outright; of the others those go for
    which the weighed votes of the quality rules leave "good" less likely than one in four.
    """
    scored = quality_rules.score_quality(table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.25)).alias("kept"), "quality")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document go when the corpus is packed into sequences of 1024 tokens?"""
    packed = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SentenceModel:
    """The sentence model learnt from the labels outside the held-out fold."""
    sample = labelled_sample(docs, labels, "toxic", TRAINING_TEXTS)
    return toxicity.train(sample["text"].tolist(), sample["label"].tolist())


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document to be toxic, and which sentences are to blame?"""
    docs = table(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document to be of good quality, judged by its statistics?"""
    docs = table(spark, tables_dir, "documents")
    sample = labelled_sample(docs, table(spark, tables_dir, "labels"), "quality", TRAINING_TEXTS)
    scored = quality_trees.score_documents(docs, quality_trees.train_on_texts(sample["text"].tolist(), sample["label"].tolist()))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and are they contaminated by them?"""
    matched = decontamination.match_benchmark(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("benchmark_match.matches", lambda m: m["item"].cast("string"))))
    return matched.select(
        "doc_id", "benchmark_match.n_words", "benchmark_match.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are nearly the same text?"""
    grouped = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere?"""
    cleaned = repeated_text.remove_repeats(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "deduplicated.n_bytes", "deduplicated.n_removed", "deduplicated.n_spans",
                          F.sha2("deduplicated.kept", 256).alias("kept_sha256"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable is each document under word counts, and under the self-attention model?"""
    return language_model.score_texts(table(spark, tables_dir, "documents"), tokenizer_file())


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents carry a license notice, which one, and where?"""
    found = licenses.find_licenses(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("licenses.license")).alias("names"), "licenses")


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold the same text, white space aside, and which of them stays?"""
    return exact_copies.find_copies(table(spark, tables_dir, "documents"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of eight clusters is each embedding in, and how tight are the clusters?"""
    found = centroids.cluster_vectors(table(spark, tables_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.members().select(
        "vec_id", "cluster", "distance", of_cluster(found.inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
