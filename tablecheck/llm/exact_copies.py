"""Exact duplicates, found by the recipes of content-defined chunks.

A text is cut where its own words say so: after a pair of neighbouring words whose
hash ends in seven zero bits.  Equal passages are therefore cut alike wherever they
stand.  Every chunk gets an identifier, and a document becomes the ordered list of its
chunks' identifiers, its recipe.  Documents are then compared by recipe alone, so a long
text never moves as a whole; each distinct chunk travels once from each task that has it.

Identifiers are verified: if two different chunks share one, all are drawn anew from
other hashes.  Equal recipes hence mean equal texts.  Only Spark's own column functions
are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.storage import checkpointed

#: Words in a chunk on average.
CHUNK_WORDS = 128
#: Most characters in a chunk, which matters for texts without white space.
CHUNK_CHARS = 8192


def hash_pair(chunk: Column, attempt: int) -> Column:
    """128 bits of ``chunk``; each attempt hashes with other seeds."""
    return F.struct(F.xxhash64(F.lit(2 * attempt), chunk).alias("a"), F.xxhash64(F.lit(2 * attempt + 1), chunk).alias("b"))


def chunked(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``chunks``, whose concatenation is the text with each run of white space as one space."""
    def between(words: Column, start: Column, end: Column) -> Column:
        chunk = F.array_join(F.slice(words, start + 1, end - start), " ")
        return F.when(end < F.size(words), F.concat(chunk, F.lit(" "))).otherwise(chunk)

    words = F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "[ \\t-\\r]+", -1)
    cuts = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: (i == F.size("words")) | (
        F.xxhash64(F.get("words", i - 2), F.get("words", i - 1)).bitwiseAND(CHUNK_WORDS - 1) == 0))
    long = lambda chunk: F.char_length(chunk) > CHUNK_CHARS
    pieces = lambda chunk: F.when(long(chunk), F.regexp_extract_all(chunk, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))).otherwise(F.array(chunk))
    cut = docs.withColumn("words", words).withColumn("cuts", cuts).withColumn("chunks", F.transform(
        "cuts", lambda end, k: between(F.col("words"), F.coalesce(F.get("cuts", k - 1), F.lit(0)), end)))
    return cut.drop("words", "cuts").withColumn(
        "chunks", F.when(F.exists("chunks", long), F.flatten(F.transform("chunks", pieces))).otherwise(F.col("chunks")))


def shared_identifiers(chunks: DataFrame) -> DataFrame:
    """Identifiers that stand for more than one chunk; ``chunks`` has ``chunk`` and ``identifier``."""
    return chunks.distinct().groupBy("identifier").agg(F.count("*").alias("n")).where("n > 1")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                identify: Callable[[Column, int], Column] = hash_pair) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space is
    replaced by one space; null counts as empty.  Of equal texts the row with the smallest
    id stays, a null id coming last; of rows that also share the id, one stays.  An empty
    table gives no rows, and other columns of ``docs`` are left out.
    """
    texts = chunked(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    attempt = 0
    # A plain explode would make the optimizer filter on the chunks and cut the text anew for every word.
    while not shared_identifiers(texts.select(F.explode_outer("chunks").alias("chunk")).select(
            "chunk", identify(F.col("chunk"), attempt).alias("identifier"))).isEmpty():
        attempt += 1
    recipes = checkpointed(texts.select(
        F.monotonically_increasing_id().alias("row"), "id", F.sha2(F.array_join("chunks", ""), 256).alias("text_sha256"),
        F.transform("chunks", lambda chunk: identify(chunk, attempt)).alias("recipe")))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    groups = recipes.groupBy("recipe").agg(first.alias("first"), F.count("*").alias("size")).where("size > 1")
    return recipes.join(groups, "recipe", "left").select(
        F.col("id").alias(id_col), F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")
