"""Text files as numbered lines.

Spark's text source has no line numbers.  Lines are numbered per file without
moving data to one task: each file split (block) counts its lines, a small
table of per-block counts (one row per block) gives each block's offset within
its file, and a line's number is its block offset plus its position inside the
block.  Positions come from ``monotonically_increasing_id``, which follows the
read order inside a split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: file_name, line_no (from 1), line."""
    raw = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "block").agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    joined = raw.join(blocks, on=["file_name", "block"], how="inner")
    line_no = (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("int")
    return joined.select("file_name", line_no.alias("line_no"), "line")
