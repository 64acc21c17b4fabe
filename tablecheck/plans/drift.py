"""Landing files whose layout changes: moved, missing or added columns.

The header of each file, not a position, says where a value belongs.  Files with the same header
are read together, so there are as many reads as layouts.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.sources.files import read_csv


def file_headers(spark: SparkSession, paths: str | list[str]) -> dict[str, list[str]]:
    """The first lines of the files, each with the files that begin with it."""
    lines = spark.read.option("recursiveFileLookup", True).text(paths).where("_metadata.file_block_start = 0")
    placed = lines.select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"))
    first = placed.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return {row.header: row.files for row in first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()}


def columns_of(header: str, sep: str = ",") -> list[str]:
    """Column names of a header line, without a byte-order mark."""
    return next(csv.reader([header.removeprefix("﻿")], delimiter=sep), [])


def _layout(names: Iterable[str], schema: T.StructType) -> tuple[T.StructType, list[str]]:
    """Types by position for a file with these columns, and its columns outside ``schema``.

    Of columns with the same name the first counts.
    """
    known, fields, unknown = {field.name.lower(): field for field in schema.fields}, [], []
    for place, name in enumerate(names):
        field = known.pop(name.strip().lower(), None)
        if field is None:
            unknown.append(name)
        fields.append(field or T.StructField(f"__unknown{place}", T.StringType()))
    return T.StructType(fields), unknown


def read_drifted(spark: SparkSession, paths: str | list[str], schema: str, sep: str = ",", file_col: str = "source_file") -> tuple[DataFrame, DataFrame]:
    """Rows of delimited files by the names in their headers, and a report of each file's layout.

    Rows have the columns of ``schema`` and ``file_col``.  Names ignore case.  A column that a file
    lacks is NULL, and one outside ``schema`` is left out; the report lists both per file as
    ``missing`` and ``unknown``.  Fields are read as :func:`tablecheck.sources.files.read_csv` does.
    """
    wanted = T._parse_datatype_string(schema)
    rows = spark.createDataFrame([], T.StructType([*wanted.fields, T.StructField(file_col, T.StringType())]))
    told = []
    for header, files in sorted(file_headers(spark, paths).items()):
        layout, unknown = _layout(columns_of(header, sep), wanted)
        missing = [field.name for field in wanted.fields if field.name not in layout.names]
        told += [(file, missing, unknown) for file in files]
        held = read_csv(spark, [_plain(spark, file) for file in files], schema=layout, sep=sep, file_col=file_col)
        rows = rows.unionByName(held.select(*[F.lit(None).cast(field.dataType).alias(field.name) if field.name in missing else F.col(f"`{field.name}`")
                                              for field in wanted.fields], file_col))
    return rows, spark.createDataFrame(told, f"{file_col} string, missing array<string>, unknown array<string>")


def _plain(spark: SparkSession, uri: str) -> str:
    """A file's path as readers take it; row metadata gives it percent-encoded."""
    return spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()
