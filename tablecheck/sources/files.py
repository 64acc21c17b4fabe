"""File readers and writers: CSV, JSON, Parquet, Avro and plain text.

Readers apply a declared schema when one is given and never infer one
silently.  Writers refuse to overwrite a folder that the written DataFrame
itself reads, which would empty it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's Avro source is addressed by class name, which works whether or not
# the short name ``avro`` is registered in a deployment.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Marker that no CSV field holds, used as the null token on read so that only
# truly empty, unquoted fields become NULL while a quoted "" stays empty text.
NO_NULL_TOKEN = "\u0000\u0001null\u0001\u0000"


def _norm(path: str) -> str:
    path = path.rstrip("/")
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def refuse_self_overwrite(df: DataFrame, path: str) -> None:
    """Raise when ``df`` reads any file under ``path``.

    Overwriting a folder from a lazy read of itself deletes the input before
    it is read.
    """
    target = _norm(path)
    for f in df.inputFiles():
        source = _norm(f)
        if source == target or source.startswith(target + "/"):
            raise ValueError(f"refusing to overwrite {path}: the written data reads from it")


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet folder ``path`` with ``df``."""
    refuse_self_overwrite(df, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "overwrite") -> None:
    """Write delimited text that reads back unchanged with :func:`read_csv`.

    NULL becomes an empty field and empty text a quoted ``""``; leading and
    trailing white space is kept.
    """
    refuse_self_overwrite(df, path)
    (df.write.mode(mode)
       .option("header", header).option("sep", sep)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "").option("emptyValue", '""').option("escape", '"')
       .csv(path))


def csv_options(sep: str = ",") -> dict[str, str]:
    """How delimited text is parsed: quotes doubled inside quotes, only unquoted empty fields NULL."""
    return {"sep": sep, "mode": "PERMISSIVE", "nullValue": NO_NULL_TOKEN, "escape": '"'}


def white_space_rows(lines: DataFrame, schema: T.StructType | str, sep: str = ",", keep: dict[str, Column] | None = None) -> DataFrame:
    """Rows of the text lines that hold white space only, which Spark's CSV source leaves out.

    ``lines`` comes from a text source.  ``keep`` names further columns to take along.
    """
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    blank = F.col("value").rlike(r"^[\x00-\x20]+\z")
    parsed = lines.where(blank).select(
        F.from_csv(F.col("value"), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields), csv_options(sep)).alias("row"),
        *[column.alias(name) for name, column in (keep or {}).items()])
    return parsed.select(*[F.col("row").getField(f.name).alias(f.name) for f in struct.fields], *(keep or {}))


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    sep: str = ",",
    header: bool = True,
    infer_schema: bool = False,
    recursive: bool = True,
    multi_line: bool = False,
    file_col: str | None = None,
) -> DataFrame:
    """Read delimited text files; inside a quoted field, a doubled quote means one quote.

    With ``schema``, columns are applied by position; a field that does not
    parse as its type is NULL while the row's other fields are kept; missing
    trailing fields are NULL and extra ones ignored.  Every line but an empty one gives
    a row, also one of white space.  Without it, names come from the header (a
    byte-order mark is dropped) and types are inferred when
    ``infer_schema`` is set.  An empty unquoted field is NULL; a quoted ``""``
    is empty text.  Each file's first line is its header when ``header`` is set.
    Line breaks inside quoted fields need ``multi_line``, which reads each file in one task.
    ``file_col`` names a column for each row's file.
    """
    reader = (spark.read.options(**csv_options(sep)).option("header", header)
              .option("multiLine", multi_line).option("recursiveFileLookup", recursive))
    file_of = {file_col: F.col("_metadata.file_path")} if file_col else {}
    if schema is None:
        df = reader.option("inferSchema", infer_schema).csv(path).select("*", *[column.alias(name) for name, column in file_of.items()])
        renamed = {c: c.lstrip("\ufeff") for c in df.columns if c.startswith("\ufeff")}
        return df.withColumnsRenamed(renamed) if renamed else df
    df = reader.schema(schema).csv(path).select("*", *[column.alias(name) for name, column in file_of.items()])
    if multi_line:
        return df
    lines = spark.read.option("recursiveFileLookup", recursive).text(path)
    return df.unionAll(white_space_rows(lines, schema, sep, file_of))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files with their stored schema."""
    return spark.read.parquet(path)


def write_avro(df: DataFrame, path: str, avro_schema: str | None = None, mode: str = "overwrite") -> None:
    """Write Avro files, optionally with an explicit Avro record schema (JSON text)."""
    refuse_self_overwrite(df, path)
    writer = df.write.format(AVRO_FORMAT).mode(mode)
    if avro_schema is not None:
        writer = writer.option("avroSchema", avro_schema)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read Avro files with the stored schema, or a declared subset of its fields."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
