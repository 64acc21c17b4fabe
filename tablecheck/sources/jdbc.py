"""JDBC readers and writers through named connection profiles.

A profile carries the URL, driver and credentials of one database.  Secrets
never appear in a profile's repr, in results or in error messages raised here.
Tables and the results of user queries are read in parallel ranges of a column;
Spark's first range also holds the rows whose column is NULL, so no row is lost.

:func:`append_batch`, :func:`replace_batch` and :func:`replace_table` can be stopped at any point and run again.
Spark's tasks fill a staging table, and the database then moves its rows in one transaction,
so other readers see all of them or none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


@dataclass(frozen=True)
class ConnectionProfile:
    """Connection options of one database; ``extra`` passes through (warehouse, schema, ...)."""

    name: str
    url: str
    driver: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "driver": self.driver, **self.extra}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        return opts

    def hide(self, text: str) -> str:
        """``text`` with the profile's password and URL left out, for messages and logs."""
        for secret in (self.password, self.url):
            text = text.replace(secret, "***") if secret else text
        return re.sub(r"(?i)(password|pwd)=[^;&\s]+", r"\1=***", text)

    def __repr__(self) -> str:
        return f"ConnectionProfile(name={self.name!r}, driver={self.driver!r})"


def embedded_derby_profile(name: str, folder: str) -> ConnectionProfile:
    """A profile for an embedded Derby database stored in ``folder`` (created on first use).

    Embedded Derby lives inside the Spark JVM, so it suits local runs and tests;
    clusters pass a profile of a shared database instead.
    """
    return ConnectionProfile(name=name, url=f"jdbc:derby:{folder};create=true", driver=DERBY_DRIVER)


def _reader(spark: SparkSession, profile: ConnectionProfile, fetch_size: int):
    return spark.read.format("jdbc").options(**profile.options()).option("fetchsize", str(fetch_size))


def column_bounds(spark: SparkSession, profile: ConnectionProfile, table: str, column: str) -> tuple[int | None, int | None]:
    """Smallest and largest value of a column, computed inside the database."""
    query = f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}'
    row = _reader(spark, profile, 10).option("query", query).load().first()
    return (None, None) if row is None else (row[0], row[1])


def read_table(
    spark: SparkSession,
    profile: ConnectionProfile,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a database table, in parallel ranges of ``partition_column`` when given.

    The column holds numbers, dates or timestamps.  Without explicit ``bounds`` they are taken from the database first.  The
    bounds only shape the ranges: rows outside them and NULLs are still read.
    """
    reader = _reader(spark, profile, fetch_size).option("dbtable", table)
    if partition_column is None:
        return reader.load()
    lo, hi = bounds if bounds is not None else column_bounds(spark, profile, table, partition_column)
    if lo is None or hi is None:
        return reader.load()
    if isinstance(lo, (Decimal, float)):
        lo, hi = int(lo), int(hi)
    if isinstance(lo, int) and hi <= lo:
        hi = lo + 1
    return (reader.option("partitionColumn", partition_column).option("lowerBound", str(lo))
            .option("upperBound", str(hi)).option("numPartitions", str(num_partitions)).load())


def read_query(
    spark: SparkSession,
    profile: ConnectionProfile,
    sql: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Run ``sql`` inside the database and read its result.

    With ``partition_column``, a column of the result, each task runs the query for one
    range of that column, so every row is read once.  This holds while the tables behind
    the query stay as they are.
    """
    query = sql.strip().rstrip(";")
    if partition_column is None:
        return _reader(spark, profile, fetch_size).option("query", query).load()
    return read_table(spark, profile, f"({query}) user_query", partition_column, num_partitions, bounds, fetch_size)


def _reads_table(df: DataFrame, table: str) -> bool:
    """True when the plan of ``df`` reads ``table``, itself or inside a query.

    Only the table name is visible in the plan, so a same-named table of
    another database also counts; refusing then is the safe side.
    """
    plan = df._jdf.queryExecution().analyzed().toString().lower()
    name = re.escape(table.lower().replace('"', "").split(".")[-1])
    return any(re.search(rf"\b{name}\b", relation) for relation in plan.split("jdbcrelation(")[1:])


def write_table(df: DataFrame, profile: ConnectionProfile, table: str, mode: str = "append", batch_size: int = 10000) -> None:
    """Append to or overwrite a database table.

    Overwriting a table from a lazy read of that same table would drop it
    before reading it, so it is refused and the table stays unchanged.
    """
    if mode == "overwrite" and _reads_table(df, table):
        raise ValueError(f"refusing to overwrite table {table}: the written data reads from it")
    (df.write.format("jdbc").options(**profile.options()).option("dbtable", table)
       .option("batchsize", str(batch_size)).mode(mode).save())


@contextmanager
def transaction(spark: SparkSession, profile: ConnectionProfile) -> Iterator:
    """A database connection whose changes are committed together at the end, or not at all."""
    jvm, new_array = spark._jvm, spark.sparkContext._gateway.new_array
    settings = jvm.java.util.Properties()
    for name, value in profile.options().items():
        if name not in ("url", "driver"):
            settings.setProperty(name, value)
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    driver = loader.loadClass(profile.driver).getDeclaredConstructor(new_array(jvm.java.lang.Class, 0)).newInstance(new_array(jvm.java.lang.Object, 0))
    connection = driver.connect(profile.url, settings)
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def execute(connection, sql: str, *values: str) -> int:
    """Run one statement with text parameters; the number of rows it changed."""
    statement = connection.prepareStatement(sql)
    for place, value in enumerate(values, 1):
        statement.setString(place, value)
    changed = statement.executeUpdate()
    statement.close()
    return changed


def execute_unless_there(spark: SparkSession, profile: ConnectionProfile, create: str) -> None:
    """Run a CREATE FUNCTION statement; a function of that name that exists already stays."""
    name = re.search(r"(?i)CREATE FUNCTION (\w+)", create)[1]
    with transaction(spark, profile) as connection:
        if not connection.getMetaData().getFunctions(None, None, name).next():
            execute(connection, create)


def move_staged(connection, df: DataFrame, staged: str, table: str) -> None:
    """Insert the rows of a staging table into ``table``, inside the database."""
    columns = ", ".join('"{}"'.format(name.replace('"', '""')) for name in df.columns)
    execute(connection, f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staged}")


def stage(df: DataFrame, profile: ConnectionProfile, table: str) -> str:
    """Write ``df`` to a table beside ``table``, which is created if missing."""
    staged = f"{table}_STAGED"
    write_table(df, profile, staged, "overwrite")
    write_table(df.sparkSession.createDataFrame([], df.schema), profile, table, "append")
    return staged


def append_batch(df: DataFrame, profile: ConnectionProfile, table: str, batch: str) -> bool:
    """Append ``df`` to a database table as the batch named ``batch``, once; False if it is there already.

    The table ``<table>_BATCHES`` lists the loaded batches.  A batch's rows and its entry
    there are committed together, so a load that stopped midway can simply run again.
    """
    spark, log = df.sparkSession, f"{table}_BATCHES"
    write_table(spark.createDataFrame([], "batch string"), profile, log, "append")
    loaded = _reader(spark, profile, 1000).option("dbtable", log).load()
    if batch in {row.batch for row in loaded.collect()}:
        return False
    staged = stage(df, profile, table)
    with transaction(spark, profile) as connection:
        move_staged(connection, df, staged, table)
        execute(connection, f'INSERT INTO {log} ("batch") VALUES (?)', batch)
        execute(connection, f"DROP TABLE {staged}")
    return True


def _replace(df: DataFrame, profile: ConnectionProfile, table: str, where: str = "") -> None:
    if _reads_table(df, table):
        raise ValueError(f"refusing to overwrite table {table}: the written data reads from it")
    staged = stage(df, profile, table)
    with transaction(df.sparkSession, profile) as connection:
        execute(connection, f"DELETE FROM {table}{where}")
        move_staged(connection, df, staged, table)
        execute(connection, f"DROP TABLE {staged}")


def replace_batch(df: DataFrame, profile: ConnectionProfile, table: str, column: str, batch: int) -> None:
    """Put ``df`` in the place of a table's rows whose ``column`` is ``batch``, all at once."""
    _replace(df, profile, table, f' WHERE "{column}" = {int(batch)}')


def replace_table(df: DataFrame, profile: ConnectionProfile, table: str) -> None:
    """Replace a database table's rows by ``df``; until the new ones are complete, the old ones stay."""
    _replace(df, profile, table)
