"""Table writes on plain Parquet.

Parquet tables have no ``MERGE`` or ``DELETE`` and a path cannot be
overwritten while it is being read. Tables that are replaced while they are
served are kept as versions (see :mod:`starloom.sinks.versions`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.session import path_exists


# Other stores than local disks don't read these settings.
_NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    cluster: bool | str = False,
) -> None:
    """Write ``df`` as Parquet, optionally partitioned.

    ``cluster`` shuffles rows on the partition columns first so each output
    folder gets few files:

    * ``True`` or ``"rebalance"``: AQE sizes the write tasks, splitting a
      folder that holds a skewed share of the rows (facts by month);
    * ``"hash"``: every core writes a share of the folders, each folder from
      one task. For small tables with very many folders (a catalog by year
      and artist), where AQE would merge everything into one writer. On a local
      disk the files get no checksum files beside them, which would double their number.
    """
    if partition_by and cluster == "hash":
        writers = df.sparkSession.sparkContext.defaultParallelism
        df = df.repartition(writers, *partition_by)
    elif partition_by and cluster:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if cluster == "hash":
        writer = writer.options(**_NO_CHECKSUM_FILES)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema; one without rows may have no files or folder and is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], cluster: bool = True) -> None:
    """Replace only the partitions present in ``df``; other partitions keep their files.

    Rows that already lie in the order of their partitions need no ``cluster``.
    """
    (
        (df.hint("rebalance", *partition_by) if cluster else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """CSV with a header, every field quoted and embedded quotes doubled; text kept as is."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


# ------------------------------------------------------------------ catalog tables
def reset_namespace(spark: SparkSession, name: str, location: str | None = None, drop: bool = False, use: bool = True) -> None:
    """Create a database if absent (dropping it first when ``drop``) and make it current unless told not to."""
    if drop:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    if use:
        spark.catalog.setCurrentDatabase(name)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession, name: str, schema: T.StructType, location: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a typed, empty Parquet table."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{parts}{where}")


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def insert_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert by column name: ``df`` is aligned to the table's columns first
    (``insertInto`` itself is positional)."""
    target = df.sparkSession.table(table).columns
    df.select(*target).write.insertInto(table, overwrite=overwrite)


def load_table(
    spark: SparkSession, table: str, source: DataFrame | str, args: dict | None = None,
    overwrite: bool = False,
) -> None:
    """Load a catalog table from a DataFrame or from a caller-supplied ``SELECT``.

    SQL text is run with bound parameters (``args``), never by string
    formatting. Rows are aligned to the table's columns by name; with
    ``overwrite`` the table is emptied first (a fact reload), otherwise rows
    are appended (a dimension load).
    """
    df = spark.sql(source, args=args) if isinstance(source, str) else source
    insert_into(df, table, overwrite=overwrite)
