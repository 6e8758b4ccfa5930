"""Stored tables: parquet folders that a job reads whole or writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole stored table; columns are pruned and filters pushed at the scan."""
    return spark.read.parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of input tables."""
    return read_table(spark, table_path(data_dir, name))


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    schema: T.StructType | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a parquet table.

    ``mode="overwrite"`` replaces whatever the location held; ``"append"``
    adds rows. With ``schema`` the rows are first reconciled to it by column
    name, so a wrong or missing column fails instead of being stored.
    """
    if schema is not None:
        df = df.to(schema)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def declare_table(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """Create an empty table with declared column types, replacing any earlier one."""
    empty = spark.createDataFrame([], schema)
    return write_table(empty, path, mode="overwrite")


def append_rows(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Append rows to a declared table, enforcing the table's own column types."""
    declared = spark.read.parquet(path).schema
    return write_table(df, path, mode="append", schema=declared)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table's content with ``df`` and return the table as stored."""
    write_table(df, path, mode="overwrite")
    return read_table(df.sparkSession, path)
