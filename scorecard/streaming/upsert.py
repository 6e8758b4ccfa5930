"""Upserting rows into a stored table where the newest version of a key wins.

The table is a parquet folder that only ever gains files. An upsert appends its
rows as they are, so it writes in proportion to them and a stop at any moment
loses no older row. Reading the table picks the newest row of each key.
Appending the same rows again changes nothing that a reader sees: exact repeats
collapse, and an older row never beats a newer one.

Outdated versions make each read slower; :func:`write_current` leaves them behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from scorecard.operators.merge import latest_per_key
from scorecard.sources.tables import read_table, write_table


def upsert_latest(updates: DataFrame, path: str) -> None:
    """Add ``updates`` to the versions stored at ``path``; the first call creates the table."""
    write_table(updates, path, mode="append")


def read_current(
    spark: SparkSession,
    path: str,
    keys: Sequence[str | Column],
    ts: str,
    schema: T.StructType | None = None,
    together: int | None = None,
) -> DataFrame:
    """The table's current rows: per key, the row with the greatest ``ts``.

    ``together`` is that of :func:`scorecard.operators.merge.latest_per_key`.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return latest_per_key(reader.parquet(path), keys, ts, together)


def write_current(spark: SparkSession, path: str, new_path: str, keys: Sequence[str | Column], ts: str) -> DataFrame:
    """Write the table's current rows alone to ``new_path``, where further upserts then go.

    ``new_path`` must not exist yet. The table at ``path`` stays as it is; stop
    upserts to it first, since rows added meanwhile may be missed.
    """
    return read_table(spark, write_table(read_current(spark, path, keys, ts), new_path, mode="error"))
