"""Looking up which version of a record was valid at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    before: Column,
    since: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` of the version that was valid just before ``before``.

    That is the latest version of the row's ``key`` whose ``since`` lies before
    it, or the earliest version when all are later. Rows without any version get
    NULLs. Each key's versions and the distinct times asked for are put in one
    order and swept once, so a key with very many rows adds only its few distinct
    times.
    """
    asked = rows.withColumn("_before", before.cast("timestamp_ntz"))
    no_version = F.lit(None).cast(versions.select(F.struct(*columns)).schema[0].dataType)
    points = asked.select(F.col(key).alias("_key"), F.col("_before").alias("_at"), F.lit(0).alias("_kind"), no_version.alias("_version")).distinct()
    known = versions.select(F.col(key).alias("_key"), F.col(since).cast("timestamp_ntz").alias("_at"), F.lit(1).alias("_kind"), F.struct(*columns).alias("_version"))
    # A version that starts at the very time asked for comes after it.
    order = Window.partitionBy("_key").orderBy("_at", "_kind", "_version")
    latest = F.last("_version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earliest = F.first("_version", ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    swept = points.unionByName(known).withColumn("_valid", F.coalesce(latest, earliest)).filter("_kind = 0")
    found = swept.select("_key", F.col("_at").alias("_asked"), "_valid")
    joined = asked.join(found, (F.col(key) == F.col("_key")) & (F.col("_before") == F.col("_asked")), "left")
    return joined.select(*rows.columns, *[F.col(f"_valid.{c}").alias(c) for c in columns])
