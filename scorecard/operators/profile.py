"""Profiles of a table: counts, domains, key overlaps and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.operators.keys import ascending


def value_counts(df: DataFrame, cols: Sequence[str], out: str = "n") -> DataFrame:
    """Rows per distinct tuple of ``cols``, NULL a value of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))


def column_profile(df: DataFrame, col: str) -> DataFrame:
    """One row: all rows, non-null rows, minimum and maximum of ``col``."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(col).alias("non_null_count"),
        F.min(col).alias("min_value"),
        F.max(col).alias("max_value"),
    )


def distinct_per_group(df: DataFrame, by: Sequence[str], value: str, out: str = "n_distinct") -> DataFrame:
    """Number of distinct non-null ``value``s per group; 0 when all are NULL.

    Spark first reduces to distinct (group, value) pairs map-side, so a hot
    group sends each of its values once per task.
    """
    return df.groupBy(*by).agg(F.count_distinct(value).alias(out))


def approx_distinct_per_group(
    df: DataFrame, by: Sequence[str], cols: dict[str, str], rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimates of distinct values per group, ``out -> column``.

    Each estimate has relative standard deviation ``rsd``; the sketches merge
    across tasks, so no group's values are ever gathered in one place.
    """
    return df.groupBy(*by).agg(
        *[F.approx_count_distinct(c, rsd).cast("double").alias(out) for out, c in cols.items()]
    )


def unmatched_keys(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Distinct non-null ``on`` values of ``left`` found nowhere in ``right``."""
    keys = left.select(on).filter(F.col(on).isNotNull()).distinct()
    return keys.join(right.select(on).distinct(), on, "left_anti")


def matched_count(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """One row: ``left`` rows whose ``on`` occurs in ``right``, and all ``left`` rows.

    ``left`` is first counted per key, so the semi join sees one row per key.
    """
    per_key = left.groupBy(on).agg(F.count(F.lit(1)).alias("_rows"))
    known = right.select(on).distinct().withColumn("_known", F.lit(True))
    joined = per_key.join(known, on, "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def having_any(parent: DataFrame, child: DataFrame, on: str, condition) -> DataFrame:
    """Rows of ``parent``, once each, with at least one ``child`` row meeting ``condition``."""
    hits = child.filter(condition).select(on).distinct()
    return parent.join(hits, on, "left_semi")


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ascending ``order_by`` (NULL first); a top-k, not a sort."""
    return df.orderBy(*ascending(order_by)).limit(n)
