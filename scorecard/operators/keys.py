"""Dense surrogate keys that do not depend on partitioning or input order.

A global ``row_number()`` window sends every row through one task. Here the
rows are range-partitioned by the ordering columns instead, checkpointed so
the partitioning is fixed, counted per partition, and numbered as the sum of
the sizes of the partitions before plus the position inside their own. Only
one count per partition reaches the driver and goes back as a literal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecard.session import checkpoint_root

_PART = "_key_partition"

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def ascending(columns: Sequence[str | Column]) -> list[Column]:
    """Ascending sort order with NULL first, by code point for text."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in columns]


def with_position(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1..n in the given sort order, which must be total.

    ``order_by`` holds sort expressions (``F.col(c).desc_nulls_last()``...).
    Rows that compare equal on every ordering column get arbitrary but
    distinct positions, so callers order by a unique key as the last column.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    # One small row per partition reaches the driver: its row count.
    sizes = dict(
        ordered.groupBy(F.spark_partition_id().alias(_PART))
        .agg(F.count(F.lit(1)).alias("_size"))
        .collect()
    )
    offsets, total = [], 0
    for part in range(max(sizes) + 1 if sizes else 0):
        offsets.append(total)
        total += sizes.get(part, 0)
    part = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), _PARTITION_SHIFT)
    if offsets:
        start = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), part + 1)
    else:
        start = F.lit(0).cast("bigint")
    return ordered.withColumn(name, (start + local + 1).cast("bigint"))


def with_surrogate_key(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Number distinct rows 1..n in ascending order of ``order_by``, NULL first.

    The key is placed first. ``df`` must hold each ``order_by`` tuple once.
    """
    keyed = with_position(df, ascending(order_by), name)
    return keyed.select(name, *[c for c in keyed.columns if c != name])


def extend_keys(
    existing: DataFrame,
    candidates: DataFrame,
    grain: Sequence[str],
    name: str,
) -> DataFrame:
    """Give grains not yet in ``existing`` new keys after the largest existing one.

    ``existing`` holds ``name`` and the grain columns; ``candidates`` holds
    grain tuples, possibly repeated and possibly already known. Known grains
    keep their keys; new ones are numbered from ``max(name) + 1`` upward in
    ascending grain order, NULL first. Grains compare null-safely.
    """
    from scorecard.operators.joins import null_safe_anti_join

    known = existing.select(name, *grain)
    new = null_safe_anti_join(candidates.select(*grain).distinct(), known, list(grain))
    # The largest existing key is one number; it is read once and added as a literal.
    top = known.agg(F.coalesce(F.max(name), F.lit(0)).alias("_top")).first()["_top"]
    numbered = with_surrogate_key(new, list(grain), "_new_key")
    shifted = numbered.select((F.lit(top) + F.col("_new_key")).cast("bigint").alias(name), *grain)
    return known.unionByName(shifted)
