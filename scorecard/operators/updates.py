"""Join-based updates that return a new DataFrame instead of mutating a table.

Each update first reduces its source to one row per key (the first valid
value in a stated total order), then left-joins it to the target, so the
target keeps its row count whatever the source holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecard.operators.joins import broadcast_if_small
from scorecard.session import checkpoint_root

WHEN_MODES = ("null", "matched", "always")


def stored_side(source: DataFrame) -> DataFrame:
    """Materialize a per-key source once, then broadcast it only if its row count allows.

    The source is an aggregate over many rows; storing it in the checkpoint
    folder means the size check and the join read it instead of computing
    it twice.
    """
    checkpoint_root(source.sparkSession)
    return broadcast_if_small(source.checkpoint(eager=True))


def first_by_key(
    source: DataFrame,
    keys: Sequence[str],
    value: str,
    order_by: Sequence[str],
    out: str | None = None,
) -> DataFrame:
    """One row per key: ``value`` of the row smallest in ``order_by``, then in ``value``.

    Rows with a NULL ``value`` are skipped. The smallest value is taken per key
    and order first, in hash tables before any shuffle. Only what is left goes
    through the ``min`` over a struct, for which Spark sorts.
    """
    out = out or value
    valid = source.filter(F.col(value).isNotNull()).groupBy(*keys, *order_by).agg(F.min(value).alias(value))
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], F.col(value).alias("_v"))
    picked = valid.groupBy(*keys).agg(F.min(ordered).alias("_first"))
    return picked.select(*keys, F.col("_first._v").alias(out))


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    col: str,
    source_col: str,
    when: str = "null",
) -> DataFrame:
    """Set ``target[col]`` from ``source[source_col]``, matched on ``on``.

    ``source`` must hold each key once (see ``first_by_key``).
    ``when="null"`` fills only NULL cells; ``"matched"`` overwrites rows that
    have a match and leaves the others; ``"always"`` sets every row, NULL
    where nothing matches. Row count and every other column stay the same.
    """
    if when not in WHEN_MODES:
        raise ValueError(f"when must be one of {WHEN_MODES}")
    side = stored_side(source.select(*on, F.col(source_col).alias("_new"), F.lit(True).alias("_matched")))
    joined = target.join(side, list(on), "left")
    new: Column
    if when == "null":
        new = F.coalesce(F.col(col), F.col("_new"))
    elif when == "matched":
        new = F.when(F.col("_matched"), F.col("_new")).otherwise(F.col(col))
    else:
        new = F.col("_new")
    typed = new.cast(target.schema[col].dataType) if col in target.columns else new
    return joined.withColumn(col, typed).select(*target.columns)

