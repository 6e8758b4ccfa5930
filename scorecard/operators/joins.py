"""Joins with a checked broadcast and NULL matching NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.session import broadcast_max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs a job, so pass only sides that are cheap to count (stored
    or checkpointed tables, small aggregates). Larger sides are left to a
    shuffle join, where adaptive execution splits skewed partitions.
    """
    limit = broadcast_max_rows(df.sparkSession) if max_rows is None else max_rows
    return F.broadcast(df) if df.count() <= limit else df


def _renamed(right: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    aliases = [f"_right_{k}" for k in keys]
    mapping = dict(zip(keys, aliases))
    return right.select(*[F.col(c).alias(mapping.get(c, c)) for c in right.columns]), aliases


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_right: bool | None = None,
) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the right's key copies are dropped.

    ``broadcast_right=None`` broadcasts the right side when its row count is
    below the session limit; ``True`` or ``False`` force the choice.
    """
    renamed, aliases = _renamed(right, keys)
    if broadcast_right is None:
        renamed = broadcast_if_small(renamed)
    elif broadcast_right:
        renamed = F.broadcast(renamed)
    cond = None
    for k, a in zip(keys, aliases):
        c = F.col(k).eqNullSafe(F.col(a))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*aliases)


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` (NULL matching NULL) are not in ``right``."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti", broadcast_right=False)
