"""Keeping the latest version of each key.

Redelivered survey rows and re-recorded registry entries replace earlier
versions. The newest row per key wins; rows tied on the timestamp are
ordered by their remaining columns, so the choice is the same for any input
order or partitioning. The rows are shuffled once by key and sorted only there;
a key has as many versions as it had deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    ts: str,
    together: int | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``ts``; exact repeats collapse.

    ``keys`` may be expressions (a trimmed name, say); NULL matches NULL.
    The rows keep their own columns and order. With ``together`` the rows are
    shuffled by that many leading keys only. Rows that repeat the same texts, such
    as those of one hospital, then stay side by side and compress well.
    """
    keyed = df.withColumns({f"_k{i}": F.col(k) if isinstance(k, str) else k for i, k in enumerate(keys)})
    key_names = [f"_k{i}" for i in range(len(keys))]
    newest = [F.desc(c) for c in [ts, *[c for c in df.columns if c != ts]]]
    # Shuffling first keeps Spark from also ranking, and so sorting, the rows before the shuffle.
    ranked = keyed.repartition(*key_names[:together]).withColumn("_n", F.row_number().over(Window.partitionBy(*key_names).orderBy(*newest)))
    return ranked.filter("_n = 1").select(*df.columns)
