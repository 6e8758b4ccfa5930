"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def sample_per_class(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each of a few label values, chosen by a hash of the key.

    The choice doesn't depend on the partitioning. Rows without a label are left
    out. A class is thinned to half as many rows again as wanted before its rows
    are put in order, so no task sees a large class whole.
    """
    labelled = rows.where(F.col(label).isNotNull())
    sizes = labelled.groupBy(label).count().collect()
    chance = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20)
    kept = F.lit(False)
    for value, size in sizes:
        kept = kept | ((F.col(label) == F.lit(value)) & (chance < 1.5 * per_class / size))
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    return labelled.where(kept).withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= per_class).drop("_nth")


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Rows (doc_id, text, label) of at most ``per_class`` documents of each label value.

    The choice is made among the rows of ``labels``; only texts chosen there are
    moved. A chosen document without a row in ``docs`` is left out.
    """
    chosen = sample_per_class(labels.select("doc_id", label), "doc_id", label, per_class)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def middle(text: Column, longest: int) -> Column:
    """At most ``longest`` characters from the middle of a text, where few have a preface or a license."""
    return F.substring(text, F.greatest(F.floor((F.length(text) - longest) / 2), F.lit(0)).cast("int") + 1, F.lit(longest))


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key's decimal text, modulo ``divisor``: splits rows alike in any table."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor
