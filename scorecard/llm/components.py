"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scorecard.session import new_work_dir
from scorecard.sources.tables import replace_table


def _stored(rows: DataFrame) -> DataFrame:
    return replace_table(rows, new_work_dir(rows.sparkSession, "components"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected with, as (node, component).

    Each round ties all neighbours of a node to the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left. No
    node's neighbours are gathered in one place.
    """
    greater, less = F.greatest("a", "b"), F.least("a", "b")
    edges = _stored(edges.where("a != b").select(greater.alias("a"), less.alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _stored(tied.union(least.select("a", "least")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
