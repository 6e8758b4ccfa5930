"""Finding the most similar name without comparing every two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecard.functions.numbers import trim_whitespace
from scorecard.functions.text import ascii_lower


def plain_name(name: str) -> Column:
    """A name as it is compared: lower-case ASCII letters, no surrounding white space."""
    return ascii_lower(trim_whitespace(name))


def _letter_pairs(name: Column) -> Column:
    """The pairs of neighbouring letters, ends included; a repeated pair carries its number."""
    ended = F.concat(F.lit("\u0001"), name, F.lit("\u0002"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda i: F.substring(ended, i, F.lit(2)))
    earlier = F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), F.size(F.filter(F.slice(pairs, 1, i + 1), lambda q: q == p)).alias("nth")))
    return earlier


def similar_names(left: DataFrame, right: DataFrame, block: str) -> DataFrame:
    """Pairs of names in the same ``block`` that take few edits: at most a third of the longer name's length.

    Both sides hold the columns ``block`` and ``name``, each pair of them once.
    Returns (block, name, other, edits). No similar pair is missed: an edit
    changes two letter pairs at most, so similar names share more than a third of
    theirs. Sorted by how rare they are, the first two thirds of both names'
    letter pairs then have one in common, and only names with such a pair meet.
    """
    both = left.select(block, "name", F.lit(0).alias("_side")).unionByName(right.select(block, "name", F.lit(1).alias("_side")))
    pairs = both.select(block, "name", "_side", F.length("name").alias("_length"), F.explode(_letter_pairs(F.col("name"))).alias("pair"))
    common = pairs.groupBy(block, "pair").agg(F.count(F.lit(1)).alias("_names"))
    order = Window.partitionBy(block, "name", "_side").orderBy("_names", "pair")
    ranked = pairs.join(common, [block, "pair"]).withColumn("_nth", F.row_number().over(order))
    rare = ranked.filter(F.col("_nth") <= F.floor(F.col("_length") * 2 / 3) + 1)
    mine = rare.filter("_side = 0").select(block, "pair", "name", "_length")
    theirs = rare.filter("_side = 1").select(block, "pair", F.col("name").alias("other"), F.col("_length").alias("_other"))
    longer = F.greatest("_length", "_other")
    met = mine.join(theirs, [block, "pair"]).filter(F.abs(F.col("_length") - F.col("_other")) * 3 <= longer)
    edits = met.select(block, "name", "other", longer.alias("_longer")).distinct().withColumn("edits", F.levenshtein("name", "other").cast("bigint"))
    return edits.filter(F.col("edits") * 3 <= F.col("_longer")).drop("_longer")
