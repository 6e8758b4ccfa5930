"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function maps each shingle to a number, and a document's sketch is its
``SKETCH`` smallest numbers. Documents whose shingle sets are alike share most
of their sketches, so inverted lists of the sketch values bring candidates
together. Each document is listed under its rarest values only: enough of them
that no pair above the threshold can miss each other, and passages that many
documents share don't bring these together. Inside a group of candidates the
estimate from the sketch of the union comes first, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from scorecard.llm.components import components
from scorecard.operators.joins import broadcast_if_small
from scorecard.session import new_work_dir
from scorecard.sources.tables import replace_table

SHINGLE = 5
SKETCH = 48
#: Shingles of a group that are compared in one go.
BLOCK = 1_000_000


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The hashes of a text's distinct word shingles, ascending.

    Words are separated by white space, A to Z count as lower case. Fewer words
    than ``size`` are one shingle; no words are none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return codes
    mixed = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i : len(codes) - size + 1 + i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


@cache
def most_unshared(percent: int) -> int:
    """Unshared values in the sketch of a union that a pair at the threshold exceeds less than once in a million."""
    total, beyond, most = 100**SKETCH, 0, SKETCH
    while most and 1_000_000 * (beyond := beyond + comb(SKETCH, most) * (100 - percent) ** most * percent ** (SKETCH - most)) < total:
        most -= 1
    return most


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets' Jaccard similarity is at least ``percent`` hundredths: by estimate, then exactly."""
    if len(a) > 4 * SKETCH:
        union = np.union1d(a[:SKETCH], b[:SKETCH])[:SKETCH]
        if np.isin(union, a[:SKETCH]).sum() + np.isin(union, b[:SKETCH]).sum() < 2 * SKETCH - most_unshared(percent):
            return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of alike sets that connect all sets which any such pairs connect.

    Two alike sets share one of the rarest values of each; sets that others
    already connect aren't compared.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((value, count[value], owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    listed = order[(place <= (sizes - -(-percent * sizes // 100))[owner]) & (count[value[order]] > 1)]
    listed = listed[np.lexsort((owner[listed], sizes[owner[listed]], value[listed]))]
    group = list(range(len(sets)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    found, compared = [], set()
    for members in np.split(owner[listed], np.flatnonzero(np.diff(value[listed])) + 1):
        members = members.tolist()
        if len({top(i) for i in members}) == 1:
            continue
        for n, i in enumerate(members):
            for j in members[n + 1 :]:
                if 100 * len(sets[i]) < percent * len(sets[j]):
                    break
                if (i, j) not in compared and top(i) != top(j):
                    compared.add((i, j))
                    if alike(sets[i], sets[j], percent):
                        group[top(i)] = top(j)
                        found.append((i, j))
    return found


@F.arrow_udf(StructType([StructField("n", LongType()), StructField("print", BinaryType()), StructField("sketch", ArrayType(LongType()))]))
def signature(texts: pa.Array) -> pa.Array:
    """Column (n, print, sketch): size, digest and smallest values of a text's shingle set."""
    n, prints, sketches = [], [], []
    for text in texts:
        own = shingles(text.as_py())
        n.append(len(own))
        prints.append(xxh3_128_digest(own.tobytes()))
        sketches.append(own[:SKETCH].astype(np.int64))  # a copy, so that the whole set can go
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(prints, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))], ["n", "print", "sketch"])


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Groups of documents that may be alike, as (node, component), from (key, n, sketch) of distinct sets."""
    listed = sets.select("key", "n", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    counts = listed.groupBy("value").count().where("count > 1")
    rarest = F.sort_array(F.collect_list(F.struct("count", "value")))
    # values that no other document has come first among the rarest
    most = F.least(F.lit(most_unshared(percent)), F.floor(F.first("n") * (100 - percent) / percent)) + 1 - (F.first("kept") - F.count("*"))
    per_document = listed.join(counts, "value").groupBy("key").agg(rarest.alias("rarest"), most.cast("int").alias("most"))
    lists = per_document.where("most > 0").select("key", F.explode(F.slice("rarest", F.lit(1), F.col("most"))).alias("v")).select("key", "v.value")
    lists = replace_table(lists, new_work_dir(sets.sparkSession, "sketch-lists"))
    first = lists.groupBy("value").agg(F.min("key").alias("b"))
    return components(lists.join(first, "value").select(F.col("key").alias("a"), "b"))


def _linked(texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within groups, from (component, key, n, text).

    A group beyond ``BLOCK`` shingles is split into blocks, and each pair of
    blocks is compared on its own.
    """
    sizes = texts.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    blocked = texts.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    blocked = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = ["component", "low", "high"]
    dealt = blocked.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "key", "text")
    dealt = dealt.repartition(*part).sortWithinPartitions(*part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row[:3], row[3], row[4]) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(rows, key=lambda row: row[0]):
            keys, sets = zip(*((key, shingles(text)) for _, key, text in group))
            if found := links(list(sets), percent):
                yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in side], kind) for side in zip(*found)], ["a", "b"])

    key_type = texts.schema["key"].dataType
    kind = to_arrow_type(key_type)
    return dealt.mapInArrow(run, StructType([StructField("a", key_type), StructField("b", key_type)]))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    Returns (key, n_shingles, component_id) for each row; ``component_id`` is the
    smallest key of the row's group. Rows without words are groups of their own,
    and rows without key have no group. Rows with the same key count as linked.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = replace_table(source.select("key", signature("text").alias("s")).select("key", "s.*"), new_work_dir(spark, "sketches"))
    filled = signed.where("n > 0 and key is not null")
    same = replace_table(filled.groupBy("n", "print").agg(F.min("key").alias("first")), new_work_dir(spark, "equal-sets"))
    distinct = filled.join(same, (filled["key"] == same["first"]) & (filled["n"] == same["n"]) & (filled["print"] == same["print"]), "left_semi")
    groups = _candidates(distinct.select("key", "n", "sketch"), percent)
    groups = groups.join(distinct.select(F.col("key").alias("node"), "n"), "node")
    groups = replace_table(groups.select(F.col("node").alias("key"), "component", "n"), new_work_dir(spark, "candidate-groups"))
    found = components(_linked(source.join(broadcast_if_small(groups), "key"), percent))
    grouped = signed.select("key", "n", "print").join(same, ["n", "print"], "left")
    grouped = grouped.join(found, F.col("first") == F.col("node"), "left")
    return grouped.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "key").alias("component_id"))
