"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Rotations fitted to a sample turn vectors into codes whose Hamming distances
follow the vectors' distances. Codes are split into bytes, and each byte
position has an index of its own. Two codes within a radius agree in some byte
to within the radius divided by the number of bytes, so probing each index for
the nearby bytes finds every code within the radius. The vectors of these are
then compared exactly. The radius comes from the sample's own neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

LEAST_BITS = 192
ROWS = 50_000
_BYTE_DISTANCE = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)).astype(np.int64)


class Codes:
    """Rotated binary codes of vectors, and the radius that holds a share ``recall`` of true neighbours."""

    def __init__(self, sample: np.ndarray, k: int, recall: float = 0.98, rounds: int = 20, seed: int = 1):
        random, size = np.random.default_rng(seed), sample.shape[1]
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        turns = []
        for _ in range(-(-LEAST_BITS // size)):
            turn = np.linalg.qr(random.normal(size=(size, size)))[0]
            for _ in range(rounds):  # turn the vectors towards the corners of a cube
                u, _, v = np.linalg.svd(centred.T @ np.sign(centred @ turn))
                turn = u @ v
            turns.append(turn)
        self.turn = np.concatenate(turns, axis=1)
        own = self.encode(sample)
        self.radius = 0
        if len(sample) > 1:
            near = []
            for i in range(min(len(sample), 300)):
                distance = ((sample - sample[i]) ** 2).sum(axis=1)
                distance[i] = np.inf
                found = np.argsort(distance)[: min(k, len(sample) - 1)]
                near.append(np.bitwise_count(own[found] ^ own[i]).sum(axis=1))
            self.radius = int(np.quantile(np.concatenate(near), recall))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector."""
        return np.packbits((vectors - self.mean) @ self.turn > 0, axis=1)


class MultiIndex:
    """The codes of some vectors, indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.buckets = []
        for column in codes.T:
            order = np.argsort(column, kind="stable")
            self.buckets.append(np.split(order, np.searchsorted(column[order], np.arange(1, 256))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        seen = np.zeros(len(self.codes), bool)
        for byte, buckets in zip(code.tolist(), self.buckets):
            for value in np.flatnonzero(_BYTE_DISTANCE[byte] <= radius // len(code)).tolist():
                seen[buckets[value]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]

    def at_least(self, code: np.ndarray, radius: int, k: int) -> np.ndarray:
        """As ``within``, with a radius wide enough for ``k`` rows if there are so many."""
        while len(rows := self.within(code, radius)) < min(k, len(self.codes)):
            radius += 8
        return rows


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (key, vector) with a key and a vector that has no null or non-finite part and isn't zero."""
    parts = F.col("vector")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.col("key").isNotNull() & parts.isNotNull()).where(finite & F.exists(parts, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", sample: int = 4000, block: int = 10_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, other than itself.

    Returns (query_id, rank, key, score): ``score`` is the Euclidean distance,
    rank 1 the nearest, ties go to the smaller key. Vectors of each length are
    searched on their own. Codes are fitted to at most ``sample`` vectors of a
    length; all vectors are indexed. Queries go in blocks of ``block``, each
    against all vectors of their length. Vectors that ``usable`` leaves out take
    no part.
    """
    spark = vectors.sparkSession
    all_rows, all_asked = usable(vectors, key, vector), usable(queries, key, vector)
    found = spark.createDataFrame([], "query_id long, key long, score double")
    for (size,) in all_asked.select(F.size("vector")).distinct().collect():
        rows, asked = (v.where(F.size("vector") == size) for v in (all_rows, all_asked))
        fitted = rows.orderBy(F.xxhash64("key"), "key").limit(sample).collect()
        if not fitted:
            continue
        codes = Codes(np.array([r.vector for r in fitted]), k)
        own: list[tuple[int, list[float]]] = []
        for row in asked.toLocalIterator():
            own.append((row.key, row.vector))
            if len(own) == block:
                found, own = found.union(_search(rows, codes, own, k)), []
        if own:
            found = found.union(_search(rows, codes, own, k))
    order = Window.partitionBy("query_id").orderBy("score", "key")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")


def _search(rows: DataFrame, codes: Codes, asked: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """The nearest rows of each part of the vectors, per query of one block."""
    wanted = np.array([v for _, v in asked])
    shared = rows.sparkSession.sparkContext.broadcast((codes, [q for q, _ in asked], wanted, codes.encode(wanted)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, queries, wanted, asked_codes = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                keys = part.column(0).to_numpy()
                values = part.column(1).flatten().to_numpy().reshape(len(keys), -1)
                index = MultiIndex(codes.encode(values))
                out: list[tuple[np.ndarray, ...]] = []
                for query, vector, code in zip(queries, wanted, asked_codes):
                    near = index.at_least(code, codes.radius, k + 1)
                    near = near[keys[near] != query]
                    distance = np.sqrt(((values[near] - vector) ** 2).sum(axis=1))
                    best = np.lexsort((keys[near], distance))[:k]
                    out.append((np.full(len(best), query), keys[near][best], distance[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "key", "score"])

    return rows.select(F.col("key").cast("long"), "vector").mapInArrow(run, "query_id long, key long, score double")
