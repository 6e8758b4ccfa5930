"""A store of token ids with constant-time access by document key.

The documents' ids lie end to end in shards, in ascending order of the key, as
raw little-endian integers. Each shard has a minimal perfect hash of its keys:
it gives every key its own slot, and the slot holds the document's place in the
ids and a fingerprint that tells other keys apart. Shards are rows of a Parquet
table, so Spark writes them once and whole on any file system, also if
executors are lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorecard.llm.tokens import TokenIds

SHARD_TOKENS = 1 << 21
_ARROW = pa.schema(
    [(n, pa.int32()) for n in ("part", "shard", "width")]
    + [(n, pa.int64()) for n in ("before", "n_tokens", "first_key", "last_key")]
    + [("levels", pa.list_(pa.int32()))]
    + [(n, pa.binary()) for n in ("bits", "fingerprints", "places", "keys", "ids")]
)
_NULL_KEY = np.uint64(1 << 40)


def _mix(codes: np.ndarray, seed: int) -> np.ndarray:
    x = codes + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x1234567) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives each of a set of distinct 64-bit codes its own number below their count.

    On each level every code that meets no other sets one bit; the others go on
    to the next level. A code's number is that of its bit among all set bits.
    """

    def __init__(self, levels: Sequence[int], bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.rank = np.cumsum(bits) - bits

    @classmethod
    def build(cls, codes: np.ndarray) -> PerfectHash:
        levels, bits = [], []
        while len(codes):
            size = len(codes) * 3 // 2 + 1
            at = (_mix(codes, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            codes = codes[~alone[at]]
        return cls(levels, np.concatenate(bits).astype(np.int64) if bits else np.zeros(0, np.int64))

    def slots(self, codes: np.ndarray) -> np.ndarray:
        """The codes' numbers; -1 for codes that are certainly not in the set."""
        out, start = np.full(len(codes), -1), 0
        for level, size in enumerate(self.levels):
            at = start + (_mix(codes, level) % np.uint64(size)).astype(np.int64)
            new = (out < 0) & (self.bits[at] == 1)
            out[new] = self.rank[at[new]]
            start += size
        return out


def _codes(keys: Sequence[int | None]) -> np.ndarray:
    """A code per key; a key that repeats has another for each occurrence, and so has null."""
    values = np.array([k or 0 for k in keys], np.int64).astype(np.uint64)
    null = np.array([k is None for k in keys], bool)
    start = np.ones(len(keys), bool)
    start[1:] = (values[1:] != values[:-1]) | (null[1:] != null[:-1])
    places = np.arange(len(keys))
    nth = (places - np.maximum.accumulate(np.where(start, places, 0))).astype(np.uint64)
    return _mix(values, 77) + _mix(nth + null * _NULL_KEY, 78)


def _fingerprints(codes: np.ndarray) -> np.ndarray:
    return (_mix(codes, 99) >> np.uint64(32)).astype("<u4")


class Shard:
    """Keyed access to one shard of a store (a row of its table)."""

    def __init__(self, row: dict):
        self.hash = PerfectHash(row["levels"], np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["levels"])).astype(np.int64))
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self.places = np.frombuffer(row["places"], "<i8").reshape(-1, 2)
        self.ids = np.frombuffer(row["ids"], f"<u{row['width']}")

    def find(self, keys: Sequence[int | None]) -> np.ndarray:
        """Start and end of each key's ids in the shard; -1 where the key isn't there.

        Equal neighbouring keys stand for the first, second, ... document with that key.
        """
        codes = _codes(keys)
        slots = self.hash.slots(codes)
        out = np.full((len(codes), 2), -1)
        there = slots >= 0
        there[there] = self.fingerprints[slots[there]] == _fingerprints(codes[there])
        out[there] = self.places[slots[there]]
        return out


def _shard(keys: list[int | None], ids: list[np.ndarray], width: int) -> dict:
    codes = _codes(keys)
    index = PerfectHash.build(codes)
    slots = index.slots(codes)
    ends = np.cumsum([len(i) for i in ids])
    fingerprints, places = np.zeros(len(codes), "<u4"), np.zeros((len(codes), 2), "<i8")
    fingerprints[slots] = _fingerprints(codes)
    places[slots] = np.stack([np.concatenate([[0], ends[:-1]]), ends], axis=1)
    known = [k for k in keys if k is not None]
    return {
        "n_tokens": int(ends[-1]),
        "first_key": min(known, default=None),
        "last_key": max(known, default=None),
        "width": width,
        "levels": list(index.levels),
        "bits": np.packbits(index.bits.astype(bool)).tobytes(),
        "fingerprints": fingerprints.tobytes(),
        "places": places.tobytes(),
        "keys": _packed_keys(keys),
        "ids": np.concatenate(ids).astype(f"<u{width}").tobytes(),
    }


def _packed_keys(keys: Sequence[int | None]) -> bytes:
    """The keys in stored order, null ones first."""
    nulls = sum(k is None for k in keys)
    return np.array([nulls, *(k for k in keys if k is not None)], "<i8").tobytes()


def _unpacked_keys(data: bytes) -> list[int | None]:
    nulls, *keys = np.frombuffer(data, "<i8").tolist()
    return [None] * nulls + keys


def write(docs: DataFrame, definition: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents, each followed by ``end_id``, as a new store at ``path``.

    Keys are whole numbers. Documents with null keys come first; those with the
    same key keep all their ids and are ordered by text. A null text has the end
    id alone.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    encoder = TokenIds(definition)
    width = 2 if max(encoder.size(), end_id) < 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before, size = TaskContext.get().partitionId(), 0, 0, 0
        keys: list[int | None] = []
        ids: list[np.ndarray] = []

        def done() -> pa.RecordBatch:
            row = {"part": part, "shard": shard, "before": before} | _shard(keys, ids, width)
            return pa.RecordBatch.from_pylist([row], _ARROW)

        for batch in batches:
            for k, t in zip(*batch.columns):
                keys.append(k.as_py())
                ids.append(np.append(shared.value.encode(t.as_py()), np.uint32(end_id)))
                size += len(ids[-1])
                if size >= SHARD_TOKENS:
                    yield done()
                    shard, before, size = shard + 1, before + size, 0
                    keys, ids = [], []
        if keys:
            yield done()

    ordered.mapInArrow(run, from_arrow_schema(_ARROW)).write.parquet(path)


def _found(shard: Shard, keys: Sequence[int | None], before: int) -> pa.RecordBatch:
    """The documents with these keys that are in the shard."""
    places = shard.find(keys)
    there = np.flatnonzero(places[:, 0] >= 0)
    ids = [shard.ids[a:b].astype("<u4").tobytes() for a, b in places[there].tolist()]
    starts, sizes = places[there, 0] + before, places[there, 1] - places[there, 0]
    columns = [pa.array([keys[i] for i in there], pa.int64()), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["key", "start", "n_tokens", "ids"])


def _read(shards: DataFrame, keys: Sequence[int | None] | None) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield _found(Shard(row), _unpacked_keys(row["keys"]) if keys is None else keys, row["before"])

    return shards.mapInArrow(run, "key long, start long, n_tokens long, ids binary")


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The store's shards; ``before`` counts the ids of all shards before each, over all parts."""
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # as many rows as the writing job had partitions
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return stored.join(F.broadcast(totals), "part").withColumn("before", F.col("before") + F.col("earlier")).drop("earlier")


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: key, start (ids of all documents before it), n_tokens and ids (32-bit)."""
    return _read(_shards(spark, path), None)


def read_keys(spark: SparkSession, path: str, keys: Sequence[int]) -> DataFrame:
    """The documents with the given keys, as ``read_all`` returns them; keys not in the store have no row.

    The shards whose range of keys holds one of them are looked up first; only
    their ids are read. A repeated key in ``keys`` asks for the next document with
    that key.
    """
    wanted = sorted(keys)
    holds = F.exists(F.array(*map(F.lit, wanted)).cast("array<long>"), lambda k: k.between(F.col("first_key"), F.col("last_key")))
    named = spark.read.parquet(path).where(holds).select("part", "shard").collect()  # for a key that doesn't repeat, one shard
    chosen = F.lit(False)
    for part, shard in named:
        chosen = chosen | ((F.col("part") == part) & (F.col("shard") == shard))
    return _read(_shards(spark, path).where(chosen), wanted)
