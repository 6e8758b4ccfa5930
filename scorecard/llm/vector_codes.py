"""Compression of vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers of 1/256, so that all distances and means are
exact and the result doesn't depend on how the rows are spread. Vectors are laid
out once in chunks. In each, the parts at one position are sorted along a Hilbert
curve and cut into blocks of near neighbours, stored with their bounding box and
their sum. In every round, the distances between a block's box and the entries
leave few entries, often one, that can be the nearest of any part in the block.
Only these are compared with the parts themselves; a block with a single one is
counted by its sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from scorecard.session import new_work_dir
from scorecard.sources.tables import replace_table

SCALE = 256
LARGEST = 1 << 18  # components from here on could take sums of squares out of 64 bits
CHUNK_ROWS = 1 << 15
BLOCK_ROWS = 128


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point (a row of whole numbers) on a Hilbert curve through their bounding box.

    Points of many dimensions are placed by the first 62, and coarsely.
    """
    points = points[:, :62]
    n, size = points.shape
    if not n or not size:
        return np.zeros(n, np.int64)
    bits = min(62 // size, 12)
    low = points.min(axis=0)
    width = max(int((points.max(axis=0) - low).max()), 1)
    axes = list(((points - low) * ((1 << bits) - 1) // width).T)
    for bit in reversed(range(1, bits)):  # turn and mirror each cell as the curve runs through it
        below = (1 << bit) - 1
        for i in range(size):
            high = (axes[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = np.where(high, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, size):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(n, np.int64)
    for bit in range(1, bits):
        turned ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(n, np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | ((axis ^ turned) >> bit) & 1
    return key


class Blocks:
    """The parts of a chunk's vectors at one position, in blocks of neighbours."""

    def __init__(self, order: np.ndarray, values: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.order, self.values, self.low, self.high, self.sums = order, values, low, high, sums

    @classmethod
    def build(cls, parts: np.ndarray) -> Blocks:
        order = np.argsort(hilbert_keys(parts), kind="stable")
        values, starts = parts[order], np.arange(0, len(parts), BLOCK_ROWS)
        return cls(order, values, *(f.reduceat(values, starts, axis=0) for f in (np.minimum, np.maximum, np.add)))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Per block and entry, whether the entry can be the nearest of a part in the block."""
        low, high = (edge[:, None] - entries for edge in (self.low, self.high))
        least = (np.maximum(np.maximum(low, -high), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def _nearest(self, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per block its number, its shortlist and its parts."""
        for b, near in enumerate(self.shortlists(entries)):
            yield b, np.flatnonzero(near), self.values[b * BLOCK_ROWS : (b + 1) * BLOCK_ROWS]

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per entry the sum and the number of the parts that are nearest to it."""
        sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        for b, near, parts in self._nearest(entries):
            if len(near) == 1:
                sums[near[0]] += self.sums[b]
                counts[near[0]] += len(parts)
            else:
                best = near[_distances(parts, entries[near]).argmin(axis=1)]
                np.add.at(sums, best, parts)
                counts += np.bincount(best, minlength=len(entries))
        return sums, counts

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per part, in the chunk's order, its nearest entry and the squared distance to it."""
        found, error = np.zeros(len(self.order), np.int64), np.zeros(len(self.order), np.int64)
        for b, near, parts in self._nearest(entries):
            at = self.order[b * BLOCK_ROWS : (b + 1) * BLOCK_ROWS]
            distances = _distances(parts, entries[near])
            found[at], error[at] = near[distances.argmin(axis=1)], distances.min(axis=1)
        return found, error


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts[:, None] - entries) ** 2).sum(axis=2)


def _cut(values: np.ndarray, parts: int) -> np.ndarray:
    """Vectors of whole numbers cut into parts; zeros fill up the last one, which changes no distance."""
    width = -(-values.shape[1] // parts)
    padded = np.pad(values, ((0, 0), (0, width * parts - values.shape[1])))
    return padded.reshape(len(values), parts, width)


def _whole(vectors: np.ndarray) -> np.ndarray:
    if np.abs(vectors).max(initial=0) >= LARGEST:
        raise ValueError(f"a vector has a component of {LARGEST} or more")
    return np.floor(vectors * SCALE).astype(np.int64)


_FIELDS = ("order", "values", "low", "high", "sums")


def _lay_out(size: int, parts: int):
    """Chunks of vectors: their keys and labels, and the blocks of each position as raw whole numbers."""

    def chunk(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        n = rows.num_rows
        vectors = rows["vector"].chunk(0).flatten().to_numpy().reshape(n, size) if n * size else np.zeros((n, size))
        blocks = [Blocks.build(p) for p in _cut(_whole(vectors), parts).transpose(1, 0, 2)]
        stored = {f: [getattr(b, f).astype("<i8" if f == "sums" else "<i4").tobytes() for b in blocks] for f in _FIELDS}
        columns = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), rows[c].chunk(0)) for c in ("key", "label")]
        columns += [pa.array([stored[f]], pa.list_(pa.binary())) for f in _FIELDS]
        return pa.RecordBatch.from_arrays(columns, ["key", "label", *_FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                waiting.append(batch.slice(start, CHUNK_ROWS))
                if sum(b.num_rows for b in waiting) >= CHUNK_ROWS:
                    yield chunk(pa.Table.from_batches(waiting))
                    waiting = []
        if waiting:
            yield chunk(pa.Table.from_batches(waiting))

    return run


def _read(batch: pa.RecordBatch, row: int, width: int) -> list[Blocks]:
    fields = [batch[f][row].as_py() for f in _FIELDS]
    out = []
    for order, *values, sums in zip(*fields):
        numbers = [np.frombuffer(v, "<i4") for v in values] + [np.frombuffer(sums, "<i8")]
        order = np.frombuffer(order, "<i4")
        blocks = -(-len(order) // BLOCK_ROWS)
        shapes = [(len(order), width)] + [(blocks, width)] * 3
        out.append(Blocks(order, *(x.astype(np.int64).reshape(shape) for x, shape in zip(numbers, shapes))))
    return out


def _totals(codebooks: np.ndarray):
    """Per position and entry the sum and number of its parts, over all chunks of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for p, blocks in enumerate(_read(batch, row, codebooks.shape[2])):
                    own = blocks.totals(codebooks[p])
                    sums[p] += own[0]
                    counts[p] += own[1]
        for p, e in zip(*np.nonzero(counts)):
            yield pa.RecordBatch.from_pylist([{"part": int(p), "entry": int(e), "n": int(counts[p, e]), "sums": sums[p, e].tolist()}])

    return run


def _codes(codebooks: np.ndarray):
    """The code of every vector: a byte per part, and its squared distance from what it stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = [b.codes(c) for b, c in zip(_read(batch, row, codebooks.shape[2]), codebooks)]
                codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                error = np.sum([e for _, e in found], axis=0)
                columns = [batch["key"][row].values, batch["label"][row].values, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "label", "code", "error"])

    return run


def _usable(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, DataFrame]:
    """Codes for all vectors, and the codebooks that they refer to.

    Returns the codes (key, label, size, code, error): ``code`` has a byte per
    part, ``error`` is the squared distance in units of 1/256. And the codebooks
    (size, part, entry, components), in the same units. The codebooks start as the
    parts of the ``entries`` vectors with the smallest keys (at most 256), and each
    round moves an entry to the mean of the parts nearest to it, rounded down.

    Vectors that are null or have a null or non-finite component are left out.
    Those of each length (``size``) have codebooks of their own; if the length
    isn't a multiple of ``parts``, zeros fill up the last parts. Rows with the
    same key each get a code. A component of 2**18 or more raises an error.
    """
    spark, usable = vectors.sparkSession, _usable(vectors, key, vector, label)
    fields = {f.name: f for f in usable.schema}
    lists = [StructField(c, ArrayType(fields[c].dataType)) for c in ("key", "label")]
    stored = StructType([*lists, *(StructField(f, ArrayType(BinaryType())) for f in _FIELDS)])
    coded = StructType([fields["key"], fields["label"], StructField("code", BinaryType()), StructField("error", LongType())])
    codes = spark.createDataFrame([], StructType([*coded, StructField("size", LongType())]))
    books: list[tuple[int, int, int, list[int]]] = []
    for (size,) in usable.select(F.size("vector")).distinct().collect():
        rows = usable.where(F.size("vector") == size)
        first = rows.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
        book = _cut(_whole(np.array([r.vector for r in first]).reshape(len(first), size)), parts).transpose(1, 0, 2).copy()
        chunks = replace_table(rows.mapInArrow(_lay_out(size, parts), stored), new_work_dir(spark, "vector-blocks"))
        for _ in range(rounds):
            found = chunks.mapInArrow(_totals(book), "part long, entry long, n long, sums array<long>")
            sums = [F.sum(F.get("sums", F.lit(i))) for i in range(book.shape[2])]
            for part, entry, n, *own in found.groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
                book[part, entry] = [s // n for s in own]
        codes = codes.union(chunks.mapInArrow(_codes(book), coded).withColumn("size", F.lit(size).cast("long")))
        kept = _cut(np.arange(size)[None] + 1, parts)[0] > 0  # not the zeros that fill up the last parts
        books += [(size, p, e, book[p, e][kept[p]].tolist()) for p in range(parts) for e in range(len(first))]
    return codes.select(F.col("key").alias(key), F.col("label").alias(label), "size", "code", "error"), spark.createDataFrame(books, "size long, part int, entry int, components array<long>")
