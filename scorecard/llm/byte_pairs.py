"""Byte-level BPE encoding of a whole corpus that encodes each distinct word once.

Texts are split into words, gathered in chunks of neighbouring documents. Of a
chunk, only its distinct words are shuffled, dealt out by a hash of the word, so
all occurrences of a word in the corpus meet in one task and are encoded there
together. Their ids go back to the chunks, which kept where each word stands,
and the texts' ids are put together by these positions. A word that fills the
corpus is still one entry per chunk. Decoding looks the ids up in the table of
the tokens' bytes, which is as long as the vocabulary.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from scorecard.llm.tokens import WITH_BLANKS
from scorecard.session import new_work_dir

CHUNK_WORDS = 1 << 21  # words of the documents of a chunk, but for the last document
BUCKETS = 1024  # parts of the distinct words; a task holds one at a time
_PART = 1 << 20  # characters of a text that are split into words at a time
_BLOCK = 1 << 19  # words whose ids are put together at a time
_SPLIT = regex.compile(WITH_BLANKS)
_CUT = regex.compile(r"(?<=\S) (?=\S)")  # a word always begins here
_BETWEEN = b"\xff"  # a byte that no text has


def read_ranks(content: str) -> dict[bytes, int]:
    """The vocabulary of a .tiktoken file: the bytes of each token and its id."""
    return {base64.b64decode(token): int(i) for token, i in map(str.split, content.splitlines())}


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


class _Irregular(Exception):
    """Blanks next to other white space, where the pattern doesn't always begin a word at a blank."""


class _Between(dict):
    """The numbers of the words in what stands between two blanks, packed."""

    def __init__(self, words: _Numbers):
        self.words = words

    def __missing__(self, text: str) -> bytes:
        if not text or text[0].isspace() or text[-1].isspace():
            raise _Irregular
        packed = self[text] = self.split(" " + text)
        return packed

    def split(self, text: str) -> bytes:
        return array("I", map(self.words.__getitem__, _SPLIT.findall(text))).tobytes()

    def numbers(self, text: str) -> np.ndarray:
        """The numbers of a text's words. Repeated parts of the text are split only once."""
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _Irregular
            packed = b"".join([self.split(first), *map(self.__getitem__, rest)])
        except _Irregular:
            packed = self.split(text)
        return np.frombuffer(packed, np.uint32)


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed with all first bytes before all second ones and so on."""
    return zlib.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _parts(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > _PART and (cut := _CUT.search(text, start + _PART)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chunk a row with its documents' words by number, and a row with the distinct words of each bucket."""
    part, chunk, size = TaskContext.get().partitionId(), 0, 0
    keys: list[int | None] = []
    sizes: list[int] = []
    numbers: list[np.ndarray] = []
    words = _Numbers()
    between = _Between(words)

    def rows() -> Iterator[pa.RecordBatch]:
        name = (part << 32) + chunk
        distinct = [w.encode("utf-8", "replace") for w in words]
        buckets = np.array([zlib.crc32(w) % BUCKETS for w in distinct], np.int64)
        order = np.argsort(buckets, kind="stable")
        ends = np.searchsorted(buckets[order], np.arange(BUCKETS), "right").tolist()
        used = [(b, a, e) for b, (a, e) in enumerate(zip([0, *ends], ends)) if a < e]
        data = [zlib.compress(_BETWEEN.join(distinct[i] for i in order[a:e]), 1) for _, a, e in used]
        places = _pack(np.concatenate(numbers)) if numbers else _pack(np.zeros(0))
        yield pa.RecordBatch.from_pylist([{"chunk": name, "keys": keys, "sizes": sizes, "buckets": _pack(buckets), "data": places}], _SCHEMA)
        yield pa.RecordBatch.from_pylist([{"chunk": name, "bucket": b, "data": d} for (b, _, _), d in zip(used, data)], _SCHEMA)

    for batch in batches:
        for key, text in zip(*batch.columns):
            own = [between.numbers(some) for some in _parts(text.as_py() or "")]
            numbers += own
            keys.append(key.as_py())
            sizes.append(sum(map(len, own)))
            size += sizes[-1]
            if size >= CHUNK_WORDS:
                yield from rows()
                keys, sizes, numbers, words, chunk, size = [], [], [], _Numbers(), chunk + 1, 0
                between = _Between(words)
    if keys:
        yield from rows()


_SCHEMA = pa.schema([("chunk", pa.int64()), ("bucket", pa.int32()), ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("buckets", pa.binary()), ("data", pa.binary())])
_CHUNKS = "chunk long, bucket int, keys array<long>, sizes array<long>, buckets binary, data binary"


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each document of a chunk, from the places of its words and the ids of each distinct one."""
    for batch in batches:
        for keys, sizes, buckets, data, encoded in zip(*batch.columns):
            order = np.argsort(_unpack(buckets.as_py()), kind="stable")
            pairs = [(_unpack(e["counts"]), _unpack(e["ids"])) for e in encoded.as_py() or []]
            counts, ids = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, "<u4"),) * 2
            first, count = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
            count[order] = counts
            first[order] = np.cumsum(counts, dtype=np.int64) - counts
            words, ends = _unpack(data.as_py()), np.cumsum(sizes.as_py())
            at, start = 0, 0
            while at < len(ends):  # some documents at a time, at least one
                upto = max(int(np.searchsorted(ends, start + _BLOCK, "right")), at + 1)
                own = words[start : ends[upto - 1]]
                n = count[own]
                done = np.concatenate([[0], np.cumsum(n)])
                flat = ids[np.repeat(first[own] - done[:-1], n) + np.arange(done[-1])]
                limits = done[np.concatenate([[start], ends[at:upto]]) - start]
                column = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(flat.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([keys.values[at:upto], column], ["key", "ids"])
                at, start = upto, int(ends[upto - 1])


def _stored_by_chunk(chunks: DataFrame) -> DataFrame:
    """The chunks, written once to a table dealt out by ``chunk``, so that joining on it moves only the other side.

    The name that Spark needs for such a table is given up at once; the files stay.
    """
    spark, name = chunks.sparkSession, f"distinct_words_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks.write.bucketBy(parts, "chunk").option("path", new_work_dir(spark, "distinct-words")).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every text: one row (key, ids) for each row of ``docs``.

    Keys are whole numbers; null and repeated ones stay as they are. A null text
    counts as empty and has no ids. No begin, end or other special tokens are
    added, and their strings in a text are ordinary text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    chunks = _stored_by_chunk(rows.mapInArrow(_chunks, _CHUNKS))
    shared = spark.sparkContext.broadcast(ranks)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        engine = tiktoken.Encoding("file", pat_str=WITH_BLANKS, mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        current = None
        for batch in batches:
            out = []
            for bucket, data in zip(batch["bucket"].to_pylist(), batch["data"].to_pylist()):
                if bucket != current:
                    known, current = {}, bucket
                found = []
                for word in zlib.decompress(data).split(_BETWEEN):
                    if (ids := known.get(word)) is None:
                        ids = known[word] = engine._encode_single_piece(word)
                    found.append(ids)
                out.append((_pack(np.array([len(i) for i in found])), _pack(np.array([i for ids in found for i in ids]))))
            counts, ids = ([row[i] for row in out] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["bucket"], pa.array(counts, pa.binary()), pa.array(ids, pa.binary())], ["chunk", "bucket", "counts", "ids"])

    words = chunks.where("bucket is not null").select("chunk", "bucket", "data")
    encoded = words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode_words, "chunk long, bucket int, counts binary, ids binary")
    per_chunk = encoded.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts", "ids"))).alias("encoded"))
    places = chunks.where("bucket is null").select("chunk", "keys", "sizes", "buckets", "data")
    joined = places.join(per_chunk.hint("shuffle_hash"), "chunk", "left").select("keys", "sizes", "buckets", "data", "encoded")
    return joined.mapInArrow(_put_together, "key long, ids array<int>").withColumnRenamed("key", key)


def decoded(encoded: DataFrame, ranks: dict[bytes, int], ids: Column) -> Column:
    """The bytes that a column of ids stands for; null for null.

    An id that isn't in the vocabulary raises an error.
    """
    table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("binary")
    def look_up(column: pa.Array) -> pa.Array:
        tokens = pa.array(shared.value, pa.binary())
        done = []
        for row in column:
            some = tokens.take(row.values) if row.is_valid else None
            if some is not None and some.null_count:
                raise ValueError("an id isn't in the vocabulary")
            done.append(None if some is None else some.buffers()[2].to_pybytes() if len(some) else b"")
        return pa.array(done, pa.binary())

    return look_up(ids)
