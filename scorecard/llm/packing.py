"""Packing of tokenized documents into training sequences of a fixed length.

Documents are laid end to end in their order and cut into windows of at most
the sequence length. Cuts may fall at document ends and after sentences; a
dynamic program picks those with the least padding plus penalties for cutting
documents. The best earlier cut for each place comes from a monotone queue, so
the time grows with the number of places, not with the window's length.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from scorecard.llm.tokens import TokenIds, byte_letters

LENGTH = 2048
SENTENCE, INSIDE = 4, 16  # penalties in tokens of padding: a document cut after a sentence, or inside one
STEP = 64  # tokens between places to cut inside a long sentence
BATCH = 1 << 18  # tokens that are packed at a time
_PIECE = [StructField(n, BinaryType() if n == "ids" else LongType()) for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")]


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int = LENGTH) -> list[int]:
    """Indexes of the places to cut at, so that padding and penalties are least in total.

    ``places`` ascend, with gaps of at most ``length``; a window starts at 0 and
    the last place ends the last window.
    """
    cost = [0.0] * (len(places) + 1)  # least total up to each place, less what the padding has in common
    back = [0] * (len(places) + 1)
    at = [0, *places.tolist()]
    queue: deque[int] = deque([0])
    for n, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist()), 1):
        while place - at[queue[0]] > length:
            queue.popleft()
        back[n] = queue[0]
        cost[n] = cost[queue[0]] + length + penalty
        # a later start is better by the tokens that it leaves out, if its cost isn't higher by more
        while queue and cost[queue[-1]] >= cost[n]:
            queue.pop()
        queue.append(n)
    cuts, n = [], len(places)
    while n:
        cuts.append(n - 1)
        n = back[n]
    return cuts[::-1]


def sentence_ends(ids: TokenIds) -> np.ndarray:
    """For each id whether a sentence or line may end with it."""
    letters = byte_letters()
    vocabulary = json.loads(ids.definition)["model"]["vocab"]
    ends = np.zeros(max(vocabulary.values()) + 2, bool)
    for token, i in vocabulary.items():
        text = bytes(letters.get(c, 0) for c in token)
        ends[i] = text.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")
    return ends


def cut_places(stream: np.ndarray, document_ends: np.ndarray, ends: np.ndarray, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """Where a token stream may be cut, and the penalty of each place.

    Longer sentences can also be cut inside, every ``STEP`` tokens.
    """
    penalty = np.where(ends[np.minimum(stream, len(ends) - 1)], SENTENCE, -1)
    penalty[document_ends - 1] = 0
    places = np.flatnonzero(penalty >= 0) + 1
    gaps = np.diff(places, prepend=0)
    long = np.flatnonzero(gaps > step)
    inside = [np.arange(places[i] - gaps[i] + step, places[i], step) for i in long]
    places = np.sort(np.concatenate([places, *inside])) if inside else places
    return places, np.where(penalty[places - 1] < 0, INSIDE, penalty[places - 1])


class _Packer:
    """Packs one partition's documents in order, about ``BATCH`` tokens at a time."""

    def __init__(self, ends: np.ndarray, length: int, first_sequence: int):
        self.ends, self.length, self.sequence = ends, length, first_sequence
        self.documents: list[tuple[object, int, np.ndarray, int]] = []  # key, ids packed before, other ids, all ids
        self.size = 0

    def add(self, key: object, ids: np.ndarray) -> None:
        self.documents.append((key, 0, ids, len(ids)))
        self.size += len(ids)

    def pack(self, last: bool) -> dict[str, list]:
        """Pieces of full windows; the last window waits for more documents unless they are over."""
        out: dict[str, list] = {n: [] for n in ("key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
        if not self.documents:
            return out
        stream = np.concatenate([d[2] for d in self.documents])
        ends = np.cumsum([len(d[2]) for d in self.documents])
        starts = np.concatenate([[0], ends[:-1]])
        places, penalties = cut_places(stream, ends, self.ends, min(STEP, self.length))
        cuts = np.concatenate([[0], places[best_cuts(places, penalties, self.length)]])
        if not last:
            cuts = cuts[:-1]
        done = int(cuts[-1])
        edges = np.unique(np.concatenate([cuts, starts[starts < done]]))
        document = np.searchsorted(starts, edges[:-1], "right") - 1
        window = np.searchsorted(cuts, edges[:-1], "right") - 1
        for a, b, d, w in zip(edges[:-1].tolist(), edges[1:].tolist(), document.tolist(), window.tolist()):
            key, before, _, total = self.documents[d]
            for name, value in zip(out, (key, before + a - int(starts[d]), b - a, stream[a:b].tobytes(), total, self.sequence + w, a - int(cuts[w]))):
                out[name].append(value)
        self.sequence += len(cuts) - 1
        rest = int(np.searchsorted(ends, done, "right"))
        waiting = self.documents[rest:]
        if waiting:
            key, before, ids, total = waiting[0]
            cut = max(0, done - int(starts[rest]))
            waiting[0] = (key, before + cut, ids[cut:].copy(), total)
        self.documents, self.size = waiting, len(stream) - done
        return out


def pack(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", end_id: int = 1, length: int = LENGTH) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Each document is its token ids and ``end_id`` (a null text: that id alone).
    Returns one row per piece: the key, ``start`` (ids of the document before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    and the piece's ``sequence_id`` and ``offset`` in it. Partitions are packed on
    their own, in their order, so each may end with one short sequence.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ids = TokenIds(definition)
    shared = docs.sparkSession.sparkContext.broadcast((ids, sentence_ends(ids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends = shared.value
        packer = _Packer(ends, length, TaskContext.get().partitionId() << 36)
        kind = None

        def rows_of(last: bool) -> pa.RecordBatch:
            out = packer.pack(last)
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))

        for batch in batches:
            kind = batch.schema.field(0).type
            for k, t in zip(*batch.columns):
                packer.add(k.as_py(), np.append(encoder.encode(t.as_py()), np.uint32(end_id)))
                if packer.size > BATCH:
                    yield rows_of(False)
        if packer.documents:
            yield rows_of(True)

    schema = StructType([StructField("key", rows.schema["key"].dataType), *_PIECE])
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
