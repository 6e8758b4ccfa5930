"""Token counts by a transducer compiled from the tokenizer's vocabulary.

The transducer reads a word byte by byte. Each transition carries the number of
tokens by which the count of the bytes read so far changes, so the sum along a
word is its token count. A state holds all that later bytes can depend on: the
longest ending of the bytes read that starts some token, and the last token and
the count at each position in it. States are made when first reached.

A text may be cut into chunks anywhere. What a chunk does to the count is a map
that holds its text before the first and after the last blank where tokens
can't join, and the count between them. Chunks are counted on their own, and
their maps are composed one after another.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from scorecard.llm.tokens import WITH_BLANKS, TokenIds

CHUNK = 1 << 20
_UNUSUAL = re.compile(r" (?:\s|$)")
_CUT = re.compile(r"(?= \S)")
_LAST_CUT = re.compile(r"(?s).* (?=\S)")
_SPLIT = regex.compile(WITH_BLANKS)


class Transducer:
    """Counts the tokens of single words (as the tokenizer's split pattern gives them)."""

    def __init__(self, ids: TokenIds, limit: int = 300_000):
        self.encode = ids.engine._encode_single_piece
        self.tokens = ids.engine._mergeable_ranks
        self.openings = {t[:n] for t in self.tokens for n in range(1, len(t) + 1)}
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.states: list[tuple] = [(b"", (b"",), (0,))]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def _adjoin(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves these two tokens apart and whole (left: empty at a word's start)."""
        if (known := self.pairs.get((left, right))) is None:
            both = [self.tokens[t] for t in (left, right) if t]
            known = self.pairs[left, right] = self.encode(left + right) == both
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        ending, last, counts = self.states[state]
        ending += bytes([byte])
        start = next(i for i in range(len(ending)) if ending[i:] in self.tokens and self._adjoin(last[i], ending[i:]))
        keep = next(i for i in range(len(ending)) if ending[i:] in self.openings)
        count = counts[start] + 1
        new = (ending[keep:], (*last, ending[start:])[keep:], tuple(c - count for c in (*counts, count)[keep:]))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
            self.moves.append({})
        move = self.moves[state][byte] = (self.numbers[new], count)
        return move

    def count(self, word: bytes) -> int:
        if len(self.states) > self.limit:
            self._clear()
        state = total = 0
        moves = self.moves
        for byte in word:
            state, change = moves[state].get(byte) or self._compile(state, byte)
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk adds to a text's count; ``tail`` is None if the chunk has no cut."""

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter(dict):
    """Counts the tokens of texts; as a dictionary it holds the counts of pieces that follow a blank."""

    def __init__(self, definition: str, limit: int = 500_000):
        self.ids, self.limit, self.transducer = TokenIds(definition), limit, None

    def __reduce__(self) -> tuple:
        return TokenCounter, (self.ids.definition, self.limit)

    def __missing__(self, piece: str) -> int:
        n = self[piece] = self._words(f" {piece}")
        return n

    def _words(self, text: str) -> int:
        return sum(self.transducer.count(w.encode("utf-8", "replace")) for w in _SPLIT.findall(text))

    def _plain(self, text: str) -> int:
        if _UNUSUAL.search(text):
            first, *rest = _CUT.split(text)
            return self._words(first) + sum(self[p[1:]] for p in rest)
        first, *rest = text.split(" ")
        return self._words(first) + sum(map(self.__getitem__, rest))

    def chunk_map(self, chunk: str) -> ChunkMap:
        if not (last := _LAST_CUT.match(chunk)):
            return ChunkMap(chunk)
        first, end = _CUT.search(chunk).start(), last.end() - 1
        return ChunkMap(chunk[:first], self._plain(chunk[first:end]), chunk[end:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks as one."""
        if a.tail is None and b.tail is None:
            return self.chunk_map(a.head + b.head)
        if a.tail is None:
            start = self.chunk_map(a.head + b.head)
            return ChunkMap(start.head, start.count + self._plain(start.tail or "") + b.count, b.tail)
        if b.tail is None:
            end = self.chunk_map(a.tail + b.head)
            return ChunkMap(a.head, a.count + end.count, end.tail)
        return ChunkMap(a.head, a.count + self._plain(a.tail + b.head) + b.count, b.tail)

    def count(self, text: str | None) -> int:
        """Number of tokens, as the tokenizer's library gives them for the whole text; null counts as empty."""
        if self.transducer is None:
            self.ids.encode("a")
            self.transducer = Transducer(self.ids)
        if len(self) > self.limit:
            self.clear()
        if not text:
            return 0
        for mark in self.ids.special:
            if mark in text:
                return sum(map(self.count, text.split(mark))) + text.count(mark)
        if len(text) <= CHUNK:
            return self._plain(text)
        maps = [self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        whole = reduce(self.compose, maps)
        return self._plain(whole.head) + whole.count + self._plain(whole.tail or "")


def token_count(docs: DataFrame, definition: str, text: Column) -> Column:
    """Column with the token count of a text column under a byte-level tokenizer file's content."""
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(definition))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((shared.value.count(t.as_py()) for t in texts), np.int64, len(texts)))

    return count(text)
