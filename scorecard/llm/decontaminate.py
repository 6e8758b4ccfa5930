"""Removal of benchmark passages from training texts with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items. A text's words
are streamed through it, which gives at each word the length of the longest run
of item words that ends there. A run of at least the window's length is a hit;
hits are cut out of the text, and a text that is mostly hits is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from scorecard.session import checkpoint_root

WINDOW = 10
_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
#: UTF-8 bytes of words in lower case, all others as blanks.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A to Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_BYTES).split()


class SuffixAutomaton:
    """All runs of words of a set of items, and the items in which each window occurs.

    An item shorter than ``window`` is a window as a whole; one without words
    has none.
    """

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, int, str]] = []  # state after a window's last word, window length, item
        kept = [(key, found) for key, text in items if (found := words(text))]
        for _, found in kept:
            last = 0
            for word in found:
                last = self._extend(last, word)
        for key, found in kept:
            size, state = min(window, len(found)), 0
            for n, word in enumerate(found, 1):
                state = self.next[state][word]
                if n >= size:
                    ends.append((state, size, key))
        self.hits: dict[int, dict[int, set[str]]] = {}  # state -> window length -> items
        for state, size, key in ends:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            self.hits.setdefault(state, {}).setdefault(size, set()).add(key)
        self.shortest = min((min(s) for s in self.hits.values()), default=0)
        #: All windows that end with the longest run of a state: those of the state and of its suffixes.
        self.found: dict[int, tuple[int, tuple[str, ...]]] = {}
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            size, keys = self.found.get(self.link[state], (0, ()))
            for own, more in self.hits.get(state, {}).items():
                size, keys = max(size, own), keys + tuple(more)
            if size:
                self.found[state] = size, keys

    def _extend(self, last: int, word: bytes) -> int:
        """Add a word after the run that ends in state ``last``; returns the new last state."""
        if word in self.next[last]:
            seen = self.next[last][word]
            return seen if self.length[seen] == self.length[last] + 1 else self._split(last, word, seen)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            seen = self.next[last][word]
            self.link[new] = seen if self.length[seen] == self.length[last] + 1 else self._split(last, word, seen)
        return new

    def _split(self, last: int, word: bytes, seen: int) -> int:
        copy = self._state(dict(self.next[seen]), self.length[last] + 1, self.link[seen])
        self.link[seen] = copy
        while last >= 0 and self.next[last].get(word) == seen:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def match(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit spans (first word, last word + 1) of a word list, merged, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = length = 0
        following, link, lengths, hits = self.next, self.link, self.length, self.found
        for end, word in enumerate(found, 1):
            after = following[state].get(word)
            while after is None and state:
                state = link[state]
                length = lengths[state]
                after = following[state].get(word)
            if after is None:
                continue
            state, length = after, length + 1
            if length >= self.shortest:
                size, keys = self._windows(state, length)
                if size:
                    items.update(keys)
                    first = end - size
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, end))
        return spans, items

    def _windows(self, state: int, length: int) -> tuple[int, tuple[str, ...]]:
        """The longest window that ends here within the matched length, and the items of all such windows."""
        own = self.hits.get(state, {})
        size, keys = self.found.get(self.link[state], (0, ()))
        for more, of in own.items():
            if more <= length:
                size, keys = max(size, more), keys + tuple(of)
        return size, keys


def _blocks(items: DataFrame, key: str, text: str, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about ``block_words`` words; one block at a time is on the driver."""
    block, size = [], 0
    rows = items.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(F.col(key).cast("string"), text).distinct()
    for row in rows.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1]) // 4
        if size > block_words:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "item_id", item_text: str = "text", window: int = WINDOW, block_words: int = 100_000, cut: bool = False, result: str = "passages") -> DataFrame:
    """The documents with a column ``result`` (n_words, spans, items, rest) of benchmark runs in their text.

    Spans count words from 0, last exclusive; items are ordered as strings. With
    ``cut``, ``rest`` is the text without the runs, null if it has none. A null
    text has no words; items without key or text are left out. Larger benchmark
    sets go in blocks of about ``block_words`` words, each over all documents, and
    executors hold the automaton of one block at a time.
    """
    shared = None
    for block in _blocks(items, key, item_text, block_words):
        if shared:
            checkpoint_root(docs.sparkSession)
            docs = docs.checkpoint()
            shared.unpersist()
        before = F.col(result) if shared else F.lit(None).cast(_RESULT_TYPE)
        shared = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(block, window))
        docs = docs.withColumn(result, _matcher(shared, cut)(F.col(text), before))
    return docs


_RESULT_TYPE = "struct<n_words:long,spans:array<struct<first:long,last:long>>,items:array<string>,rest:string>"
_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.string())),
    ("rest", pa.string()),
])


def _matcher(shared: Broadcast, cut: bool) -> Callable[..., Column]:
    @F.arrow_udf(_RESULT_TYPE)
    def match(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, earlier in zip(texts, before):
            whole = text.as_py()
            found = words(whole)
            spans, items = shared.value.match(found)
            if earlier.is_valid:
                old = earlier.as_py()
                spans = merged(spans + [(s["first"], s["last"]) for s in old["spans"]])
                items.update(old["items"])
            rest = cut_passages(whole, spans) if cut and spans else None
            rows.append({"n_words": len(found), "spans": [{"first": a, "last": b} for a, b in spans], "items": sorted(items), "rest": rest})
        return pa.array(rows, _ARROW)

    return match.asNondeterministic()  # else a filter on the result would match all texts again


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, touching ones joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def hit_words(found: Column) -> Column:
    """Number of words inside the spans of a ``passages`` column."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def cut_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given word spans and the characters between their words."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, start = [], 0
    for first, last in spans:
        kept.append(text[start : places[first][0]])
        start = places[last - 1][1]
    return "".join([*kept, text[start:]])


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", most_hit: float = 0.5, **options) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents of which they make up over ``most_hit``.

    Takes the options of ``find_passages``. Other columns stay as they are, and
    so do documents without such passages.
    """
    own = "_" * (max(map(len, docs.columns)) + 1)  # a name that no column has
    found = find_passages(docs, items, text, cut=True, result=own, **options)
    passages = F.col(own)
    kept = found.where(hit_words(passages) <= most_hit * passages["n_words"])
    return kept.withColumn(text, F.coalesce(passages["rest"], text)).drop(own)
