"""Values of words, computed once per distinct word and summed over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np

PART = 1 << 18  # characters of a text that are split into words at a time
NEW = 20_000  # words that are worked out at a time


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


class WordTable:
    """One row of numbers per distinct word.

    ``compute`` takes a list of new words and returns their rows. Rows are kept
    for later calls; beyond ``limit`` words the table starts anew, so memory is
    bounded whatever the texts hold.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 150_000):
        self.compute, self.limit = compute, limit
        self.numbers, self.values = _Numbers(), None

    def rows(self, words: Sequence[str]) -> np.ndarray:
        if len(self.numbers) > self.limit:
            self.numbers, self.values = _Numbers(), None
        known = len(self.numbers)
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > known:
            words = islice(self.numbers, known, None)
            new = [self.compute(some) for some in iter(lambda: list(islice(words, NEW)), [])]
            self.values = np.concatenate(new if self.values is None else [self.values, *new])
        return self.values[at]


def parts(text: str, size: int = PART) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut before a blank."""
    start = 0
    while len(text) - start > size and (cut := text.find(" ", start + size)) > 0:
        yield text[start:cut]
        start = cut
    yield text[start:]


def word_sums(texts: Sequence[str | None], table: WordTable, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text the sum of its lower-cased words' rows, and its number of words."""
    sums, counts = np.zeros((len(texts), width)), np.zeros(len(texts), np.int64)
    words: list[str] = []
    starts: list[int] = []
    owners: list[int] = []

    def add() -> None:
        if words:
            np.add.at(sums, owners, np.add.reduceat(table.rows(words), starts, axis=0))
        words.clear(), starts.clear(), owners.clear()

    for i, text in enumerate(texts):
        for part in parts(text or ""):
            if found := part.lower().split():
                counts[i] += len(found)
                starts.append(len(words))
                owners.append(i)
                words += found
            if len(words) > 50_000:
                add()
    add()
    return sums, counts


def code_points(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words in one row of code points with a blank before each word and after the last.

    Returns the code points, the positions of the blanks, and for each position
    the number of the word it belongs to (a blank belongs to the word after it).
    """
    text = " " + " ".join(words) + " "
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    blanks = np.concatenate([[0], np.cumsum(lengths)])
    return points, blanks, np.append(np.repeat(np.arange(len(words)), lengths), len(words))
