"""Phrases whose words belong together, by how often they occur next to each other.

Phrases are counted exactly, in two passes over the texts: single words and
pairs, then phrases of three and four words whose pairs are all frequent. A task
counts in a HAT-trie: hash containers hang below a shallow trie of word numbers,
and one that grows too large bursts into containers one word further down. When
the trie is full, whole subtrees leave it as sorted runs. Spark deals the runs
out by the phrases' first two words and adds up the counts of each phrase.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from scorecard.session import new_work_dir
from scorecard.sources.tables import replace_table

LONGEST = 4
UNKNOWN_LANGUAGE = "und"

_PART = 1 << 20  # bytes that are split into words at a time
_BITS = 20  # of a word's number
_FULL = 1_500_000  # phrases that a task holds in memory
_BURST = 1 << 16
_TABLE_BITS = 26  # of the table of frequent pairs: 8 MB
_ENDS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes(range(65, 91))
_PLAIN = bytes.maketrans(_LETTERS + _ENDS + b"\t", _LETTERS.lower() + b"\n" * len(_ENDS) + b" ")


class HatTrie:
    """Counts of phrases. A phrase is the number of its first word and those of the next ones, packed from the left."""

    def __init__(self, most: int = _BURST):
        self.most = most  # phrases in a container
        self.containers: defaultdict[int, dict[int, int]] = defaultdict(dict)
        self.burst: set[int] = set()

    def add(self, first: list[int], rest: list[int], times: list[int]) -> None:
        """Count each phrase so many more times; it's quickest if phrases with the same first word follow each other."""
        containers, burst, below = self.containers, self.burst, 2 * _BITS
        low, last, container = (1 << below) - 1, None, {}
        for path, key, n in zip(first, rest, times):
            if path in burst:
                path, key = path << _BITS | key >> below, key & low
            if path != last:
                container, last = containers[path], path
            container[key] = container.get(key, 0) + n
        for path in [p for p, c in containers.items() if len(c) > self.most and p < 1 << _BITS]:
            burst.add(path)
            for key, n in containers.pop(path).items():
                containers[path << _BITS | key >> below][key & low] = n

    def __len__(self) -> int:
        return sum(map(len, self.containers.values()))

    def spill(self, words: list[bytes], keep: int = 0) -> Iterator[tuple[list[bytes], list[int]]]:
        """Take out the largest subtrees until at most ``keep`` phrases are left; yields the phrases and counts of each.

        ``words`` holds the words by number, each with a blank before it, and nothing at 0.
        """
        left, mask = len(self), (1 << _BITS) - 1
        for path in sorted(self.containers, key=lambda p: len(self.containers[p]), reverse=True):
            if left <= keep:
                return
            container = self.containers.pop(path)
            left -= len(container)
            start = (words[path >> _BITS] + words[path & mask])[1:]
            keys = sorted(container)
            yield [start + words[k >> 2 * _BITS] + words[k >> _BITS & mask] + words[k & mask] for k in keys], [container[k] for k in keys]


class _Numbers(dict):
    """Numbers of words from 1 on; 0 ends a piece of text, -1 stands for nothing between two blanks."""

    def __init__(self) -> None:
        super().__init__({b"": -1, b"\n": 0})

    def __missing__(self, word: bytes) -> int:
        n = self[word] = len(self) - 1
        return n


class PhraseCounter:
    """Counts the phrases of one language in the texts of a task.

    Without ``frequent`` these are all words and pairs. With it, they are the
    phrases of three and four words all of whose pairs ``frequent`` may hold.
    """

    def __init__(self, language: str, frequent: FrequentPairs | None = None):
        self.language, self.frequent = zlib.crc32(language.encode()), frequent
        self.total, self.waiting, self.trie = 0, bytearray(), HatTrie()
        self.last = [b"\n"] * (LONGEST - 1)  # the words before the next ones
        self._start()

    def _start(self) -> None:
        self.numbers, self.words, self.hashes = _Numbers(), [b""], np.zeros(1, np.int64)

    def add(self, text: bytes) -> Iterator[tuple[list[bytes], list[int]]]:
        """Count a text's phrases; yields what no longer fits into memory."""
        self.waiting += text.translate(_PLAIN) + b"\n"
        while len(self.waiting) > _PART:
            cut = max(self.waiting.rfind(b" ", 0, _PART), self.waiting.rfind(b"\n", 0, _PART))
            if cut < 0:  # a word longer than a part
                cut = min(i for i in (self.waiting.find(b" "), self.waiting.find(b"\n")) if i >= 0)
            self._count(bytes(self.waiting[: cut + 1]))
            del self.waiting[: cut + 1]
            if len(self.numbers) > 1 << (_BITS - 1):
                yield from self.trie.spill(self.words)
                self._start()
            elif len(self.trie) > _FULL:
                yield from self.trie.spill(self.words, _FULL // 2)

    def finish(self) -> Iterator[tuple[list[bytes], list[int]]]:
        """The counts that are left; those of words and pairs include the number of all words, as the empty phrase."""
        self._count(bytes(self.waiting))
        yield from self.trie.spill(self.words)
        if self.frequent is None:
            yield [b""], [self.total]

    def _count(self, text: bytes) -> None:
        found = [*self.last, *text.replace(b"\n", b" \n ").split(b" ")]
        numbers = np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found))
        numbers = numbers[numbers >= 0]
        new = list(islice(self.numbers, len(self.words) + 1, None))
        self.words += [b" " + w for w in new]
        before = LONGEST - 1
        self.last = [self.words[i][1:] or b"\n" for i in numbers[-before:].tolist()]
        at = [numbers[i : len(numbers) - before + i] for i in range(LONGEST)]  # columns: each word and the ones before it
        if self.frequent is None:
            self.total += int((at[-1] > 0).sum())
            self._add(at[-1:], at[-1] > 0)
            self._add(at[-2:], (at[-2] > 0) & (at[-1] > 0))
        else:
            self.hashes = np.concatenate([self.hashes, np.array([zlib.crc32(w) for w in new], np.int64)])
            hashes, size = self.hashes[numbers], len(at[0])
            pairs = (numbers[:-1] > 0) & (numbers[1:] > 0) & self.frequent.may_hold(self.language, hashes[:-1], hashes[1:])
            three = pairs[1 : size + 1] & pairs[2 : size + 2]
            self._add(at[-3:], three)
            self._add(at, three & pairs[:size])

    def _add(self, columns: list[np.ndarray], kept: np.ndarray) -> None:
        first, *rest = (c[kept] for c in columns)
        packed = np.zeros(len(first), np.int64)
        for i, c in enumerate(rest):
            packed |= c << (LONGEST - 2 - i) * _BITS
        order = np.lexsort((packed, first)) if len(rest) > 1 else np.argsort(first << _BITS | packed >> 2 * _BITS)
        first, packed = first[order], packed[order]
        starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (packed[1:] != packed[:-1]))[: len(first)])
        self.trie.add(first[starts].tolist(), packed[starts].tolist(), np.diff(starts, append=len(first)).tolist())


class FrequentPairs:
    """A table of fixed size that tells which pairs of words can't be frequent.

    It has a bit per hash value. Pairs that share the value of a frequent one are
    only counted in vain, so the counts are exact however full it is.
    """

    def __init__(self, pairs: DataFrame):
        """``pairs`` holds the frequent ones: lang, phrase."""
        words = F.split("phrase", " ")
        value = self._value(*(F.crc32(c.cast("binary")) for c in (F.col("lang"), words[0], words[1])), F.Column.bitwiseAND)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("value") % 64).cast("int"))
        found = pairs.select(value.alias("value")).groupBy(F.floor(F.col("value") / 64).alias("at")).agg(F.bit_or(bit).alias("bits"))
        table = found.toArrow()  # at most 2**20 rows of two numbers
        self.bits = np.zeros(1 << (_TABLE_BITS - 6), np.int64)
        self.bits[table["at"].to_numpy()] = table["bits"].to_numpy()

    @staticmethod
    def _value(language, first, second, both):
        """The hash value, from those of the language and of the words."""
        return both(language + first * 31 + second, (1 << _TABLE_BITS) - 1)

    def may_hold(self, language: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        value = self._value(language, first, second, np.bitwise_and)
        return self.bits[value >> 6] >> (value & 63) & 1 == 1


def _counted(texts: DataFrame, least: int, frequent: FrequentPairs | None = None) -> DataFrame:
    """Phrases that occur at least ``least`` times in a language, and how often."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def rows(language: str, found: Iterator[tuple[list[bytes], list[int]]]) -> Iterator[pa.RecordBatch]:
        phrases: list[bytes] = []
        counts: list[int] = []
        for some, n in chain(found, [([], [])]):
            phrases += some
            counts += n
            if len(phrases) > 50_000 or phrases and not some:
                columns = [pa.array([language] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])
                phrases, counts = [], []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if language not in counters:
                    counters[language] = PhraseCounter(language, shared.value)
                yield from rows(language, counters[language].add(text.as_buffer().to_pybytes()))
        for language, counter in counters.items():
            yield from rows(language, counter.finish())

    runs = texts.mapInArrow(run, "lang string, phrase string, n long").withColumn("prefix", F.substring_index("phrase", " ", 2))
    merged = runs.repartition("lang", "prefix").groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("n"))
    return merged.where((F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", "n")


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int | None = 2000, text: str = "text", language: str = "lang") -> DataFrame:
    """Phrases of two to four words that occur at least ``least`` times in a language, the most closely bound first.

    Texts are lower-cased (A to Z) and end phrases at punctuation marks and line
    breaks. ``a`` counts the phrase and ``n`` all words of the language. A phrase
    is cut in two where it holds together least: the parts occur ``l`` and ``r``
    times, and ``score`` is 2,000,000 * a / (l + r), rounded down. A phrase is
    left out if a longer one that contains it occurs at least ``covered``
    hundredths as often. Returns the first ``top`` phrases of each language (all
    of them for None): lang, rank, phrase, a, l, r, n, score. Null texts have no
    words; a null language counts as ``und``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(language), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text")).where(F.col("text") != "")
    short = replace_table(_counted(texts, least), new_work_dir(spark, "word-pairs"))
    frequent = FrequentPairs(short.where(F.contains("phrase", F.lit(" "))))
    long = replace_table(_counted(texts, least, frequent), new_work_dir(spark, "phrases"))
    counts, totals = short.where("phrase != ''").union(long), short.where("phrase = ''").select("lang", F.col("n").alias("total"))

    words = F.split("phrase", " ")
    found = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("length")).where("length > 1")
    cuts = found.select("lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    rest = F.col("length") - F.col("k")
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.col("words"), F.lit(1), F.col("k")).alias("left"), _joined(F.col("words"), F.col("k") + 1, rest).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.call_function("div", F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(10,0)"), (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    def parts(size: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: _joined(F.col("words"), start, size))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), parts))
    longer = found.where("length > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = weakest.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
