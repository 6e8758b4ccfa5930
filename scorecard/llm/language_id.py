"""Language identification by prediction by partial matching.

Per language a variable-order context tree holds how often each byte followed
the bytes before it, within a word and from its leading blank on. A byte that
its longest context hasn't seen costs an escape to the next shorter context
(method C), down to equal odds for every byte. The counts stay frozen while
texts are scored, so a text's exact code length under a language is a sum over
its words; the language with the shortest code wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from scorecard.llm.samples import middle, sample_per_class
from scorecard.llm.words import WordTable, word_sums

ORDER = 4
UNKNOWN = "und"


def _grams(words: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Per order k the k bytes before each byte together with it, as one number, and where a word has so many.

    Also returns the word number of each byte. A word is coded with a blank
    after it; the blank before it is context only.
    """
    coded = [f" {w} ".encode("utf-8", "replace") for w in words]
    data = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    owner = np.repeat(np.arange(len(coded)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams, gram = [], np.zeros(len(data), np.int64)
    for k in range(ORDER + 1):
        gram = gram.copy()
        gram[k:] += data[: len(data) - k] << (8 * k)
        grams.append(np.where(place >= k, gram, -1))
    return grams, owner, place


class ContextTrees:
    """Context trees of several languages over one set of byte strings.

    ``grams[k]`` lists the strings of k + 1 bytes that some language has. A byte
    costs what its longest listed string says, plus the escapes from the longer
    contexts that are listed before it: ``costs`` has the first part, less the
    escapes of the string's own context, and ``escapes`` the sum of a context's
    escapes. Both have a row for each string, all orders in one array, and a
    column for each language.
    """

    def __init__(self, languages: list[str], texts: list[list[str]]):
        self.languages = languages
        if not languages:
            return
        counted = []
        for own in texts:
            counts = Counter(w for t in own for w in t.lower().split()) or Counter([""])
            times = np.array(list(counts.values()))
            grams, owner, place = _grams(list(counts))
            counted.append([self._count(g[(place > 0) & (g >= 0)], times[owner[(place > 0) & (g >= 0)]]) for g in grams])
        kinds = np.array([len(c[0][0]) for c in counted], float)
        totals = np.array([c[0][1].sum() for c in counted], float)
        shorter = np.log2((totals + kinds) / np.maximum(kinds, 1)) + 8  # a byte that the language hasn't
        left = np.zeros((1, len(languages)))
        self.grams, costs, sums, owns = [], [], [], []
        for k in range(ORDER + 1):
            keys = np.unique(np.concatenate([c[k][0] for c in counted] + [np.arange(256)] * (k == 0)))
            if k:
                context = np.searchsorted(self.grams[-1], keys >> 8)
                suffix = np.searchsorted(self.grams[-1], keys & ((1 << 8 * k) - 1))
                cost, own = escapes[context] + costs[-1][suffix], sums[-1][context]
            else:
                cost, suffix = np.tile(shorter, (len(keys), 1)), np.zeros(len(keys), np.int64)
                own = np.zeros_like(cost)
            escapes = np.zeros_like(cost)
            for i, c in enumerate(counted):
                values, times = c[k]
                _, at = np.unique(values >> 8 if k else np.zeros_like(values), return_inverse=True)
                cost[np.searchsorted(keys, values), i] = np.log2((np.bincount(at, times) + np.bincount(at))[at] / times)
                if k < ORDER:
                    values, times = c[k + 1]
                    contexts, at = np.unique(values >> 8, return_inverse=True)
                    kinds = np.bincount(at)
                    escapes[np.searchsorted(keys, contexts), i] = np.log2((np.bincount(at, times) + kinds) / kinds)
            self.grams.append(keys)
            costs.append(cost)
            sums.append(escapes + (sums[-1] if k else left)[suffix])
            owns.append(own)
        self.costs = (np.concatenate(costs) - np.concatenate(owns)).astype(np.float32)
        self.escapes = np.concatenate(sums).astype(np.float32)
        self.table = WordTable(self._words)

    @staticmethod
    def _count(grams: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, at = np.unique(grams, return_inverse=True)
        return values, np.bincount(at, times, len(values))

    def _words(self, words: list[str]) -> np.ndarray:
        """Code length in bits of each word under each language."""
        grams, owner, place = _grams(words)
        longest, start = np.zeros(len(owner), np.int64), 0
        for k, (gram, keys) in enumerate(zip(grams, self.grams)):
            if k == ORDER:
                context = longest[:-1].copy()
            at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            longest = np.where(keys[at] == gram, at + start, longest)
            start += len(keys)
        cost = self.costs[longest]
        cost[1:] += self.escapes[context]
        cost[place == 0] = 0
        return np.add.reduceat(cost, np.flatnonzero(place == 0), axis=0)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability.

        A text that is null or has no letter is ``und`` with probability 0, as
        is every text if no language was learned. Ties go to the first language
        by name.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits, _ = word_sums(texts, self.table, len(self.languages))
        best = bits.argmin(axis=1)
        odds = np.exp2(-np.minimum(bits - bits.min(axis=1, keepdims=True), 1000))
        letters = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        return [self.languages[b] if has else UNKNOWN for b, has in zip(best, letters)], np.where(letters, 1 / odds.sum(axis=1), 0.0)


def fit_on(known: DataFrame, per_language: int = 300, longest: int = 30_000) -> ContextTrees:
    """Learn from at most ``per_language`` rows of each language of (doc_id, text, lang).

    Of a text beyond ``longest`` characters, so many from its middle are learned,
    so what reaches the driver is bounded. Rows without text or language are left out.
    """
    pieces = known.where("text is not null").select("doc_id", middle(F.col("text"), longest).alias("text"), "lang")
    sample = sample_per_class(pieces, "doc_id", "lang", per_language)
    texts: dict[str, list[str]] = {}
    for row in sample.collect():
        texts.setdefault(row.lang, []).append(row.text)
    languages = sorted(texts)
    return ContextTrees(languages, [texts[x] for x in languages])


def language(docs: DataFrame, trees: ContextTrees, text: Column) -> Column:
    """Column (lang_pred, score) with the predicted language of a text column."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, score = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return predict(text)
