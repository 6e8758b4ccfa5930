"""Encoding, collocations and vector codes against plain versions, on small made-up rows with odd ones."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from scorecard.llm import byte_pairs, collocations, vector_codes
from scorecard.llm.tokens import WITH_BLANKS, load

ODD = [None, "", " ", "\n\t", "one", "  two  words \n ", "Été, don't  stop <|endoftext|> 12345!", "東京 タワー 🎉  x", "x" * 5000, " " * 300, "a\tb  c"]


@pytest.fixture(scope="module")
def rows():
    """Odd texts, a repeated one, random ones in three languages, and one that is long; keys repeat and may be null."""
    rng = random.Random(3)
    words = ["the", "cat", "Sat", "on", "a", "mat.", "été", "12", "don't", "new york", "end!\n"]
    texts = [*ODD, ODD[6], " ".join(rng.choices(words, k=40_000)), *(" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(90))]
    return [(i // 2 if i % 7 else None, t, (None, "en", "fr")[i % 3]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns, named like those that the operators use."""
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return made.withColumns({c: F.lit("x") for c in ("key", "ids", "chunk", "phrase", "n", "prefix")}).repartition(3, "text")


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def test_ids_equal_the_library_and_decode_to_the_text(docs, rows, ranks):
    engine = tiktoken.Encoding("own", pat_str=WITH_BLANKS, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode(docs, ranks)
    got = encoded.select("doc_id", "ids", byte_pairs.decoded(encoded, ranks, F.col("ids")).alias("bytes")).collect()
    expected = Counter((k, tuple(engine.encode_ordinary(t or "")), (t or "").encode()) for k, t, _ in rows)
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.bytes)) for r in got) == expected


def test_chunks_and_long_texts_are_put_together(docs, rows, ranks, monkeypatch):
    """Small limits in this process: the pieces of a text and the blocks of a chunk join without a seam."""
    monkeypatch.setattr(byte_pairs, "_PART", 50)
    for _, text, _ in rows:
        whole = re.sub(r"\s", " ", text or "")
        pieces = [w for p in byte_pairs._parts(whole) for w in byte_pairs._SPLIT.findall(p)]
        assert pieces == byte_pairs._SPLIT.findall(whole)


def test_splitting_at_blanks_gives_the_words_of_the_pattern():
    rng = random.Random(9)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", "B's", "'", " ", " ", " ", "\n", "\t", "\u00a0", "\x1c", "1", "é", "!", "'ll"], k=rng.randint(0, 9)))
        words = byte_pairs._Numbers()
        numbers = byte_pairs._Between(words).numbers(text)
        assert [list(words)[i] for i in numbers] == byte_pairs._SPLIT.findall(text), repr(text)


def test_encoding_of_no_rows_and_of_null_ids(spark, docs, ranks):
    assert byte_pairs.encode(docs.where("false"), ranks).collect() == []
    ids = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r[0] for r in ids.select(byte_pairs.decoded(ids, ranks, F.col("ids"))).collect()] == [None, b""]


def plain_collocations(rows, least, covered):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= covered * f[p[i:j]]}
        scored = []
        for p in frequent.keys() - inner:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        yield from ((lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored), 1))


def test_collocations(docs, rows):
    found = collocations.collocations(docs, least=5, top=None)
    expected = set(plain_collocations(rows, 5, 80))
    assert len(expected) > 100
    assert {tuple(r) for r in found.collect()} == expected
    first = collocations.collocations(docs, least=5, top=3)
    assert {tuple(r) for r in first.collect()} == {r for r in expected if r[1] <= 3}
    assert collocations.collocations(docs.where("false")).collect() == []


def test_trie_keeps_counts_when_containers_burst_and_subtrees_leave():
    rng = random.Random(1)
    phrases = [tuple(rng.choices(range(1, 6), k=rng.randint(1, 4))) for _ in range(5000)]
    words, trie, counts = [b"", b" a", b" b", b" c", b" d", b" e"], collocations.HatTrie(most=20), Counter()

    def spill(keep):
        for some, n in trie.spill(words, keep):
            counts.update(dict(zip(some, n)))

    for start in range(0, len(phrases), 500):
        some = [p + (0,) * (4 - len(p)) for p in phrases[start : start + 500]]
        trie.add([p[0] for p in some], [p[1] << 40 | p[2] << 20 | p[3] for p in some], [1] * len(some))
        spill(keep=100)
        assert len(trie) <= 100
    spill(keep=0)
    assert trie.burst and counts == Counter(b"".join(words[i] for i in p)[1:] for p in phrases)


def plain_codes(vectors, parts, entries, rounds):
    """Every part compared with every entry."""
    whole = np.array([[math.floor(256 * x) for x in v] for v in vectors], np.int64).reshape(len(vectors), parts, -1)
    book = whole[:entries].transpose(1, 0, 2).copy()

    def assign():
        distances = np.stack([((whole[:, p, None] - book[p]) ** 2).sum(axis=2) for p in range(parts)], axis=1)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in set(codes[:, p].tolist()):
                own = whole[codes[:, p] == e, p]
                book[p, e] = own.sum(axis=0) // len(own)
    codes, error = assign()
    return [bytes(c.tolist()) for c in codes], error.tolist(), book


def test_vector_codes(spark):
    rng = np.random.default_rng(5)
    good = [[float(x) for x in v] for v in np.concatenate([rng.normal(size=(700, 8)), np.repeat(rng.normal(size=(1, 8)), 300, axis=0), np.zeros((3, 8))])]
    odd = [None, [], [1.0, None] * 4, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.5, -0.25, 3.0]]
    rows = [(i, v, None if i % 3 else "x") for i, v in enumerate([*good, *odd])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").withColumns({"key": F.lit(1), "code": F.lit("y")}).repartition(4)
    found, books = vector_codes.compress(vectors, parts=4, entries=16, rounds=2)
    got = {r.vec_id: r for r in found.collect()}
    assert set(got) == {*range(len(good)), len(good) + 1, len(good) + 5}
    codes, error, book = plain_codes(good, 4, 16, 2)
    assert [(bytes(got[i].code), got[i].error) for i in range(len(good))] == list(zip(codes, error))
    assert all(got[i].label == (None if i % 3 else "x") for i in got)
    entries = {(r.part, r.entry): r.components for r in books.where("size = 8").collect()}
    assert entries == {(p, e): book[p, e].tolist() for p in range(4) for e in range(16)}
    assert got[len(good) + 5].error == 0 and sum((r.components for r in books.where("size = 3").orderBy("part").collect()), []) == [128, -64, 768]
    empty, none = vector_codes.compress(vectors.where("false"))
    assert empty.collect() == [] and none.collect() == []
