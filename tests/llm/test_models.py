"""The classifiers on held-out rows, and the neighbour search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecard.llm import language_id, nearest_neighbours, quality, toxicity
from scorecard.llm.samples import remainder

ODD = [None, "", "  ", "123 !!", "a " * 50_000]


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    """The generated documents of the next larger scale with their labels."""
    folder = small_dir.replace("sf0.001", "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return docs.join(labels, "doc_id").withColumn("held_out", remainder("doc_id", 4) == 0)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, score string")


def test_toxicity(labelled, odd):
    model = toxicity.fit_on(*[labelled.where("not held_out")] * 2)
    held = labelled.where("held_out")
    rows = held.select("toxic", toxicity.toxicity(held, model, F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == bool(r.toxic) for r in rows]) > 0.9
    assert all(0 <= r.s <= 1 for r in odd.select(toxicity.toxicity(odd, model, F.col("text")).alias("s")).collect())
    none = toxicity.fit_on(*[labelled.where("false")] * 2)
    assert all(0 <= r.s <= 1 for r in odd.select(toxicity.toxicity(odd, none, F.col("text")).alias("s")).collect())


def test_quality(labelled, odd):
    model = quality.fit_on(*[labelled.where("not held_out")] * 2)
    held = labelled.where("held_out")
    rows = held.select("quality", quality.quality(held, model, F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == bool(r.quality) for r in rows]) > 0.93
    none = quality.fit_on(*[labelled.where("false")] * 2)
    for m in (model, none):
        assert all(0 <= r.s <= 1 for r in odd.select(quality.quality(odd, m, F.col("text")).alias("s")).collect())


def test_language(labelled, odd):
    trees = language_id.fit_on(labelled.where("not held_out"))
    held = labelled.where("held_out")
    rows = held.select("lang", language_id.language(held, trees, F.col("text")).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang_pred for r in rows]) > 0.95
    assert [r.f.lang_pred for r in odd.orderBy("doc_id").select(language_id.language(odd, trees, F.col("text")).alias("f")).collect()][:4] == ["und"] * 4
    none = language_id.fit_on(labelled.where("false"))
    assert {r.f.lang_pred for r in odd.select(language_id.language(odd, none, F.col("text")).alias("f")).collect()} == {"und"}


def test_code_length_is_that_of_a_context_tree():
    """One language's code length of a word, worked out context by context."""
    words = "abab abba baab abc".split()
    trees = language_id.ContextTrees(["x"], [[" ".join(words)]])
    counts: dict[bytes, dict[int, int]] = {}
    for w in words:
        coded = f" {w} ".encode()
        for i in range(1, len(coded)):
            for k in range(min(i, language_id.ORDER) + 1):
                own = counts.setdefault(coded[i - k : i], {})
                own[coded[i]] = own.get(coded[i], 0) + 1

    def bits(context: bytes, byte: int) -> float:
        own = counts.get(context)
        shorter = (lambda: bits(context[1:], byte)) if context else (lambda: 8.0)
        if own is None:
            return shorter()
        total = sum(own.values()) + len(own)
        return np.log2(total / own[byte]) if byte in own else np.log2(total / len(own)) + shorter()

    for word in ["abab", "bca", "zab"]:
        coded = f" {word} ".encode()
        want = sum(bits(coded[max(0, i - language_id.ORDER) : i], coded[i]) for i in range(1, len(coded)))
        assert trees._words([word])[0, 0] == pytest.approx(want, rel=1e-5)


def test_neighbours(spark):
    rng = random.Random(2)
    vectors = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(600)]
    vectors += [vectors[0]] * 30 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score string")
    found = nearest_neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), k=10, block=7).collect()
    points = np.array(vectors[:630], np.float32).astype(float)
    hits = total = 0
    for query in range(0, 630, 20):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(630), distance))[:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and all(r.score == distance[r.vec_id] for r in own)
        hits, total = hits + len({r.vec_id for r in own} & set(best.tolist())), total + 10
    assert hits / total > 0.9 and len(found) == total
    few = rows.where("vec_id < 4")
    assert nearest_neighbours.nearest(few, few).count() == 12
    assert nearest_neighbours.nearest(rows.where("false"), rows).count() == 0


def test_language_learns_from_long_texts(spark):
    texts = [("en", "the cat sat on the mat and "), ("de", "der Hund lief durch den Wald und ")]
    known = spark.createDataFrame([(i, t * (2000 if x == "de" else 5), x) for i, (x, t) in enumerate(texts)], "doc_id long, text string, lang string")
    trees = language_id.fit_on(known)
    assert trees.languages == ["de", "en"]
    assert trees.predict(["der Wald und der Hund", "the mat and the cat"])[0] == ["de", "en"]


def test_toxicity_learns_from_long_texts(spark):
    rows = [(i, "you awful nasty fool " * 2000 if i % 2 else "what a lovely sunny day ", i % 2) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    bad, good = toxicity.fit_on(docs, docs).score(["awful nasty fool", "lovely sunny day"])
    assert bad > 0.5 > good


def test_neighbours_of_every_length(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8 if i % 2 else 5)]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours.nearest(vectors, vectors, k=3).collect()
    assert len(found) == 120 and all(r.query_id % 2 == r.vec_id % 2 for r in found)
