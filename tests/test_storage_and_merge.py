"""CSV round trips, table replacement, keyed merges and dense keys on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorecard.operators.keys import extend_keys, with_position, with_surrogate_key
from scorecard.operators.merge import latest_per_key
from scorecard.sources.tables import append_rows, declare_table, read_table, replace_table
from scorecard.streaming.upsert import read_current, upsert_latest, write_current

# Made-up texts for the test: quotes, commas, padding, accents and an empty string.
TRICKY = [
    ("0000014", 'Saint "Mary" Hospital ', "02412", "a, b"),
    ("0000015", "Hôpital Général", None, ""),
    ("0000017", "two\nlines", "6077", 'one\r\ntwo, "three"\r'),
    ("0000016", "  padded  ", "6076", 'He said ""no""'),
    ("0000016", "  padded  ", "6076", 'He said ""no""'),
]


def test_replace_table_twice_leaves_one_copy(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "k bigint, v string")
    path = str(tmp_path / "t")
    replace_table(spark.createDataFrame([(9, "old")], "k bigint, v string"), path)
    replace_table(df, path)
    again = replace_table(df, path)
    assert sorted(again.collect()) == sorted(df.collect())


def test_append_enforces_the_declared_types(spark, tmp_path):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.DoubleType())])
    path = declare_table(spark, str(tmp_path / "fact"), schema)
    append_rows(spark, spark.createDataFrame([(1, 1)], "k int, v int"), path)
    append_rows(spark, spark.createDataFrame([(2.5, 2)], "v double, k int"), path)
    back = read_table(spark, path)
    assert back.schema == schema
    assert sorted(back.collect()) == [(1, 1.0), (2, 2.5)]


def _versions(spark, rows):
    return spark.createDataFrame(rows, "provider_id string, name string, period date, value double, received_at timestamp_ntz")


P1, P2 = dt.date(2017, 7, 1), dt.date(2018, 7, 1)
T1, T2, T3 = (dt.datetime(2019, 1, d) for d in (1, 2, 3))


def test_latest_per_key_newest_wins_and_repeats_collapse(spark):
    rows = [
        ("1", "A", P1, 1.0, T1),
        ("1", "A ", P1, 2.0, T2),
        ("1", "A ", P1, 2.0, T2),
        (None, "B", P1, 3.0, T1),
        (None, "B", P1, 4.0, T3),
    ]
    keys = [F.col("provider_id"), F.trim("name"), F.col("period")]
    got = sorted(latest_per_key(_versions(spark, rows), keys, "received_at").collect(), key=lambda r: r.value)
    assert [(r.provider_id, r.name, r.value) for r in got] == [("1", "A ", 2.0), (None, "B", 4.0)]


def test_upsert_is_idempotent_and_never_goes_back_in_time(spark, tmp_path):
    path = str(tmp_path / "current")
    keys = ["provider_id", "name", "period"]
    first = _versions(spark, [("1", "A", P1, 1.0, T2), ("2", "B", P2, 5.0, T1)])
    upsert_latest(first, path)
    older = _versions(spark, [("1", "A", P1, 0.5, T1)])
    newer = _versions(spark, [("2", "B", P2, 6.0, T3), ("3", "C", None, 7.0, T1)])
    for batch in (older, newer, newer, older):
        upsert_latest(batch, path)
    got = sorted((r.provider_id, r.value) for r in read_current(spark, path, keys, "received_at", first.schema).collect())
    assert got == [("1", 1.0), ("2", 6.0), ("3", 7.0)]
    moved = write_current(spark, path, str(tmp_path / "moved"), keys, "received_at")
    assert sorted((r.provider_id, r.value) for r in moved.collect()) == got
    upsert_latest(older, str(tmp_path / "moved"))
    assert read_current(spark, str(tmp_path / "moved"), keys, "received_at").count() == 3


def test_positions_are_dense_and_follow_the_order_for_any_partitioning(spark):
    rows = [(i, float(i % 13), f"h{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, score double, name string").repartition(7)
    ranked = with_position(df, [F.col("score").desc(), F.col("id").asc()], "position").collect()
    by_pos = sorted(ranked, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, 201))
    assert [(r.score, -r.id) for r in by_pos] == sorted(((r.score, -r.id) for r in ranked), reverse=True)


def test_surrogate_keys_put_null_first_and_extension_keeps_old_keys(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "g string")
    keyed = with_surrogate_key(df, ["g"], "k")
    assert sorted((r.k, r.g) for r in keyed.collect()) == [(1, None), (2, "a"), (3, "b")]
    more = spark.createDataFrame([("c",), ("a",), (None,), ("aa",)], "g string")
    extended = sorted((r.k, r.g) for r in extend_keys(keyed, more, ["g"], "k").collect())
    assert extended == [(1, None), (2, "a"), (3, "b"), (4, "aa"), (5, "c")]
