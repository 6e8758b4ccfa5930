"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scorecard.functions.dates import parse_period_date
from scorecard.functions.numbers import parse_number, round_ratio
from scorecard.functions.text import (
    contains_ignoring_ascii_case,
    equals_ignoring_case_and_space,
    normalize_header,
    pad_zip,
)


def _one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_parse_number_sentinels_junk_and_whitespace(spark):
    texts = ["42", " 7 ", "\t3.5\n", "Not Available", "Not Applicable", "not available", "N/A", "NaN", "", None, "1e3", "-2", ".5", "5."]
    rows = _one_column(spark, texts).select(parse_number("v", "double").alias("d")).collect()
    got = [r.d for r in rows]
    assert got == [42.0, 7.0, 3.5, None, None, None, None, None, None, None, None, -2.0, 0.5, 5.0]


def test_parse_number_whole_kinds_reject_fractions(spark):
    texts = ["12", "12.0", "12.5", "Not Available", " 0012 "]
    rows = _one_column(spark, texts).select(parse_number("v", "bigint").alias("n")).collect()
    assert [r.n for r in rows] == [12, 12, None, None, 12]


def test_parse_number_zero_mode_never_leaves_nulls(spark):
    texts = ["Not Available", "N/A", None, "4"]
    rows = _one_column(spark, texts).select(parse_number("v", "double", on_invalid="zero").alias("d")).collect()
    assert [r.d for r in rows] == [0.0, 0.0, 0.0, 4.0]


def test_period_dates_both_styles(spark):
    texts = ["07/01/17", "07/01/2017", "06/30/19", "13/01/2017", "7/1/2017", "2017-07-01", None]
    rows = _one_column(spark, texts).select(parse_period_date("v").alias("d")).collect()
    assert [r.d for r in rows] == [
        dt.date(2017, 7, 1),
        dt.date(2017, 7, 1),
        dt.date(2019, 6, 30),
        None,
        None,
        None,
        None,
    ]


def test_period_dates_are_matched_once(spark, capsys):
    rows = _one_column(spark, ["07/01/17\n", "07/01/201", "07/01/020177"]).select(parse_period_date("v").alias("d"))
    assert [r.d for r in rows.collect()] == [None, None, None]
    capsys.readouterr()
    _one_column(spark, ["07/01/17"]).select(parse_period_date("v").alias("d")).explain()
    assert capsys.readouterr().out.count("RLIKE") == 1


def test_pad_zip_restores_leading_zeros_only(spark):
    rows = _one_column(spark, ["2412", "02412", "6076", "123456", None, "501"]).select(pad_zip("v").alias("z")).collect()
    assert [r.z for r in rows] == ["02412", "02412", "06076", "123456", None, "00501"]


@pytest.mark.parametrize(
    "num, den, expected",
    [
        (Decimal("1.005"), 1, 1.01),
        (Decimal("2.675"), 1, 2.68),
        (Decimal("-1.005"), 1, -1.01),
        (Decimal("1"), 3, 0.33),
        (Decimal("2"), 3, 0.67),
        (Decimal("0"), 5, 0.0),
        (Decimal("5"), 0, None),
    ],
)
def test_round_ratio_is_exact_half_away_from_zero(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n decimal(20,6), d bigint")
    got = df.select(round_ratio(F.col("n"), F.col("d")).alias("r")).first().r
    assert got == expected


def test_ascii_case_folding_leaves_accents_alone(spark):
    df = _one_column(spark, ["NURSE COMMUNICATION - LINEAR MEAN SCORE", "Écoute", "écoute", None])
    rows = df.select(
        contains_ignoring_ascii_case("v", "linear mean").alias("lin"),
        equals_ignoring_case_and_space("v", " écoute ").alias("eq"),
    ).collect()
    assert [r.lin for r in rows] == [True, False, False, None]
    assert [r.eq for r in rows] == [False, False, True, None]


def test_normalize_header():
    assert normalize_header("Patient Survey Star Rating Footnote") == "patient_survey_star_rating_footnote"
    assert normalize_header("ZIP Code") == "zip_code"
    assert normalize_header(" Provider  ID ") == "provider_id"


def test_period_dates_reject_impossible_days(spark):
    texts = ["02/30/2017", "02/29/16", "02/29/17", "00/10/2017", "12/31/99"]
    rows = _one_column(spark, texts).select(parse_period_date("v").alias("d")).collect()
    assert [r.d for r in rows] == [None, dt.date(2016, 2, 29), None, None, dt.date(2099, 12, 31)]


def test_a_huge_number_is_left_out_of_means(spark):
    from scorecard.operators.reports import plain_mean, weighted_mean

    rows = spark.createDataFrame([("x", 1e300, 5), ("x", 2.0, 5), ("x", 3.0, 9_000_000_000_000_000_000)], "g string, v double, w long")
    assert plain_mean(rows, ["g"], "v").collect() == [("x", 2.5)]
    assert weighted_mean(rows, ["g"], "v", "w").collect() == [("x", 3.0)]
