"""Typing raw survey text, and row filters over survey tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.functions.dates import parse_period_date
from scorecard.functions.numbers import SENTINELS, parse_number
from scorecard.functions.text import match_any, pad_zip
from scorecard.schema import DATE_COLUMNS, RAW_COLUMNS, VALUE_TYPES


def clean_survey(raw: DataFrame, on_invalid: str = "null") -> DataFrame:
    """Type raw survey rows: one output row per input row, repeats kept.

    Value columns become numbers (sentinels, NaN and junk text become NULL,
    or 0 with ``on_invalid="zero"``), ZIP codes are padded to five digits,
    both period date styles are parsed, and every other column is copied
    unchanged. Columns other than the survey and delivery columns are kept
    as they are.
    """
    typed = {c: parse_number(c, kind, on_invalid) for c, kind in VALUE_TYPES.items()}
    typed["zip_code"] = pad_zip("zip_code")
    for c in DATE_COLUMNS:
        typed[c] = parse_period_date(c)
    present = {c: e for c, e in typed.items() if c in raw.columns}
    out = raw.withColumns(present)
    ordered = [c for c in RAW_COLUMNS if c in out.columns]
    return out.select(*ordered, *[c for c in out.columns if c not in ordered])


def is_available(col: str) -> F.Column:
    """The raw text is present and is not one of the sentinels (exact text)."""
    return F.col(col).isNotNull() & ~F.col(col).isin(*SENTINELS)


def positive_with_rate(clean: DataFrame) -> DataFrame:
    """Cleaned rows with a positive linear score and a known response rate."""
    return clean.filter(
        (F.col("linear_mean_value") > 0) & F.col("survey_response_rate_percent").isNotNull()
    )


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``cols``."""
    return df.dropna(subset=list(cols))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``cols``; NULL is a value of its own."""
    return df.select(*cols).distinct()


def matching_questions(df: DataFrame, texts: Sequence[str], col: str = "question") -> DataFrame:
    """Distinct non-null texts of ``col`` containing any of ``texts``, ignoring ASCII case."""
    return (
        df.select(F.col(col).alias("survey_question"))
        .filter(match_any("survey_question", texts))
        .distinct()
    )


def replace_with_empty(df: DataFrame, col: str, type_name: str = "double") -> DataFrame:
    """Drop ``col`` and add it again as an all-NULL column of ``type_name``."""
    return df.drop(col).withColumn(col, F.lit(None).cast(type_name))
