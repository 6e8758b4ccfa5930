"""Text matching and normalisation that behaves the same on every engine."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorecard.functions.numbers import trim_whitespace

# Upper- and lower-case ASCII letters; only these fold when case is ignored.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

_TO_LOWER = str.maketrans(ASCII_UPPER, ASCII_LOWER)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(col: Column | str) -> Column:
    """Lower-case ASCII letters only; accented and other letters stay as they are."""
    return F.translate(_col(col), ASCII_UPPER, ASCII_LOWER)


def contains_ignoring_ascii_case(col: Column | str, text: str) -> Column:
    """True when ``col`` contains ``text``, ignoring ASCII case; NULL for NULL."""
    return ascii_lower(col).contains(text.translate(_TO_LOWER))


def match_any(col: Column | str, texts: Iterable[str]) -> Column:
    """True when ``col`` contains any of ``texts``, ignoring ASCII case."""
    conditions = [contains_ignoring_ascii_case(col, t) for t in texts]
    if not conditions:
        raise ValueError("match_any needs at least one text")
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def equals_ignoring_case_and_space(col: Column | str, text: str) -> Column:
    """``col`` equals ``text`` after trimming white space and folding ASCII case."""
    wanted = text.strip(" \t\n\r\f\x0b").translate(_TO_LOWER)
    return ascii_lower(trim_whitespace(_col(col))) == F.lit(wanted)


def pad_zip(col: Column | str, width: int = 5) -> Column:
    """Restore leading zeros a ZIP code lost in a spreadsheet; longer codes stay whole."""
    c = _col(col)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def normalize_header(name: str) -> str:
    """Delivered header to column name: lower case, spaces to underscores."""
    return re.sub(r"\s+", "_", name.strip()).lower()
