"""Turning delivered text into numbers, and rounding ratios exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two missing-value markers delivered in survey value columns.
SENTINELS = ("Not Applicable", "Not Available")

# ASCII white space removed before a value is parsed.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"
WHITESPACE_CHARS = " \t\n\r\f\x0b"

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A whole number, allowing a fraction made only of zeros ("12", "12.0").
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"

# Exact decimal type that survey values are summed in.
VALUE_DECIMAL = "decimal(20,6)"
WEIGHT_DECIMAL = "decimal(19,0)"


def trim_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (tabs and newlines too)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def parse_number(col: Column | str, kind: str = "double", on_invalid: str = "null") -> Column:
    """Parse survey text as a number.

    Sentinels, ``NaN`` and any text that is not a plain decimal number (after
    trimming white space) give NULL. Integral kinds (``int``, ``bigint``)
    accept whole numbers only. ``on_invalid="zero"`` turns every missing or
    unparsable value into 0, as spreadsheets and some SQL engines do.
    """
    if on_invalid not in ("null", "zero"):
        raise ValueError("on_invalid must be 'null' or 'zero'")
    text = trim_whitespace(col)
    # Most missing values are sentinels, which a plain comparison finds sooner than a pattern.
    delivered = ~(F.col(col) if isinstance(col, str) else col).cast("string").isin(*SENTINELS)
    if kind == "double":
        value = F.when(delivered & text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    elif kind in ("int", "bigint"):
        digits = F.substring_index(text, ".", 1)
        value = F.when(delivered & text.rlike(WHOLE_PATTERN), digits.try_cast(kind))
    else:
        raise ValueError(f"unsupported kind {kind!r}")
    if on_invalid == "zero":
        value = F.coalesce(value, F.lit(0).cast(kind))
    return value


def as_value_decimal(col: Column | str) -> Column:
    """A survey value as an exact decimal, so that sums carry no binary error.

    A value of more than 14 whole digits can't be a survey result and gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(VALUE_DECIMAL)


def ratio_rounded_units(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` in units of ``10**-places``, rounded half away from zero, exactly.

    ``num`` and ``den`` must be exact (integral or decimal) columns. The result
    is a bigint count of units, NULL when ``den`` is zero or NULL. Working in
    whole units with integral division avoids binary ties such as
    ``round(1.005, 2)``.
    """
    scale = 10**places
    a = F.abs(num).cast("decimal(38,6)")
    b = F.abs(den).cast("decimal(38,6)")
    # floor((2 * scale * a + b) / (2 * b)) is round-half-up of scale * a / b.
    quotient = F.call_function("div", a * F.lit(2 * scale) + b, b * F.lit(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    return F.when(b != 0, signed)


def units_to_value(units: Column, places: int = 2) -> Column:
    """Convert whole units of ``10**-places`` back to a double."""
    return units.cast("double") / F.lit(float(10**places))


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double."""
    return units_to_value(ratio_rounded_units(num, den, places), places)


def value_to_units(value: Column | str, places: int = 2) -> Column:
    """Recover the whole units of a double that was rounded to ``places`` decimals."""
    c = F.col(value) if isinstance(value, str) else value
    return F.round(c * F.lit(float(10**places))).cast("bigint")
