"""Column expressions used across the scorecard jobs."""

from scorecard.functions.dates import parse_period_date
from scorecard.functions.numbers import (
    SENTINELS,
    parse_number,
    ratio_rounded_units,
    round_ratio,
    trim_whitespace,
    units_to_value,
    value_to_units,
)
from scorecard.functions.text import (
    ascii_lower,
    contains_ignoring_ascii_case,
    equals_ignoring_case_and_space,
    match_any,
    normalize_header,
    pad_zip,
)

__all__ = [
    "SENTINELS",
    "ascii_lower",
    "contains_ignoring_ascii_case",
    "equals_ignoring_case_and_space",
    "match_any",
    "normalize_header",
    "pad_zip",
    "parse_number",
    "parse_period_date",
    "ratio_rounded_units",
    "round_ratio",
    "trim_whitespace",
    "units_to_value",
    "value_to_units",
]
