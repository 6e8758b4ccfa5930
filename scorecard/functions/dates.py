"""Reporting-period dates, delivered as ``MM/dd/yy`` or ``MM/dd/yyyy``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_DATE = r"^[0-9]{2}/[0-9]{2}/([0-9]{2}){1,2}\z"


def parse_period_date(col: Column | str) -> Column:
    """Parse ``07/01/17`` (year 2000 + yy) or ``07/01/2017``; anything else is NULL.

    The text is rearranged to ``yyyy-MM-dd`` and cast, which rejects
    impossible dates such as ``02/30/2017`` without a pattern parser.
    """
    c = F.col(col) if isinstance(col, str) else col
    year = F.when(F.length(c) == 8, F.concat(F.lit("20"), F.substring(c, 7, 2))).otherwise(F.substring(c, 7, 4))
    iso = F.concat_ws("-", year, F.substring(c, 1, 2), F.substring(c, 4, 2))
    return F.when(c.rlike(PERIOD_DATE), iso.try_cast("date"))
