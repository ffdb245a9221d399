"""Day handling for ``yyyyMMdd`` text as it arrives in the logs.

Text becomes a DATE only when it is exactly eight digits forming a real calendar
day; everything else (``"20160230"``, ``"2016-03-05"``, ``"null"``, ``""``) is
NULL.  The digit check keeps the parser from accepting longer year fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column) -> Column:
    """``yyyyMMdd`` text to DATE; malformed text gives NULL instead of an error."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def date_key(c: str | Column) -> Column:
    """DATE back to its ``yyyyMMdd`` integer form (NULL stays NULL)."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def iso_weekday(c: str | Column) -> Column:
    """Monday 1 to Sunday 7; a NULL day gives 3, the mid-week stand-in."""
    return F.coalesce(F.weekday(_col(c)) + 1, F.lit(3))


def day_of_month(c: str | Column) -> Column:
    """Day of month; a NULL day gives 0."""
    return F.coalesce(F.dayofmonth(_col(c)), F.lit(0))
