"""Discount text parsing.

A discount is text: ``"0.9"`` is a price multiplier, ``"100:10"`` means spend
100, save 10.  Text containing an ASCII ``':'`` is a threshold coupon split at
the first colon; white space around either number is ignored.  A side that is
not a number gives NULL, and so does a zero threshold for the rate.  A
full-width colon is not a colon, so such text is simply not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_DECIMALS = 5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Decimal digits with an optional sign, point and exponent; a cast alone would also take "10d" or "NaN".
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))


def discount_is_threshold(c: str | Column = "discount_rate") -> Column:
    """1 for ``a:b`` text, 0 otherwise (NULL text included)."""
    return F.coalesce(F.instr(_col(c), ":") > 0, F.lit(False)).cast("int")


def _threshold_side(c: Column) -> Column:
    return _number(F.substring_index(c, ":", 1))


def _reduction_side(c: Column) -> Column:
    return _number(F.substr(c, F.instr(c, ":") + 1))


def discount_threshold(c: str | Column = "discount_rate") -> Column:
    """The ``a`` of ``a:b`` as a double (NULL when not a number); 0 otherwise."""
    c = _col(c)
    return F.when(discount_is_threshold(c) == 1, _threshold_side(c)).otherwise(F.lit(0.0))


def discount_reduction(c: str | Column = "discount_rate") -> Column:
    """The ``b`` of ``a:b`` as a double (NULL when not a number); 0 otherwise."""
    c = _col(c)
    return F.when(discount_is_threshold(c) == 1, _reduction_side(c)).otherwise(F.lit(0.0))


def discount_rate(c: str | Column = "discount_rate") -> Column:
    """Price multiplier: ``1 - b/a`` for ``a:b``, the number itself otherwise.

    Rounded to 5 decimals, half to even.  NULL for NULL or non-numeric text and
    for a zero threshold.  Every caller derives the rate with this one
    expression, so the value is safe to use as a join key.
    """
    c = _col(c)
    raw = F.when(
        discount_is_threshold(c) == 1,
        F.lit(1.0) - F.try_divide(_reduction_side(c), _threshold_side(c)),
    ).otherwise(_number(c))
    return F.bround(raw, RATE_DECIMALS)
