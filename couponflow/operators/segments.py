"""Row subsets of a prepared in-store history, as boolean Columns.

ALL     every line, ordinary purchases included
USED    has a purchase day (with or without a coupon)
UNUSED  has no purchase day
SENT    has a coupon
ORD     USED and not SENT (an ordinary purchase)
RED15   USED and SENT and redeemed within the label horizon
ORD15   ORD and labelled 1 (ordinary purchases have no receipt day, so empty in practice)

``n(S)`` counts the lines of a subset; ``ratio(a, b)`` divides and gives 0 when
the divisor is 0 or missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def USED() -> Column:
    """Lines with a purchase day."""
    return F.col("date_used").isNotNull()


def UNUSED() -> Column:
    """Lines without a purchase day."""
    return F.col("date_used").isNull()


def SENT() -> Column:
    """Lines with a coupon."""
    return F.col("coupon_id").isNotNull()


def ORD() -> Column:
    """Ordinary purchases: a purchase day and no coupon."""
    return USED() & ~SENT()


def RED15() -> Column:
    """Coupons redeemed within the label horizon."""
    return USED() & SENT() & (F.col("label") == 1)


def ORD15() -> Column:
    """Ordinary purchases labelled 1 (they need a receipt day, so rare)."""
    return ORD() & (F.col("label") == 1)


def n(cond: Column | None = None) -> Column:
    """Lines of a subset (all lines when ``cond`` is None)."""
    return F.count(F.lit(1)) if cond is None else F.count_if(cond)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; 0 when the divisor is 0 or missing."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
