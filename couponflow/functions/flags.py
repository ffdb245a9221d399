"""Per-line outcome flags: used, days to redemption and the redemption label.

"Used" means the line has a purchase day, so an ordinary purchase without a
coupon counts as used.  The label has no lower bound: a purchase recorded
before its receipt day still counts as redeemed within the horizon.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REDEMPTION_DAYS = 15


def used_flag(date_used: str = "date_used") -> Column:
    """1 when there is a purchase day, else 0."""
    return F.col(date_used).isNotNull().cast("int")


def use_day(date_received: str = "date_received", date_used: str = "date_used") -> Column:
    """Days from receipt to purchase; 0 when unused; NULL for a purchase without a receipt day."""
    return F.when(F.col(date_used).isNull(), F.lit(0)).otherwise(
        F.datediff(F.col(date_used), F.col(date_received))
    )


def label_within(
    days: int = REDEMPTION_DAYS,
    date_received: str = "date_received",
    date_used: str = "date_used",
) -> Column:
    """1 when both days are present and purchase minus receipt is at most ``days``."""
    lag = F.datediff(F.col(date_used), F.col(date_received))
    return F.coalesce((lag <= days).cast("int"), F.lit(0))
