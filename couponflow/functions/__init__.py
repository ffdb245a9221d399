"""Column expressions shared by every job: dates, discounts, flags, calendar."""

from couponflow.functions.dates import date_key, day_of_month, iso_weekday, parse_day
from couponflow.functions.discount import (
    discount_is_threshold,
    discount_rate,
    discount_reduction,
    discount_threshold,
)
from couponflow.functions.flags import label_within, use_day, used_flag

__all__ = [
    "parse_day",
    "date_key",
    "iso_weekday",
    "day_of_month",
    "discount_rate",
    "discount_is_threshold",
    "discount_threshold",
    "discount_reduction",
    "used_flag",
    "use_day",
    "label_within",
]
