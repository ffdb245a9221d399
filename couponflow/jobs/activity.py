"""Jobs on recent behaviour: what customers did online before a receipt, and how busy merchants were before each week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.jobs.common import store_lines, web_lines_all
from couponflow.jobs.monitoring import coupon_receipts
from couponflow.operators import activity
from couponflow.sources import logs

FIRST_WEEK, WEEKS, WINDOW_DAYS = date(2016, 4, 4), 13, 90


def receipt_online_lead_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coupon receipt, past or still to score, with its customer's online actions of the 15 days before it."""
    receipts = [
        lines.select(F.lit(log).alias("log"), "row_id", "user_id", "date_received")
        for log, lines in (("store", coupon_receipts(spark, tables_dir)), ("score", logs.score_lines(spark, tables_dir)))
    ]
    found = activity.online_lead_up(receipts[0].unionByName(receipts[1]), web_lines_all(spark, tables_dir))
    return found.select("log", "row_id", *activity.LEAD_UP_COLUMNS)


def merchant_rolling_activity(
    spark: SparkSession, tables_dir: str, first: date = FIRST_WEEK, weeks: int = WEEKS, days: int = WINDOW_DAYS
) -> DataFrame:
    """Per week and merchant, coupon receipts, purchases and distinct coupons, customers and buyers of the days before."""
    return activity.rolling_activity(store_lines(spark, tables_dir), first, weeks, days)
