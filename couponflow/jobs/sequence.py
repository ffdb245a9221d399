"""Receipt-sequence jobs over every coupon receipt of the in-store log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.jobs.common import store_lines
from couponflow.operators import sequence as sq


def _receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sq.receipts(store_lines(spark, tables_dir)).select("row_id", "user_id", "coupon_id", "date_received")


def sequence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 13 sequence columns per coupon receipt."""
    return sq.sequence_features(_receipts(spark, tables_dir)).select(
        "row_id", "user_id", "coupon_id", "date_received", *sq.SEQUENCE_COLUMNS
    )


def receipt_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon receipt: the user's receipts before and after it, and first and last flags."""
    return sq.receipt_position(_receipts(spark, tables_dir)).select(
        "row_id", "user_id", "front_get", "back_get", "first", "last"
    )


def receipt_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon receipt: days since the user's previous receipt and until the next one."""
    return sq.receipt_gaps(_receipts(spark, tables_dir)).select("row_id", "front_time", "back_time")


def adjacent_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon receipt: whether its neighbours repeat its coupon, on the same day or another."""
    return sq.adjacent_repeats(_receipts(spark, tables_dir)).select("row_id", "same_day", "same_cou")


def coupon_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon receipt: the same user's receipts of the same coupon before and after it."""
    return sq.coupon_position(_receipts(spark, tables_dir)).select("row_id", "front_same", "back_same")


def coupon_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon receipt: days to the same user's previous (<= 0) and next (>= 0) receipt of the coupon."""
    return sq.coupon_gaps(_receipts(spark, tables_dir)).select(
        "row_id", "front_day_get_same", "back_day_get_same"
    )


def mean_receipt_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon receipt: the user's receipt-day span divided by the user's receipt count."""
    return sq.mean_receipt_gap(_receipts(spark, tables_dir)).select("row_id", "user_id", "avg_get_day")


def guarded_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase: days since the user's previous purchase; 0 for users with two or fewer."""
    purchases = store_lines(spark, tables_dir).where(F.col("date_used").isNotNull())
    return sq.guarded_gaps(purchases.select("row_id", "user_id", "date_used")).select("row_id", "user_id", "gap")
