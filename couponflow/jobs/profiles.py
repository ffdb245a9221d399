"""Behaviour profiles over the whole in-store log: user, coupon, merchant and daily grains.

Every job reads all valid in-store lines (a user present), repeats counted, and
returns one row per key.  The heavy lifting is in :mod:`couponflow.operators.profiles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponflow.jobs.common import store_history
from couponflow.operators import profiles as pr
from couponflow.operators.approx import merchant_user_reach, user_distance_median


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 37 behaviour columns per user."""
    return pr.user_profile(store_history(spark, tables_dir))


def user_redemption_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: lines, purchases, unused lines, ordinary purchases and 15-day redemptions, with their ratios."""
    return pr.user_redemption_counts(store_history(spark, tables_dir))


def user_redemption_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: largest, smallest, mean and median days from receipt to purchase."""
    return pr.user_redemption_lag(store_history(spark, tables_dir))


def user_distance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: median distance of all lines; range and mean distance of purchase lines."""
    return pr.user_distance_stats(store_history(spark, tables_dir))


def user_discount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: mean rate over purchase lines, and the range and mean of their known rates."""
    return pr.user_discount_stats(store_history(spark, tables_dir))


def user_merchant_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: distinct merchants visited, bought at and received coupons from, with ratios."""
    return pr.user_merchant_breadth(store_history(spark, tables_dir))


def user_purchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: first-to-last purchase span divided by the number of purchases; 0 for two or fewer."""
    return pr.user_purchase_gap(store_history(spark, tables_dir))


def user_merchant_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, merchant): lines, purchases, unused lines, and their shares of the user's and merchant's totals."""
    return pr.user_merchant_profile(store_history(spark, tables_dir))


def user_coupon_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, coupon): receipts, purchases and the purchase share."""
    return pr.user_coupon_profile(store_history(spark, tables_dir))


def user_discount_text_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, discount text as written): purchase and unused lines."""
    return pr.user_discount_text_counts(store_history(spark, tables_dir))


def user_rate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, parsed rate): purchase and unused lines; texts with equal rates share a key."""
    return pr.user_rate_counts(store_history(spark, tables_dir))


def coupon_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coupon: distinct issue days, purchases, unused receipts, mean lag and median purchase distance."""
    return pr.coupon_profile(store_history(spark, tables_dir))


def coupon_discount_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (coupon, discount text): receipts, purchases, unused receipts and the purchase share."""
    return pr.coupon_discount_profile(store_history(spark, tables_dir))


def merchant_coupon_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (merchant, coupon): coupon receipts."""
    return pr.merchant_coupon_issues(store_history(spark, tables_dir))


def merchant_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 18 merchant columns."""
    return pr.merchant_profile(store_history(spark, tables_dir))


def merchant_redemption_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: lines, purchases, unused lines, buying customers and mean lag of coupon lines."""
    return pr.merchant_redemption_counts(store_history(spark, tables_dir))


def merchant_coupon_variety(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: distinct coupon kinds issued and bought; no coupon counts as one more kind."""
    return pr.merchant_coupon_variety(store_history(spark, tables_dir))


def merchant_discount_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: range and mean of discount rates and of customer distances."""
    return pr.merchant_discount_distance(store_history(spark, tables_dir))


def coupon_daily_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (coupon, receipt day): coupon receipts."""
    return pr.coupon_daily_issues(store_history(spark, tables_dir))


def merchant_daily_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (merchant, receipt day): coupon receipts and distinct receiving customers."""
    return pr.merchant_daily_issues(store_history(spark, tables_dir))


def user_merchant_daily_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, merchant, receipt day): coupon receipts."""
    return pr.user_merchant_daily_issues(store_history(spark, tables_dir))


def user_daily_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, receipt day): lines received that day."""
    return pr.user_daily_receipts(store_history(spark, tables_dir))


def user_coupon_daily_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, coupon, receipt day): receipts of that coupon that day."""
    return pr.user_coupon_daily_receipts(store_history(spark, tables_dir))


def merchant_user_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: estimated distinct customers and distinct buying customers."""
    return merchant_user_reach(store_history(spark, tables_dir))


def user_distance_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: an approximate median distance with bounded rank error."""
    return user_distance_median(store_history(spark, tables_dir))
