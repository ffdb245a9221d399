"""Label-window jobs: what fold-1's labelled receipts say about themselves.

The label rows are the valid in-store lines received within fold 1's label
window; outcomes are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponflow.jobs.common import store_lines
from couponflow.operators import label_window as lw
from couponflow.plans.folds import FOLD_1


def label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid in-store lines received within fold 1's label window."""
    return FOLD_1.label_rows(store_lines(spark, tables_dir))


def label_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 20 label-window columns per fold-1 label row."""
    return lw.label_window_features(label_rows(spark, tables_dir))


def label_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: label rows, distinct coupons and distinct merchants."""
    return lw.label_user_counts(label_rows(spark, tables_dir))


def label_user_coupon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, coupon): label rows and their share of the user's coupon label rows."""
    return lw.label_user_coupon_counts(label_rows(spark, tables_dir))


def label_user_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, receipt day): label rows and distinct coupons."""
    return lw.label_user_day_counts(label_rows(spark, tables_dir))


def label_user_day_coupon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, receipt day, coupon): label rows, showing same-day repeats."""
    return lw.label_user_day_coupon_counts(label_rows(spark, tables_dir))


def label_user_merchant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (user, merchant): label rows and their share of the user's label rows."""
    return lw.label_user_merchant_counts(label_rows(spark, tables_dir))


def label_merchant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: distinct coupons and distinct customers among its label rows."""
    return lw.label_merchant_counts(label_rows(spark, tables_dir))


def label_merchant_coupon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (merchant, coupon): label rows."""
    return lw.label_merchant_coupon_counts(label_rows(spark, tables_dir))
