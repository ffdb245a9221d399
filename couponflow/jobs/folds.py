"""Fold jobs: history membership, labelled rows, leak audit and the one-feature slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.functions.flags import label_within
from couponflow.jobs.common import store_lines
from couponflow.operators.prepare import prepare_history
from couponflow.operators.segments import RED15, SENT, n, ratio
from couponflow.plans import folds


def fold_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (fold, line) for the histories of the two training folds and the scoring fold."""
    return folds.fold_history_rows(store_lines(spark, tables_dir))


def fold_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled receipts of both training folds."""
    return folds.fold_label_rows(store_lines(spark, tables_dir))


def fold_leak_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training fold: history rows, label rows, positives and rows in both."""
    return folds.fold_leak_audit(store_lines(spark, tables_dir))


def redemption_share(history: DataFrame) -> DataFrame:
    """Per user: share of history coupon lines redeemed within the horizon (``ratio15``)."""
    return history.groupBy("user_id").agg(ratio(n(RED15()), n(SENT())).alias("ratio15"))


def redemption_share_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fold-1 receipt with its label and its user's fold-1 history redemption share."""
    lines = store_lines(spark, tables_dir)
    share = redemption_share(folds.FOLD_1.history(prepare_history(lines)))
    rows = folds.FOLD_1.label_rows(lines).select(
        "row_id", "user_id", "coupon_id", "date_received", label_within().alias("label")
    )
    return rows.join(share, "user_id", "left").select(
        "row_id", "user_id", "coupon_id", "date_received", "label",
        F.coalesce(F.col("ratio15"), F.lit(0.0)).alias("ratio15"),
    )
