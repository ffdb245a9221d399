"""Per-line jobs: calendar columns, discount terms, outcomes and distance imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponflow.functions.dates import date_key, parse_day
from couponflow.jobs.common import calendar, store_lines
from couponflow.operators.prepare import (
    discount_terms as parse_discount_terms,
    fill_distance,
    impute_mean,
    with_calendar_columns,
    with_outcomes,
)
from couponflow.sources import logs


def prepare_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid in-store line with filled distance and its receipt day's calendar columns."""
    lines = fill_distance(store_lines(spark, tables_dir))
    out = with_calendar_columns(lines, calendar(spark, tables_dir), "date_received")
    return out.select("row_id", "date_received", "distance", "week", "month_day", "work_day")


def prepare_score_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every receipt awaiting a score, with filled distance, calendar columns and its day key."""
    raw = logs.read_table(spark, tables_dir, "score_receipts")
    lines = fill_distance(raw.withColumn("date_received", parse_day("date_received")))
    out = with_calendar_columns(lines, calendar(spark, tables_dir), "date_received")
    return out.select(
        "row_id", "distance", "week", "month_day", "work_day", date_key("date_received").alias("date_out")
    )


def discount_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct discount text of the in-store and scoring logs, parsed into its terms."""
    texts = (
        logs.read_table(spark, tables_dir, "store_receipts")
        .select("discount_rate")
        .unionByName(logs.read_table(spark, tables_dir, "score_receipts").select("discount_rate"))
    )
    return parse_discount_terms(texts)


def impute_mean_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown distances become the log's mean distance, rounded to one decimal."""
    return impute_mean(store_lines(spark, tables_dir), "distance").select("row_id", "distance")


def redemption_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid in-store line: used flag, days to redemption and the 15-day label."""
    return with_outcomes(store_lines(spark, tables_dir)).select("row_id", "used", "use_day", "label")
