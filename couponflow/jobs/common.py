"""Inputs shared by the jobs: typed logs and the prepared in-store history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponflow.operators.prepare import prepare_history
from couponflow.sources import logs


def store_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-store lines with a user, days parsed (malformed days are NULL)."""
    return logs.store_lines(spark, tables_dir)


def store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid in-store line with filled distance, outcomes and parsed rate."""
    return prepare_history(store_lines(spark, tables_dir))


def web_lines_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every online line, copies and unknown action codes included, days parsed."""
    raw = logs.read_table(spark, tables_dir, "web_actions")
    return logs.parse_web_days(raw)


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar of exceptions to a Monday-to-Friday working week."""
    return logs.calendar(spark, tables_dir)
