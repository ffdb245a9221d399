"""Online funnel and cross-channel totals over the whole logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponflow.jobs.common import store_lines, web_lines_all
from couponflow.operators import online as on


def online_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: the online funnel over every online line, copies included."""
    return on.online_profile(web_lines_all(spark, tables_dir))


def cross_channel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: coupons received, used and unused, in-store and online added together."""
    return on.cross_channel_totals(web_lines_all(spark, tables_dir), store_lines(spark, tables_dir))
