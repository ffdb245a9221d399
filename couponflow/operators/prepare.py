"""Per-line preparation of the logs: filled distance, calendar columns, outcomes.

Everything here is a narrow transformation (no shuffle) except the calendar
join, for which Spark chooses a strategy from the calendar's measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.functions.calendar import with_work_day
from couponflow.functions.dates import day_of_month, iso_weekday
from couponflow.functions.discount import (
    discount_is_threshold,
    discount_rate,
    discount_reduction,
    discount_threshold,
)
from couponflow.functions.flags import REDEMPTION_DAYS, label_within, use_day, used_flag

UNKNOWN_DISTANCE = 11


def fill_distance(df: DataFrame, value: int = UNKNOWN_DISTANCE) -> DataFrame:
    """Unknown distance becomes ``value`` (11, one step past the farthest bucket)."""
    return df.withColumn("distance", F.coalesce(F.col("distance"), F.lit(value)))


def column_mean(df: DataFrame, col: str, decimals: int = 1) -> float | None:
    """The mean of the non-NULL values of ``col``, rounded half to even.

    One global aggregate: every task sends a (sum, count) pair and a single
    number comes back to the driver.
    """
    return df.agg(F.bround(F.avg(F.col(col).cast("double")), decimals).alias("m")).first()["m"]


def impute_mean(df: DataFrame, col: str = "distance") -> DataFrame:
    """Unknown values become the column's mean over all lines, rounded to 1 place."""
    mean = column_mean(df, col)
    return df.withColumn(col, F.coalesce(F.col(col).cast("double"), F.lit(mean).cast("double")))


def with_calendar_columns(df: DataFrame, calendar: DataFrame, day_col: str = "date_received") -> DataFrame:
    """Add ``week`` (ISO weekday, 3 for NULL), ``month_day`` (0 for NULL), ``work_day``."""
    out = df.withColumn("week", iso_weekday(day_col)).withColumn("month_day", day_of_month(day_col))
    return with_work_day(out, calendar, day_col, "work_day")


def with_outcomes(df: DataFrame, days: int = REDEMPTION_DAYS) -> DataFrame:
    """Add ``used``, ``use_day`` and the ``label`` for a ``days`` horizon."""
    return (
        df.withColumn("used", used_flag())
        .withColumn("use_day", use_day())
        .withColumn("label", label_within(days))
    )


def with_discount_terms(df: DataFrame, col: str = "discount_rate") -> DataFrame:
    """Add the parsed ``rate``, ``is_threshold``, ``threshold`` and ``reduction`` of the discount text."""
    return (
        df.withColumn("rate", discount_rate(col))
        .withColumn("is_threshold", discount_is_threshold(col))
        .withColumn("threshold", discount_threshold(col))
        .withColumn("reduction", discount_reduction(col))
    )


def prepare_history(lines: DataFrame, days: int = REDEMPTION_DAYS) -> DataFrame:
    """Typed in-store lines to the history form every profile reads.

    Adds the filled distance, the parsed ``rate`` and the outcome columns.
    """
    return with_outcomes(fill_distance(lines), days).withColumn("rate", discount_rate("discount_rate"))


def discount_terms(texts: DataFrame, col: str = "discount_rate") -> DataFrame:
    """One row per distinct discount text (NULL included), parsed into its terms."""
    return with_discount_terms(texts.select(col).distinct(), col).select(
        col, "rate", "is_threshold", "threshold", "reduction"
    )


def prepare_logs(df: DataFrame, calendar: DataFrame, day_col: str = "date_received") -> DataFrame:
    """Per-line preparation of a log: filled distance, calendar columns of the receipt day and the rate."""
    out = fill_distance(df) if "distance" in df.columns else df
    out = with_calendar_columns(out, calendar, day_col)
    return out.withColumn("c_changed_rate", discount_rate("discount_rate")) if "discount_rate" in df.columns else out
