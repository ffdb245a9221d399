"""Typed ingest of the three logs, with quarantine of unusable lines.

Each job binds columns by name with a fixed schema, parses the ``yyyyMMdd``
days, writes the typed table and the quarantined lines as Parquet under a fresh
folder of the shared checkpoint root, and returns the typed table read back
from what was written.  Nothing but the quarantined lines is dropped: repeats
and copies are all kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.functions.dates import parse_day
from couponflow.plans.workspace import run_dir
from couponflow.sources import logs
from couponflow.sources.files import with_input_order


def _write_split(spark: SparkSession, typed: DataFrame, quarantine: DataFrame, out_dir: str) -> DataFrame:
    typed_path = os.path.join(out_dir, "typed")
    typed.write.mode("errorifexists").parquet(typed_path)
    quarantine.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(typed_path)


def ingest_store_receipts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """In-store log to a typed table; lines without a user go to quarantine."""
    raw = logs.read_table(spark, tables_dir, "store_receipts")
    typed = logs.typed_store_receipts(raw.where(raw.user_id.isNotNull()))
    out_dir = out_dir or run_dir(spark, "ingest_store_receipts")
    return _write_split(spark, typed, logs.store_quarantine(raw), out_dir)


def ingest_web_actions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Online log to a typed table; lines with an unknown action go to quarantine."""
    raw = logs.read_table(spark, tables_dir, "web_actions")
    out_dir = out_dir or run_dir(spark, "ingest_web_actions")
    return _write_split(spark, logs.typed_web_actions(raw), logs.web_quarantine(raw), out_dir)


def ingest_score_receipts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Receipts to score to a typed table; lines without user, coupon or valid day go to quarantine."""
    raw = logs.read_table(spark, tables_dir, "score_receipts")
    out_dir = out_dir or run_dir(spark, "ingest_score_receipts")
    return _write_split(spark, logs.typed_score_receipts(raw), logs.score_quarantine(raw), out_dir)


def ingest_csv_logs(spark: SparkSession, store_path: str, web_path: str, score_path: str) -> DataFrame:
    """The usable lines of all three logs, read from the platform's headered CSV files, as one typed table.

    ``log`` names a line's log (``store``, ``web`` or ``score``); columns that this log lacks are NULL.
    Coupon ids are text, since the online log holds words among them.  An empty cell is NULL.
    """
    store = logs.read_offline_log(spark, store_path)
    typed = {
        "store": logs.typed_store_receipts(store.where(store.user_id.isNotNull())),
        "web": logs.typed_web_actions(logs.read_online_log(spark, web_path)),
        "score": logs.typed_score_receipts(logs.read_scoring_set(spark, score_path)),
    }
    parts = [
        rows.select(F.lit(name).alias("log"), "*").withColumn("coupon_id", F.col("coupon_id").cast("string"))
        for name, rows in typed.items()
    ]
    lines = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    path = os.path.join(run_dir(spark, "ingest_csv_logs"), "typed")
    lines.write.parquet(path)
    return spark.read.parquet(path)


def platform_csv_import(spark: SparkSession, store_path: str, web_path: str, score_path: str) -> DataFrame:
    """Every data line with a user of the platform's three CSV files, typed, with its place in its file.

    ``line`` counts a file's data lines from 1 before any is set aside; the online log's lines have none.  Lines without
    a user and lines with a wrong number of fields are counted per log in the folder ``set_aside`` beside the table.
    """
    paths = {"store": store_path, "web": web_path, "score": score_path}
    readers = {"store": logs.read_offline_log, "web": logs.read_online_log, "score": logs.read_scoring_set}
    out, broken = None, None
    for name, path in paths.items():
        lines = readers[name](spark, path)
        has = lambda column, kind: F.col(column) if column in lines.columns else F.lit(None).cast(kind)
        typed = lines.select(
            F.lit(name).alias("log"), has("row_id", "bigint").alias("line"), "user_id", "merchant_id",
            F.col("coupon_id").cast("string").alias("coupon_id"), "discount_rate", has("distance", "int").alias("distance"),
            has("action", "int").alias("action"), parse_day("date_received").alias("date_received"),
            parse_day(has("date_used", "string")).alias("date_used"),
        )
        wrong = logs.broken_csv_lines(spark, path).select(F.lit(name).alias("log"), F.lit("fields").alias("problem"))
        out, broken = (typed, wrong) if out is None else (out.unionByName(typed), broken.unionByName(wrong))
    run = run_dir(spark, "platform_csv_import")
    userless = out.where("user_id is null").select("log", F.lit("user").alias("problem"))
    broken.unionByName(userless).groupBy("log", "problem").count().write.json(os.path.join(run, "set_aside"))
    out.where("user_id is not null").write.parquet(os.path.join(run, "typed"))
    return spark.read.parquet(os.path.join(run, "typed"))


DAMAGED_COLUMNS = ("user_id", "merchant_id", "coupon_id", "discount_rate", "distance", "date_received", "date_used")


def damaged_log_import(spark: SparkSession, path: str) -> DataFrame:
    """Every data line of an unquoted in-store CSV file: typed where it is sound, else with its ``problem`` and text.

    A line has the problem ``fields`` unless it has one field for each column, and ``number`` if a filled id or distance
    is not a whole number.  The file begins with a header line.  Sound lines are written as a typed table, the others are
    set aside and counted by problem, beside it.
    """
    text = with_input_order(spark.read.text(path), "line").where("line > 0")
    fields = F.split("value", ",", -1)
    cell = {c: F.nullif(F.get(fields, F.lit(i)), F.lit("")) for i, c in enumerate(DAMAGED_COLUMNS)}
    numbers = {"user_id": "bigint", "merchant_id": "bigint", "coupon_id": "bigint", "distance": "int"}
    whole = lambda c: cell[c].isNull() | (cell[c].rlike("^[+-]?[0-9]+$") & cell[c].try_cast(numbers[c]).isNotNull())
    sound = whole("user_id") & whole("merchant_id") & whole("coupon_id") & whole("distance")
    problem = F.when(F.size(fields) != len(DAMAGED_COLUMNS), "fields").when(~sound, "number")
    kept = lambda c: F.when(F.col("problem").isNull(), c)
    typed = {c: cell[c].try_cast(numbers[c]) if c in numbers else cell[c] for c in DAMAGED_COLUMNS}
    typed |= {c: parse_day(cell[c]) for c in ("date_received", "date_used")}
    lines = text.withColumn("problem", problem).select(
        "line", "problem", F.when(F.col("problem").isNotNull(), F.col("value")).alias("raw"), *[kept(typed[c]).alias(c) for c in DAMAGED_COLUMNS]
    )
    run = run_dir(spark, "damaged_log_import")
    lines.write.partitionBy("problem").parquet(os.path.join(run, "lines"))
    written = spark.read.schema(lines.schema).parquet(os.path.join(run, "lines"))
    written.where("problem is not null").groupBy("problem").count().write.json(os.path.join(run, "set_aside"))
    return written.select(*lines.columns)
