"""Readers for the activity logs and their typed, quarantined forms.

Every reader passes a fixed schema, so Parquet and CSV columns are bound by name.
The ``typed_*`` functions turn raw lines into typed rows and split off the lines
that cannot be used (quarantine); nothing else is dropped, repeats included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from couponflow.functions.dates import parse_day
from couponflow.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table's Parquet file."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its fixed schema, binding columns by name."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


# Names that the platform's files give to columns, where these differ by more than case.
HEADERS = {"date": "date_used"}


def csv_text(spark: SparkSession, path: str, headers: dict[str, str] = HEADERS) -> DataFrame:
    """A headered CSV file as text, columns named in lower case after ``headers`` has renamed them.

    ``_broken`` holds the whole line where it has more or fewer fields than the header, else NULL.
    """
    names = spark.read.option("header", True).csv(path).columns
    named = [headers.get(c.strip().lower(), c.strip().lower()) for c in names]
    schema = StructType([StructField(c, StringType()) for c in [*named, "_broken"]])
    # Pruned columns would not be counted.
    options = {"header": True, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken", "columnPruning": False}
    text = spark.read.schema(schema).options(**options).csv(path)
    # Spark refuses a scan for broken lines alone, so another column takes part; no line ends in a line break.
    return text.withColumn("_broken", F.nullif("_broken", F.concat(F.col(named[0]), F.lit("\n"))))


def broken_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line`` (from 1, among all data lines) and ``text`` of the lines that :func:`read_log_csv` sets aside."""
    from couponflow.sources.files import with_input_order

    lines = with_input_order(csv_text(spark, path), "_line").where("_broken is not null")
    return lines.select((F.col("_line") + 1).alias("line"), F.col("_broken").alias("text"))


def read_log_csv(spark: SparkSession, path: str, schema, headers: dict[str, str] = HEADERS) -> DataFrame:
    """Headered CSV log: every column read as text, then cast by name.

    Header names match in any case, after ``headers`` has renamed them.  A missing column is an error; only ``row_id``
    may be absent, and is then the line's position, from 1, among all data lines.  Lines with more or fewer fields than
    the header are set aside (:func:`broken_csv_lines`).

    Reading as text first keeps a stray ``"12.0"`` or blank cell from failing
    the scan; ids go through DECIMAL so ``"12.0"`` still becomes 12.
    """
    from couponflow.sources.files import with_input_order

    text = csv_text(spark, path, headers)
    present = set(text.columns)
    missing = set(schema.fieldNames()) - present - {"row_id"}
    if missing:
        raise ValueError(f"{path} has no column for {', '.join(sorted(missing))}")
    if "row_id" in schema.fieldNames():
        text = with_input_order(text, "_line")
    cols = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in present else F.lit(None)
        kind = field.dataType.simpleString()
        if kind in ("bigint", "int"):
            c = c.try_cast("decimal(38,6)").try_cast(kind)
        elif kind != "string":
            c = c.try_cast(kind)
        cols.append((F.coalesce(c, F.col("_line") + 1) if field.name == "row_id" else c).alias(field.name))
    return text.where("_broken is null").select(*cols)


def read_offline_log(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV of in-store lines, bound by name; lines without an id are numbered by position."""
    return read_log_csv(spark, path, schemas.STORE_RECEIPTS_RAW)


def read_online_log(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV of online lines, bound by name (the log has no line id)."""
    return read_log_csv(spark, path, schemas.WEB_ACTIONS_RAW)


def read_scoring_set(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV of receipts to score, bound by name; lines without an id are numbered by position."""
    return read_log_csv(spark, path, schemas.SCORE_RECEIPTS_RAW)


def read_feature_tables(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Prebuilt feature tables (Parquet), unioned by column name; a column missing from one is NULL there."""
    tables = [spark.read.parquet(p) for p in paths]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------- store receipts


def typed_store_receipts(raw: DataFrame) -> DataFrame:
    """All raw in-store lines, with ``yyyyMMdd`` days parsed (malformed -> NULL)."""
    return raw.select(
        "row_id",
        "user_id",
        "merchant_id",
        "coupon_id",
        "discount_rate",
        "distance",
        parse_day("date_received").alias("date_received"),
        parse_day("date_used").alias("date_used"),
    )


def store_quarantine(raw: DataFrame) -> DataFrame:
    """In-store lines without a user: they describe no customer and are set aside."""
    return raw.where(F.col("user_id").isNull())


def store_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid in-store lines (user present), typed; the input of every in-store job."""
    raw = read_table(spark, tables_dir, "store_receipts")
    return typed_store_receipts(raw.where(F.col("user_id").isNotNull()))


# ---------------------------------------------------------------- web actions

KNOWN_ACTIONS = (0, 1, 2)


def _known_action() -> F.Column:
    return F.coalesce(F.col("action").isin(*KNOWN_ACTIONS), F.lit(False))


def parse_web_days(raw: DataFrame) -> DataFrame:
    """Online lines with their ``yyyyMMdd`` days parsed (malformed -> NULL)."""
    return raw.select(
        "user_id",
        "merchant_id",
        "action",
        "coupon_id",
        "discount_rate",
        parse_day("date_received").alias("date_received"),
        parse_day("date_used").alias("date_used"),
    )


def typed_web_actions(raw: DataFrame) -> DataFrame:
    """Online lines with a known action code, days parsed; copies are kept."""
    return parse_web_days(raw.where(_known_action()))


def web_quarantine(raw: DataFrame) -> DataFrame:
    """Online lines whose action is NULL or not a known code."""
    return raw.where(~_known_action())


def web_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed online lines with a known action."""
    return typed_web_actions(read_table(spark, tables_dir, "web_actions"))


# ---------------------------------------------------------------- score receipts


def _score_ok() -> F.Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("coupon_id").isNotNull()
        & parse_day("date_received").isNotNull()
    )


def typed_score_receipts(raw: DataFrame) -> DataFrame:
    """Receipts to score that have a user, a coupon and a valid receipt day."""
    return raw.where(_score_ok()).select(
        "row_id",
        "user_id",
        "merchant_id",
        "coupon_id",
        "discount_rate",
        "distance",
        parse_day("date_received").alias("date_received"),
    )


def score_quarantine(raw: DataFrame) -> DataFrame:
    """Receipts to score without a user, a coupon or a valid day."""
    return raw.where(~_score_ok())


def score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed receipts to score that have a user, a coupon and a valid day."""
    return typed_score_receipts(read_table(spark, tables_dir, "score_receipts"))


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar table, read with its fixed schema."""
    return read_table(spark, tables_dir, "work_calendar")
