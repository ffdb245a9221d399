"""Streaming jobs over landing folders that receive the logs in parts.

Every run processes all files that have arrived since the last run, in
micro-batches of up to :data:`BATCH_SIZE` bytes, or of ``files_per_batch`` files where that
is given, then stops; progress lives in ``checkpoint_dir``, so runs can be repeated as
more files land.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.operators.online import online_counts, online_ratios
from couponflow.sources import logs, schemas
from couponflow.streaming import tables


ONLINE_PROFILE_SCHEMA = (
    "user_id BIGINT, on_action BIGINT, on_click BIGINT, on_click_ratio DOUBLE, on_buy BIGINT, "
    "on_buy_rate DOUBLE, on_get BIGINT, on_get_ratio DOUBLE, on_shop BIGINT, ratio17 DOUBLE, on_use BIGINT"
)


#: Every batch opens and writes all partitions of the state, so a batch for each small file would cost far more than its lines.
BATCH_SIZE = 1_000_000_000
#: Bytes of landed files to a partition of the state.  Every batch writes new files for each partition, however few its lines.
STATE_SIZE = 4_000_000
PARTITIONS = "spark.sql.shuffle.partitions"


def _read(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None) -> DataFrame:
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(schema).option(*limit).parquet(source_dir)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def sized_state(spark: SparkSession, source_dir: str) -> Iterator[None]:
    """Streams first started within it divide their state by what has landed so far: one partition or more to a core, and no
    more than the session's shuffle partitions.

    A stream keeps its first division, so one that will grow a hundredfold is best started on a fair share of its files.
    """
    before = spark.conf.get(PARTITIONS)
    needed = max(spark.sparkContext.defaultParallelism, tables.size(spark, source_dir) // STATE_SIZE)
    spark.conf.set(PARTITIONS, min(int(before), needed))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def web_actions_ingest_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append typed online lines to ``out_dir/typed`` and unknown actions to ``out_dir/quarantine``.

    Both sinks are Spark's exactly-once file sinks: a batch whose files were
    written but not committed before a stop is rewritten once and listed once.
    Returns the typed table as committed so far.
    """
    raw = _read(spark, source_dir, schemas.WEB_ACTIONS_RAW, files_per_batch)
    typed_path = os.path.join(out_dir, "typed")
    _run(
        logs.typed_web_actions(raw).writeStream.format("parquet").option("path", typed_path),
        os.path.join(checkpoint_dir, "typed"),
    )
    _run(
        logs.web_quarantine(raw).writeStream.format("parquet").option("path", os.path.join(out_dir, "quarantine")),
        os.path.join(checkpoint_dir, "quarantine"),
    )
    return spark.read.schema(schemas.WEB_ACTIONS).parquet(typed_path)


def online_profile_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the per-user online funnel current; returns the table after the last batch.

    Per-user counts are running totals in the state store (one small row per
    user); after each batch the users whose totals changed are upserted.
    """
    raw = _read(spark, source_dir, schemas.WEB_ACTIONS_RAW, files_per_batch)
    counts = online_counts(logs.parse_web_days(raw))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tables.upsert(online_ratios(batch), out_dir, ["user_id"], batch_id)

    with sized_state(spark, source_dir):
        _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint_dir)
    return tables.read_current(spark, out_dir, ["user_id"], ONLINE_PROFILE_SCHEMA)


def merchant_daily_issues_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep per (merchant, receipt day) coupon receipts and distinct customers current.

    Two streaming queries read the landing folder.  One counts lines per
    (merchant, day).  The other drops repeated (merchant, day, user) triples
    (the state store remembers each triple once) and counts what is left, the
    distinct customers.  Neither has a watermark, since late lines have no
    cut-off.  After each batch, each query upserts only the (merchant, day)
    rows it changed into its own small table; the result joins the two tables.
    """
    raw = _read(spark, source_dir, schemas.STORE_RECEIPTS_RAW, files_per_batch)
    lines = logs.typed_store_receipts(raw.where(F.col("user_id").isNotNull())).where(
        F.col("coupon_id").isNotNull() & F.col("date_received").isNotNull()
    )
    keys = ["merchant_id", "date_received"]
    lines_dir, people_dir = os.path.join(out_dir, "lines"), os.path.join(out_dir, "people")

    def upsert_into(table_dir: str):
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            tables.upsert(batch, table_dir, keys, batch_id)

        return write_batch

    counts = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("s_send_day"))
    people = (
        lines.select(*keys, "user_id")
        .dropDuplicates([*keys, "user_id"])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("s_send_peo"))
    )
    with sized_state(spark, source_dir):
        _run(counts.writeStream.outputMode("update").foreachBatch(upsert_into(lines_dir)), os.path.join(checkpoint_dir, "lines"))
        _run(people.writeStream.outputMode("update").foreachBatch(upsert_into(people_dir)), os.path.join(checkpoint_dir, "people"))
    return (
        tables.read_current(spark, lines_dir, keys, "merchant_id BIGINT, date_received DATE, s_send_day BIGINT")
        .join(tables.read_current(spark, people_dir, keys, "merchant_id BIGINT, date_received DATE, s_send_peo BIGINT"), keys)
        .select(*keys, "s_send_day", "s_send_peo")
    )
