"""Streaming jobs: lines landing in waves, with stops and restarts, give the batch results.

The landing files are cut here from the small tables, in line order, so late
lines arrive last as they do in the logs.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import tables
from couponflow.jobs import ingest, online, profiles
from couponflow.streaming import jobs as streams
from couponflow.streaming import tables as upserts
from oracle import normalized

PARTS = 5


def landing_waves(spark, tables_dir, table, order_col, work):
    """Write the table as PARTS Parquet folders in line order; return a function landing part i."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet")).withColumn("_o", order_col)
    lo, hi = df.agg(F.min("_o"), F.max("_o")).first()
    width = (hi - lo + 1) / PARTS
    parts = df.withColumn("_p", F.floor((F.col("_o") - F.lit(lo)) / F.lit(width)).cast("int")).drop("_o")
    staged = os.path.join(work, "staged")
    parts.write.partitionBy("_p").parquet(staged)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)

    def land(i):
        src = os.path.join(staged, f"_p={i}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                shutil.move(os.path.join(src, name), os.path.join(landing, f"p{i}-{name}"))

    return landing, land


def run_waves(spark, table, order_col, job):
    d = tables("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, land = landing_waves(spark, d, table, order_col, work)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    land(0)
    land(1)
    job(spark, landing, out, ckpt, 1)
    for i in range(2, PARTS):
        land(i)
    first = job(spark, landing, out, ckpt, 1)
    first_rows = normalized(first.collect())
    again = job(spark, landing, out, ckpt, 1)
    assert normalized(again.collect()) == first_rows, "a restart with no new lines changed the result"
    return first_rows, d


def test_web_actions_ingest_stream(spark):
    got, d = run_waves(spark, "web_actions", F.col("_metadata.row_index"), streams.web_actions_ingest_stream)
    assert got == normalized(ingest.ingest_web_actions(spark, d).collect())


def test_online_profile_stream(spark):
    got, d = run_waves(spark, "web_actions", F.col("_metadata.row_index"), streams.online_profile_stream)
    assert got == normalized(online.online_profile(spark, d).collect())


def test_merchant_daily_issues_stream(spark):
    got, d = run_waves(spark, "store_receipts", F.col("row_id"), streams.merchant_daily_issues_stream)
    assert got == normalized(profiles.merchant_daily_issues(spark, d).collect())


def test_many_small_files_make_one_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    lines = spark.read.parquet(os.path.join(tables("sf0.001"), "web_actions.parquet"))
    lines.repartition(12).write.parquet(landing)
    got = streams.online_profile_stream(spark, landing, out, os.path.join(work, "ckpt"))
    assert len(upserts.complete_versions(spark, out)) == 1
    assert normalized(got.collect()) == normalized(online.online_profile(spark, tables("sf0.001")).collect())


def test_streams_before_any_arrival_return_empty_tables(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for job, cols in [
        (streams.online_profile_stream, 11),
        (streams.merchant_daily_issues_stream, 4),
        (streams.web_actions_ingest_stream, 7),
    ]:
        out = job(spark, landing, os.path.join(work, job.__name__), os.path.join(work, job.__name__ + "-ckpt"), 1)
        assert out.count() == 0 and len(out.columns) == cols


def test_upserts_write_only_changed_rows(spark):
    table, schema = os.path.join(tempfile.mkdtemp(prefix="stream-test-"), "table"), "k BIGINT, n BIGINT"
    want = {}

    def upsert(batch, rows):
        upserts.upsert(spark.createDataFrame(list(rows.items()), schema), table, ["k"], batch)

    for batch in range(upserts.WHOLE_EVERY + 2):
        rows = {None: batch, batch % 5: batch} if batch else dict.fromkeys(range(50), 0)
        want |= rows
        upsert(batch, rows)
        upsert(batch, {0: -1})  # a replay of a finished batch changes nothing
    written = [spark.read.parquet(path).count() for _, path in upserts.complete_versions(spark, table)]
    assert written == [50] + [2] * (upserts.WHOLE_EVERY - 1) + [51, 2]
    assert {r.k: r.n for r in upserts.read_current(spark, table, ["k"], schema).collect()} == want


def test_few_landed_lines_get_few_state_partitions(spark):
    """Each partition costs files in every batch, so a small log isn't spread over all shuffle partitions."""
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, ckpt = os.path.join(work, "landing"), os.path.join(work, "ckpt")
    lines = spark.range(40).select((F.col("id") % 7).alias("user_id"), F.lit(1).cast("bigint").alias("merchant_id"))
    lines.withColumn("action", F.lit(1)).write.parquet(landing)
    before = spark.conf.get(streams.PARTITIONS)
    spark.conf.set(streams.PARTITIONS, 3 * spark.sparkContext.defaultParallelism)
    try:
        rows = streams.online_profile_stream(spark, landing, os.path.join(work, "out"), ckpt).collect()
        assert int(spark.conf.get(streams.PARTITIONS)) == 3 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set(streams.PARTITIONS, before)
    assert sum(r.on_action for r in rows) == 40 and len(rows) == 7
    assert len([name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()]) == spark.sparkContext.defaultParallelism
