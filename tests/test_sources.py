"""Fixed-schema readers bind columns by name, and written files read back exactly."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from conftest import tables
from couponflow.sources import logs, schemas
from oracle import normalized


def test_csv_log_binds_columns_by_name(spark):
    d = tables("sf0.001")
    parquet = logs.read_table(spark, d, "store_receipts")
    shuffled = parquet.select("date_used", "distance", "row_id", "discount_rate", "user_id", "date_received", "coupon_id", "merchant_id")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "store")
    shuffled.write.option("header", True).csv(path)
    back = logs.read_log_csv(spark, path, schemas.STORE_RECEIPTS_RAW)
    assert back.columns == parquet.columns
    # CSV cannot tell an empty text from NULL, so compare with empty text as NULL.
    expected = parquet.withColumn("discount_rate", F.when(F.col("discount_rate") != "", F.col("discount_rate")))
    for c in ("date_received", "date_used"):
        expected = expected.withColumn(c, F.when(F.col(c) != "", F.col(c)))
    assert normalized(back.collect()) == normalized(expected.collect())


def test_csv_ids_written_as_decimals_still_parse(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "ids")
    others = [F.lit(None).cast("string").alias(c) for c in ("coupon_id", "discount_rate", "distance", "date_received", "date_used")]
    ids = spark.createDataFrame([("12.0", "3", "x")], "user_id STRING, merchant_id STRING, extra STRING")
    ids.select("*", *others).write.option("header", True).csv(path)
    back = logs.read_log_csv(spark, path, schemas.STORE_RECEIPTS_RAW).first()
    assert back["user_id"] == 12 and back["merchant_id"] == 3 and back["row_id"] == 1


def test_offline_log_without_ids_is_numbered_by_position(spark):
    d = tables("sf0.001")
    parquet = logs.read_table(spark, d, "store_receipts")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "store")
    parquet.orderBy("row_id").drop("row_id").coalesce(1).write.option("header", True).csv(path)
    back = logs.read_offline_log(spark, path)
    assert back.select("row_id").distinct().count() == parquet.count()
    ids = sorted(r[0] for r in back.select("row_id").collect())
    assert ids == list(range(1, parquet.count() + 1))


def test_lines_with_a_wrong_number_of_fields_are_set_aside(spark, tmp_path):
    """Made-up lines: one lacks a field, one has one more, one is a single word."""
    header = "User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date"
    lines = [header, "1,2,3,0.9,1,20160101,", "4,5,6,0.9,1,20160101", "7,8,9,0.9,1,20160101,,", "word", "10,11,12,0.9,,,"]
    (tmp_path / "log.csv").write_text("\n".join(lines) + "\n")
    path = str(tmp_path / "log.csv")
    assert sorted((r.row_id, r.user_id) for r in logs.read_offline_log(spark, path).collect()) == [(1, 1), (5, 10)]
    assert logs.read_offline_log(spark, path).count() == 2
    assert sorted(map(tuple, logs.broken_csv_lines(spark, path).collect())) == [(n, lines[n]) for n in (2, 3, 4)]


def test_read_feature_tables_unions_by_name(spark):
    base = tempfile.mkdtemp(prefix="tables-test-")
    a, b = os.path.join(base, "a"), os.path.join(base, "b")
    spark.createDataFrame([(1, 2.0)], "user_id BIGINT, f01 DOUBLE").write.parquet(a)
    spark.createDataFrame([(3.0, 4)], "f01 DOUBLE, user_id BIGINT").write.parquet(b)
    got = sorted(tuple(r) for r in logs.read_feature_tables(spark, [a, b]).collect())
    assert got == [(1, 2.0), (4, 3.0)]


def test_platform_headers_are_understood(spark, tmp_path):
    """Made-up lines under the platform's own column names."""
    names = ["User_id", "Merchant_id", "Coupon_id", "Discount_rate", "Distance", "Date_received", "Date"]
    spark.createDataFrame([("1", "2", "3", "0.9", "4", "20160102", "20160103")], names).write.csv(f"{tmp_path}/log", header=True)
    row = logs.read_offline_log(spark, f"{tmp_path}/log").first()
    assert (row.user_id, row.merchant_id, row.coupon_id, row.date_received, row.date_used) == (1, 2, 3, "20160102", "20160103")


def test_missing_columns_are_an_error(spark, tmp_path):
    spark.createDataFrame([("1",)], ["user"]).write.csv(f"{tmp_path}/log", header=True)
    with pytest.raises(ValueError, match="merchant_id"):
        logs.read_offline_log(spark, f"{tmp_path}/log")
