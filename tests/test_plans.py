"""Plan shape: feature jobs stay in the JVM and never gather rows into a single partition."""

from __future__ import annotations

import pytest

from conftest import tables
from couponflow.jobs import labels, online, profiles, sequence
from couponflow.plans.folds import FOLD_1
from couponflow.plans.matrix import attach_by_key_set

JOBS = [
    profiles.user_profile,
    profiles.merchant_profile,
    profiles.user_merchant_profile,
    profiles.coupon_profile,
    profiles.merchant_daily_issues,
    profiles.user_distance_median_approx,
    labels.label_window_features,
    online.online_profile,
    online.cross_channel_totals,
    sequence.sequence_features,
    sequence.guarded_gaps,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_single_partition(spark, job):
    plan = physical_plan(job(spark, tables("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_filters_reach_the_scan(spark):
    plan = physical_plan(labels.label_user_counts(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(user_id)" in plan
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    assert schemas, plan
    for schema in schemas:
        assert "date_received" in schema
        for unused in ("discount_rate", "distance", "date_used", "row_id"):
            assert unused not in schema


def test_fold_dates_reach_the_scan(spark, tmp_path):
    days = "date_received DATE, date_used DATE"
    spark.createDataFrame([], days).write.parquet(f"{tmp_path}/log")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    pushed = physical_plan(FOLD_1.history(spark.read.schema(days).parquet(f"{tmp_path}/log"))).split("PushedFilters: ")[1]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(date_received,2016-01-01)" in pushed
    assert "LessThanOrEqual(date_used,2016-04-14)" in pushed


def test_a_key_with_most_rows_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 60_000, 1, 8).selectExpr("id AS row_id", "if(id % 10 < 8, 7, id % 500) AS merchant_id")
        some = spark.range(400).selectExpr("id AS merchant_id", "id * 2 AS twice")
        others = spark.range(5, 500).selectExpr("id AS merchant_id", "id * 3 AS thrice")
        found = attach_by_key_set(rows, [(some, ["merchant_id"]), (others, ["merchant_id"])])
        wrong = "NOT (twice <=> if(merchant_id < 400, merchant_id * 2, NULL) AND thrice <=> if(merchant_id >= 5, merchant_id * 3, NULL))"
        kept = found.persist()
        assert kept.count() == 60_000 and kept.where(wrong).count() == 0
        kept.unpersist()
        found.collect()
        assert "skew=true" in physical_plan(found)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
