"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import tables
from couponflow.jobs import profiles
from couponflow.jobs.common import store_history


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_merchant_reach_error(spark, scale):
    d = tables(scale)
    h = store_history(spark, d)
    exact = h.groupBy("merchant_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("date_used").isNotNull(), F.col("user_id"))).alias("buyers"),
    )
    est = profiles.merchant_user_reach_approx(spark, d)
    rows = est.join(exact, "merchant_id", "full").collect()
    assert all(r["users_est"] is not None and r["users"] is not None for r in rows)

    def err(e, x):
        return 0.0 if x == 0 and e == 0 else abs(e - x) / max(x, 1)

    errs = [max(err(r["users_est"], r["users"]), err(r["buyers_est"], r["buyers"])) for r in rows]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_user_median_rank(spark, scale):
    d = tables(scale)
    h = store_history(spark, d)
    dists = {}
    for r in h.select("user_id", "distance").collect():
        dists.setdefault(r["user_id"], []).append(r["distance"])
    est = {r["user_id"]: r["med_dis_est"] for r in profiles.user_distance_median_approx(spark, d).collect()}
    assert set(est) == set(dists)
    for u, values in dists.items():
        values.sort()
        n = len(values)
        ranks = [i for i, v in enumerate(values) if v == est[u]]
        assert ranks, (u, est[u])
        slack = max(1.0, 0.01 * n)
        assert min(abs(i - n / 2) for i in ranks) <= slack + 0.5, (u, values, est[u])
