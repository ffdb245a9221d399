"""Hand-derived cases: small rows built here, with the values each operator must give.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from couponflow.functions.discount import discount_is_threshold, discount_rate, discount_reduction, discount_threshold
from couponflow.operators import profiles as pr
from couponflow.operators.prepare import prepare_history, with_calendar_columns



def D(month: int, day: int) -> dt.date:
    return dt.date(2016, month, day)


HISTORY = [
    (1, 1, 100, 10, "100:10", 1, D(1, 5), D(1, 10)),
    (2, 1, 100, 10, "100:10", 1, D(1, 20), None),
    (3, 1, 100, None, None, 1, None, D(1, 25)),
    (4, 1, 200, 20, "0.8", None, D(2, 1), D(2, 17)),
    (5, 2, 200, 20, "0.8", 4, D(2, 1), D(2, 16)),
    (6, 3, 100, 10, "100:10", 0, D(2, 3), None),
]
HISTORY_SCHEMA = (
    "row_id BIGINT, user_id BIGINT, merchant_id BIGINT, coupon_id BIGINT, discount_rate STRING, "
    "distance INT, date_received DATE, date_used DATE"
)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_discount_terms(spark):
    df = spark.createDataFrame([("100:10",), ("30:5",), ("0.9",), (None,), (" 100:10",), ("50:0",), ("0:5",), ("n/a",), ("100：10",)], "discount_rate STRING")
    out = df.select(
        "discount_rate",
        discount_rate().alias("rate"),
        discount_is_threshold().alias("k"),
        discount_threshold().alias("a"),
        discount_reduction().alias("b"),
    )
    got = {r["discount_rate"]: (r["rate"], r["k"], r["a"], r["b"]) for r in out.collect()}
    assert got["100:10"] == (0.9, 1, 100.0, 10.0)
    assert got["30:5"] == (0.83333, 1, 30.0, 5.0)
    assert got["0.9"] == (0.9, 0, 0.0, 0.0)
    assert got[None] == (None, 0, 0.0, 0.0)
    assert got[" 100:10"][0] == 0.9
    assert got["50:0"][0] == 1.0
    assert got["0:5"][0] is None
    assert got["n/a"][0] is None
    assert got["100：10"][:2] == (None, 0)


def test_history_outcomes(spark):
    h = prepare_history(spark.createDataFrame(HISTORY, HISTORY_SCHEMA))
    got = {r["row_id"]: (r["used"], r["use_day"], r["label"]) for r in h.collect()}
    assert got == {1: (1, 5, 1), 2: (0, 0, 0), 3: (1, None, 0), 4: (1, 16, 0), 5: (1, 15, 1), 6: (0, 0, 0)}


def test_user_profile(spark):
    h = prepare_history(spark.createDataFrame(HISTORY, HISTORY_SCHEMA))
    u = by_key(pr.user_profile(h), "user_id")
    assert (u[1]["u_cou_sum"], u[1]["u_used_sum"], u[1]["ratio_x"]) == (4, 3, 3.0)
    assert (u[1]["u_mean_day"], u[1]["u_med_day"], u[1]["u_use"], u[1]["ratio14"]) == (7.0, 5.0, 1, 1.0)
    assert u[1]["u_avg_cou"] == pytest.approx(0.566667, abs=1e-6)
    assert u[1]["u_avg_count"] == pytest.approx(0.85)
    assert u[1]["avg_days"] == pytest.approx(12.666667, abs=1e-6)
    assert (u[2]["u_cou_sum"], u[2]["ratio_x"], u[2]["u_mean_day"], u[2]["avg_days"]) == (1, 0.0, 15.0, 0.0)
    assert (u[3]["u_used_sum"], u[3]["u_mean_day"], u[3]["u_use"]) == (0, 0.0, 0)
    assert len(pr.user_profile(h).columns) == 1 + 37


def test_merchant_profile(spark):
    h = prepare_history(spark.createDataFrame(HISTORY, HISTORY_SCHEMA))
    m = by_key(pr.merchant_profile(h), "merchant_id")
    assert [m[100][c] for c in ("s_cou_get", "s_cou_use", "s_cou_kind", "s_diff_cou")] == [4, 2, 2, 2]
    assert m[100]["s_use_day"] == pytest.approx(1.666667, abs=1e-6)
    assert [m[200][c] for c in ("s_cou_get", "s_cou_use", "s_cou_kind", "s_diff_cou")] == [2, 2, 1, 1]
    assert m[200]["s_use_day"] == 15.5
    assert len(pr.merchant_profile(h).columns) == 1 + 18


SEQUENCE_IN = [
    (1, 2, 10, D(5, 1)), (2, 2, 10, D(5, 1)), (3, 2, 20, D(5, 3)), (4, 2, 10, D(5, 6)), (5, 2, 10, D(5, 10)),
    (6, 3, 10, D(5, 2)),
]
SEQUENCE_OUT = {
    1: (0, 4, 1, 0, 0, 0, 1, 0, 0, 3, 0, 0, 1.8),
    2: (1, 3, 0, 0, 0, 2, 1, 1, 1, 2, 0, 5, 1.8),
    3: (2, 2, 0, 0, 2, 3, 0, 0, 0, 0, 0, 0, 1.8),
    4: (3, 1, 0, 0, 3, 4, 0, 1, 2, 1, -5, 4, 1.8),
    5: (4, 0, 0, 1, 4, 0, 0, 1, 3, 0, -4, 0, 1.8),
    6: (0, 0, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0.0),
}


def test_calendar(spark):
    cal_rows = [(D(1, 1), 0)] + [(D(2, d), 0) for d in range(8, 13)] + [(D(4, 4), 0), (D(5, 2), 0), (D(6, 9), 0), (D(6, 10), 0)]
    cal_rows += [(D(2, 6), 1), (D(2, 14), 1), (D(6, 12), 1), (D(6, 12), 1)]
    cal = spark.createDataFrame(cal_rows, "day DATE, is_workday INT")
    days = spark.createDataFrame([(1, D(5, 2)), (2, D(5, 3)), (3, D(5, 7)), (4, D(6, 12)), (5, None)], "id INT, date_received DATE")
    got = {r["id"]: (r["week"], r["month_day"], r["work_day"]) for r in with_calendar_columns(days, cal).collect()}
    assert got == {1: (1, 2, 0), 2: (2, 3, 1), 3: (6, 7, 0), 4: (7, 12, 1), 5: (3, 0, 0)}


def test_purchase_before_receipt_counts_as_redeemed(spark):
    rows = [
        (1, 1, 100, 10, "0.9", 1, D(3, 10), D(3, 8)),
        (2, 1, 100, 10, "0.9", 1, D(3, 10), D(3, 25)),
        (3, 1, 100, 10, "0.9", 1, D(3, 10), D(3, 26)),
        (4, 1, 100, 10, "0.9", 1, None, D(3, 26)),
    ]
    h = prepare_history(spark.createDataFrame(rows, HISTORY_SCHEMA))
    got = {r["row_id"]: (r["use_day"], r["label"]) for r in h.collect()}
    assert got == {1: (-2, 1), 2: (15, 1), 3: (16, 0), 4: (None, 0)}
