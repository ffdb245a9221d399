"""Small public helpers: feature projection, log preparation and model columns (made-up rows)."""

from __future__ import annotations

import datetime as dt

from couponflow.operators.prepare import prepare_logs


def test_prepare_logs_adds_calendar_distance_and_rate(spark):
    cal = spark.createDataFrame([(dt.date(2016, 5, 2), 0)], "day DATE, is_workday INT")
    df = spark.createDataFrame(
        [(1, "100:10", None, dt.date(2016, 5, 2)), (2, "0.8", 3, dt.date(2016, 5, 3))],
        "row_id BIGINT, discount_rate STRING, distance INT, date_received DATE",
    )
    got = {r["row_id"]: (r["distance"], r["week"], r["work_day"], r["c_changed_rate"]) for r in prepare_logs(df, cal).collect()}
    assert got == {1: (11, 1, 0, 0.9), 2: (3, 2, 1, 0.8)}
