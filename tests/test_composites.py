"""Wide jobs without their own SQL agree, column by column, with the narrow jobs that SQL checks."""

from __future__ import annotations

import pytest

from conftest import tables
from couponflow.jobs import labels, profiles, sequence
from oracle import normalized

USER_PARTS = {
    profiles.user_redemption_counts: {},
    profiles.user_redemption_lag: {},
    profiles.user_distance_stats: {"u_avg_dis": "u_avg_dis_y"},
    profiles.user_discount_stats: {},
    profiles.user_merchant_breadth: {},
    profiles.user_purchase_gap: {},
}
MERCHANT_PARTS = {
    profiles.merchant_redemption_counts: {},
    profiles.merchant_coupon_variety: {},
    profiles.merchant_discount_distance: {},
}
LABEL_PARTS = {
    labels.label_user_counts: ["user_id"],
    labels.label_user_coupon_counts: ["user_id", "coupon_id"],
    labels.label_user_day_counts: ["user_id", "date_received"],
    labels.label_user_day_coupon_counts: ["user_id", "date_received", "coupon_id"],
    labels.label_user_merchant_counts: ["user_id", "merchant_id"],
    labels.label_merchant_counts: ["merchant_id"],
    labels.label_merchant_coupon_counts: ["merchant_id", "coupon_id"],
}
SEQUENCE_PARTS = [
    sequence.receipt_position,
    sequence.receipt_gaps,
    sequence.adjacent_repeats,
    sequence.coupon_position,
    sequence.coupon_gaps,
    sequence.mean_receipt_gap,
]


def same_columns(wide, part, keys, rename):
    part = part.select(*[part[c].alias(rename.get(c, c)) for c in part.columns])
    cols = [c for c in part.columns if c not in keys]
    left = wide.select(*keys, *cols)
    assert normalized(left.collect()) == normalized(part.select(*keys, *cols).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_user_profile_matches_parts(spark, scale):
    d = tables(scale)
    wide = profiles.user_profile(spark, d)
    for job, rename in USER_PARTS.items():
        same_columns(wide, job(spark, d), ["user_id"], rename)
    rows = wide.collect()
    for r in rows:
        assert r["u_all"] == r["u_used_sum"] and r["avg_use_day"] == r["u_mean_day"]
        assert r["u_s_diff_use"] == r["u_get_use"]
        assert r["u_use_ratio"] == (1.0 if r["u_used_sum"] else 0.0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merchant_profile_matches_parts(spark, scale):
    d = tables(scale)
    wide = profiles.merchant_profile(spark, d)
    for job, rename in MERCHANT_PARTS.items():
        same_columns(wide, job(spark, d), ["merchant_id"], rename)
    assert all(r["s_shop"] == r["s_cou_use"] for r in wide.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_label_window_features_match_parts(spark, scale):
    d = tables(scale)
    wide = labels.label_window_features(spark, d)
    assert wide.count() == labels.label_rows(spark, d).count()
    for job, keys in LABEL_PARTS.items():
        part = job(spark, d)
        # The wide table takes this share of all the user's label rows, the narrow job of those with a coupon.
        cols = [c for c in part.columns if c not in keys and c != "ratio_y"]
        joined = wide.where(" AND ".join(f"{k} IS NOT NULL" for k in keys)).select(*keys, *cols).distinct()
        assert normalized(joined.collect()) == normalized(part.select(*keys, *cols).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sequence_features_match_parts(spark, scale):
    d = tables(scale)
    wide = sequence.sequence_features(spark, d)
    for job in SEQUENCE_PARTS:
        part = job(spark, d)
        assert normalized(wide.select(*part.columns).collect()) == normalized(part.collect())
    counts = wide.groupBy("user_id").count()
    joined = wide.join(counts, "user_id")
    assert joined.where("front_get + back_get + 1 <> count").count() == 0
