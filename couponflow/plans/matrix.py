"""The 140-feature matrix: one row per receipt of a fold, described by its history.

For each fold the label rows (or the receipts to score) are joined to every
profile of the fold's in-store and online history, to the label-window counts
of the rows themselves, and to their receipt-sequence columns.  The row count
never changes: every profile is unique on its join keys and joined left.

Plan shape: the sequence windows run first, on the narrow rows.  Profiles are
then joined per key set to a narrow projection of the rows and the results are
joined back on ``row_id`` (:func:`attach_by_key_set`), so the wide rows are not
reshuffled for each of the 14 key sets.  Profiles small enough are broadcast by
adaptive execution from their measured size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.operators import label_window as lw
from couponflow.operators import online as on
from couponflow.operators import profiles as pr
from couponflow.operators.prepare import fill_distance, prepare_history, with_calendar_columns
from couponflow.operators.sequence import SEQUENCE_COLUMNS, sequence_features
from couponflow.functions.discount import discount_rate
from couponflow.functions.flags import label_within
from couponflow.plans.folds import ALL_FOLDS, FOLD_SCORE, TRAINING_FOLDS, Fold
from couponflow.plans.joins import attach

U, M, C, D = "user_id", "merchant_id", "coupon_id", "date_received"

ROW_FEATURES = ["distance", "week", "month_day", "work_day", "c_changed_rate"]
COUPON_COLUMNS = [
    "u_use_med_dis", "cou_kind", "c_send_times", "c_use_times", "ratio10", "c_nuse",
    "c_kind_send_x", "c_kind_send_y", "nuse_x", "ratio12", "c_avg_cost_day",
]
USER_MERCHANT_COLUMNS = [
    "u_s_get", "u_s_nuse", "u_s_use", "ratio5", "ratio6", "ratio7", "ratio8", "ratio9",
    "u_s_shop_time", "u_s_ord_time",
]
USER_COUPON_COLUMNS = [
    "u_c_get", "u_c_use", "ratio11", "u_c_diff_use_time1", "u_c_diff_use_time2",
    "u_c_diff_nuse_time1", "u_c_diff_nuse_time2", "u_c_get_same_times",
]
DAILY_COLUMNS = ["c_use_day", "s_send_day", "s_send_peo", "u_s_c_same_day", "u_c_get_same_sum", "u_c_get_same_day"]
CROSS_COLUMNS = ["nuse_y", "get"]

FEATURE_COLUMNS = (
    ROW_FEATURES
    + pr.USER_PROFILE_COLUMNS
    + COUPON_COLUMNS
    + pr.MERCHANT_PROFILE_COLUMNS
    + USER_MERCHANT_COLUMNS
    + USER_COUPON_COLUMNS
    + DAILY_COLUMNS
    + lw.LABEL_WINDOW_COLUMNS
    + on.ONLINE_PROFILE_COLUMNS
    + CROSS_COLUMNS
    + SEQUENCE_COLUMNS
)
assert len(FEATURE_COLUMNS) == 140 and len(set(FEATURE_COLUMNS)) == 140

ID_COLUMNS = ["row_id", U, M, C, "discount_rate", D]


def receipt_rows(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per-receipt columns of label or scoring rows: ids, filled distance, calendar, rate."""
    base = fill_distance(lines).withColumn("c_changed_rate", discount_rate("discount_rate"))
    return with_calendar_columns(base, calendar, D)


def online_history(online: DataFrame, fold: Fold) -> DataFrame:
    """Online lines of the fold's history (received or purchased within its ranges)."""
    return fold.history(online)


def fold_features(rows: DataFrame, offline: DataFrame, online: DataFrame, fold: Fold) -> DataFrame:
    """All 140 features for ``rows`` (prepared by :func:`receipt_rows`), before zero fill.

    ``offline`` and ``online`` are the whole typed logs; the fold's history
    windows are applied here.  Extra columns of ``rows`` (``date_used``,
    ``label``) are carried through.
    """
    hist = prepare_history(fold.history(offline))
    web = online_history(online, fold)

    # Sequence windows first, on the narrow rows; they leave the rows clustered by user.
    seq_in = rows.where(F.col(C).isNotNull() & F.col(D).isNotNull())
    seq = sequence_features(seq_in.select("row_id", U, C, D)).select("row_id", *SEQUENCE_COLUMNS)
    out = attach(rows, seq, ["row_id"])
    out = out.fillna(0, subset=SEQUENCE_COLUMNS)

    rows_for_label = rows.select("row_id", U, M, C, D)
    label_profiles = dict((tuple(k), p) for p, k in lw.label_window_profiles(rows_for_label))

    user_coupon = pr.user_coupon_grain(hist).select(
        U,
        C,
        F.col("uc_all").alias("u_c_get"),
        F.col("uc_used").alias("u_c_use"),
        pr.ratio("uc_used", "uc_all").alias("ratio11"),
        F.col("uc_all").alias("u_c_get_same_times"),
    )
    daily_merchant = pr.merchant_daily_issues(hist)
    joins = [
        # user-keyed
        (pr.user_profile(hist), [U]),
        (label_profiles[(U,)], [U]),
        (on.online_profile(web), [U]),
        (on.cross_channel_totals(web, hist).select(U, *CROSS_COLUMNS), [U]),
        (pr.user_daily_receipts(hist), [U, D]),
        (label_profiles[(U, D)], [U, D]),
        (pr.user_coupon_daily_receipts(hist), [U, C, D]),
        (label_profiles[(U, D, C)], [U, D, C]),
        (user_coupon, [U, C]),
        (label_profiles[(U, C)], [U, C]),
        (pr.user_discount_text_counts(hist), [U, "discount_rate"]),
        (pr.user_rate_counts(hist).withColumnRenamed("rate", "c_changed_rate"), [U, "c_changed_rate"]),
        (pr.user_merchant_profile(hist, with_aliases=True), [U, M]),
        (label_profiles[(U, M)], [U, M]),
        (pr.user_merchant_daily_issues(hist), [U, M, D]),
        # merchant- and coupon-keyed
        (pr.merchant_profile(hist), [M]),
        (label_profiles[(M,)], [M]),
        (daily_merchant, [M, D]),
        (pr.merchant_coupon_issues(hist), [M, C]),
        (label_profiles[(M, C)], [M, C]),
        (pr.coupon_profile(hist), [C]),
        (pr.coupon_discount_profile(hist), [C, "discount_rate"]),
        (pr.coupon_daily_issues(hist), [C, D]),
    ]
    out = attach_by_key_set(out, joins, keys_from=rows)
    extra = [c for c in rows.columns if c not in ID_COLUMNS and c not in FEATURE_COLUMNS]
    return out.select(*ID_COLUMNS, *extra, *FEATURE_COLUMNS)


def attach_by_key_set(
    rows: DataFrame,
    joins: list[tuple[DataFrame, list[str]]],
    id_col: str = "row_id",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join keyed profiles onto ``rows`` without moving the wide rows per key set.

    Profiles are grouped by key set.  Those of one key set are first joined to
    each other, where every key is unique, and then once to a narrow projection
    of the rows (``id_col`` and the keys), so that adaptive execution can split
    a key with very many rows.  The narrow results are joined back on ``id_col``.  When a profile is too large to broadcast,
    only the narrow projection is shuffled by its keys, and the joins on
    ``id_col`` share one partitioning, so the wide rows are shuffled once,
    not once per key set.  ``keys_from`` (default ``rows``) supplies the ids
    and keys, so the narrow side need not recompute whatever built ``rows``.
    """
    source = rows if keys_from is None else keys_from
    groups: dict[tuple[str, ...], list[DataFrame]] = {}
    for profile, keys in joins:
        groups.setdefault(tuple(keys), []).append(profile)
    out = rows
    for keys, profiles in groups.items():
        profile = reduce(lambda a, b: a.join(b, list(keys), "full"), profiles)
        narrow = attach(source.select(id_col, *keys), profile, list(keys))
        out = out.join(narrow.drop(*keys), id_col, "left")
    return out


def training_fold(offline: DataFrame, online: DataFrame, calendar: DataFrame, fold: Fold, days: int = 15) -> DataFrame:
    """Label rows of a training fold with their label and 140 features (not zero-filled)."""
    rows = receipt_rows(fold.label_rows(offline), calendar).withColumn("label", label_within(days))
    return fold_features(rows, offline, online, fold).withColumn("fold", F.lit(fold.fold))


def scoring_fold(
    scoring: DataFrame, offline: DataFrame, online: DataFrame, calendar: DataFrame, fold: Fold = FOLD_SCORE
) -> DataFrame:
    """Receipts to score with their 140 features (not zero-filled)."""
    return fold_features(receipt_rows(scoring, calendar), offline, online, fold)


def zero_fill(df: DataFrame) -> DataFrame:
    """Every missing feature becomes 0."""
    return df.fillna(0, subset=FEATURE_COLUMNS)


def training_matrix(offline: DataFrame, online: DataFrame, calendar: DataFrame, folds=TRAINING_FOLDS) -> DataFrame:
    """Both training folds, unioned by name and zero-filled."""
    parts = [training_fold(offline, online, calendar, f) for f in folds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    cols = [*ID_COLUMNS, "date_used", "fold", *FEATURE_COLUMNS, "label"]
    return zero_fill(out).select(*cols)


def scoring_matrix(scoring: DataFrame, offline: DataFrame, online: DataFrame, calendar: DataFrame) -> DataFrame:
    """Receipts to score with their 140 zero-filled features."""
    return zero_fill(scoring_fold(scoring, offline, online, calendar)).select(*ID_COLUMNS, *FEATURE_COLUMNS)


__all__ = [
    "FEATURE_COLUMNS",
    "ALL_FOLDS",
    "fold_features",
    "training_fold",
    "scoring_fold",
    "training_matrix",
    "scoring_matrix",
    "receipt_rows",
]
