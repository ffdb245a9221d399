"""Behaviour profiles over a prepared in-store history.

Each function takes a history produced by
:func:`couponflow.operators.prepare.prepare_history` and returns one DataFrame
per key set, unique on its keys.  Conventions:

- Counts use conditional aggregates inside one ``agg`` per key set, so a key set
  costs one shuffle of partial aggregates (map-side combine), whatever its skew.
- Distinct counts of merchants and coupons per user (and of users per merchant)
  are rolled up from the (user, merchant) and (user, coupon) grains instead of
  using several ``count(DISTINCT)`` in one aggregate, which would expand rows.
- Medians come from value histograms (:func:`exact_median`).
- Shares of a coarser total are joins to that total's aggregate, never a window
  over a merchant, whose partition could hold a hot merchant's whole traffic.

Columns with the same meaning under two names are kept under both names,
because the feature matrix carries both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.operators.aggregates import exact_median, exact_medians, purchase_gap
from couponflow.operators.segments import ORD, ORD15, RED15, SENT, UNUSED, USED, n, ratio

U, M, C, D = "user_id", "merchant_id", "coupon_id", "date_received"
LABEL_HORIZON_DAYS = 15


# ---------------------------------------------------------------- shared grains


def user_merchant_grain(history: DataFrame) -> DataFrame:
    """Per (user, merchant): line counts and flags, the base of several roll-ups."""
    return history.groupBy(U, M).agg(
        n().alias("um_all"),
        n(USED()).alias("um_used"),
        n(UNUSED()).alias("um_unused"),
        n(SENT()).alias("um_sent"),
    )


def user_coupon_grain(history: DataFrame) -> DataFrame:
    """Per (user, coupon) for lines with a coupon: receipts and purchases."""
    return (
        history.where(SENT())
        .groupBy(U, C)
        .agg(n().alias("uc_all"), n(USED()).alias("uc_used"))
    )


# ---------------------------------------------------------------- G1: user


def user_merchant_breadth(history: DataFrame) -> DataFrame:
    """Per user: distinct merchants overall, bought at and received coupons from."""
    um = user_merchant_grain(history)
    return um.groupBy(U).agg(
        F.count(F.lit(1)).alias("u_get_cou"),
        F.count_if(F.col("um_used") > 0).alias("u_get_use"),
        F.count_if(F.col("um_sent") > 0).alias("u_c_diff_s"),
        F.sum("um_used").alias("_used"),
    ).select(
        U,
        "u_get_cou",
        "u_get_use",
        ratio("u_get_use", "u_get_cou").alias("ratio2"),
        "u_c_diff_s",
        ratio("u_get_use", "u_c_diff_s").alias("ratio16"),
        ratio("_used", "u_get_use").alias("s_c_avg_use"),
    )


def user_counts(history: DataFrame) -> DataFrame:
    """Per user: line counts by subset, rates of purchase lines, lags and distances."""
    return history.groupBy(U).agg(
        n().alias("u_cou_sum"),
        n(USED()).alias("u_used_sum"),
        n(UNUSED()).alias("u_nused_sum"),
        n(SENT()).alias("_sent"),
        n(ORD()).alias("u_ord"),
        n(RED15()).alias("u_use"),
        n(ORD15()).alias("_ord15"),
        F.max("use_day").alias("u_max_day"),
        F.min("use_day").alias("u_min_day"),
        F.avg("use_day").alias("u_mean_day"),
        F.sum(F.when(USED(), F.col("rate"))).alias("_rate_sum_used"),
        F.max(F.when(USED(), F.col("rate"))).alias("u_max_count"),
        F.min(F.when(USED(), F.col("rate"))).alias("u_min_count"),
        F.avg(F.when(USED(), F.col("rate"))).alias("u_avg_count"),
        F.sum(F.when(USED(), F.col("distance"))).alias("_dis_sum_used"),
        F.max(F.when(USED(), F.col("distance"))).alias("u_max_dis"),
        F.min(F.when(USED(), F.col("distance"))).alias("u_min_dis"),
        F.avg(F.when(USED(), F.col("distance"))).alias("u_avg_dis_y"),
    )


def user_redemption_counts(history: DataFrame, coupon_kinds: DataFrame | None = None) -> DataFrame:
    """Per user: counts of lines, purchases and 15-day redemptions with their ratios."""
    kinds = coupon_kinds if coupon_kinds is not None else user_coupon_kinds(history)
    c = user_counts(history).join(kinds, U, "left")
    return c.select(
        U,
        "u_cou_sum",
        "u_used_sum",
        "u_nused_sum",
        ratio("u_used_sum", "u_nused_sum").alias("ratio_x"),
        ratio("u_used_sum", "u_cou_sum").alias("ratio1"),
        "u_ord",
        "u_use",
        ratio("u_use", "u_used_sum").alias("ratio13"),
        ratio("u_use", "u_nused_sum").alias("ratio14"),
        ratio("u_use", "_sent").alias("ratio15"),
        (F.col("u_use") / F.lit(float(LABEL_HORIZON_DAYS))).alias("u_avg_ord_y"),
        ratio("u_cou_sum", "_kinds").alias("u_avg_use_kind"),
    )


def user_coupon_kinds(history: DataFrame) -> DataFrame:
    """Per user: distinct coupons among lines with a coupon (rolled up from (user, coupon))."""
    return user_coupon_grain(history).groupBy(U).agg(F.count(F.lit(1)).alias("_kinds"))


def user_redemption_lag(history: DataFrame) -> DataFrame:
    """Per user: max, min, mean and median of non-NULL days to redemption."""
    agg = history.groupBy(U).agg(
        F.max("use_day").alias("u_max_day"),
        F.min("use_day").alias("u_min_day"),
        F.avg("use_day").alias("u_mean_day"),
    )
    med = exact_median(history, [U], "use_day", "u_med_day")
    return agg.join(med, U, "left").select(U, "u_max_day", "u_min_day", "u_mean_day", "u_med_day")


def user_distance_stats(history: DataFrame) -> DataFrame:
    """Per user: median distance of all lines; range and mean distance of purchase lines."""
    agg = history.groupBy(U).agg(
        F.max(F.when(USED(), F.col("distance"))).alias("u_max_dis"),
        F.min(F.when(USED(), F.col("distance"))).alias("u_min_dis"),
        F.avg(F.when(USED(), F.col("distance"))).alias("u_avg_dis"),
    )
    med = exact_median(history, [U], "distance", "u_med_dis")
    return agg.join(med, U, "left").select(U, "u_med_dis", "u_max_dis", "u_min_dis", "u_avg_dis")


def user_discount_stats(history: DataFrame) -> DataFrame:
    """Per user: discount rates of purchase lines."""
    return history.groupBy(U).agg(
        ratio(F.coalesce(F.sum(F.when(USED(), F.col("rate"))), F.lit(0.0)), n(USED())).alias("u_avg_cou"),
        F.max(F.when(USED(), F.col("rate"))).alias("u_max_count"),
        F.min(F.when(USED(), F.col("rate"))).alias("u_min_count"),
        F.avg(F.when(USED(), F.col("rate"))).alias("u_avg_count"),
    )


def user_purchase_gap(history: DataFrame) -> DataFrame:
    """Per user: average gap between successive purchase days (n divisor); 0 for n <= 2."""
    return purchase_gap(history, [U], "date_used", "avg_days")


USER_PROFILE_COLUMNS = [
    "u_med_dis", "u_max_day", "u_min_day", "u_mean_day", "u_med_day", "avg_use_day",
    "u_cou_sum", "u_used_sum", "u_nused_sum", "ratio_x", "ratio1", "u_ord", "u_all",
    "u_use_ratio", "u_avg_cou", "u_avg_dis_x", "u_get_use", "u_get_cou", "ratio2",
    "u_max_dis", "u_min_dis", "u_avg_dis_y", "u_max_count", "u_min_count", "u_avg_count",
    "u_avg_ord_x", "u_avg_ord_y", "u_use", "ratio13", "ratio14", "ratio15",
    "u_avg_use_kind", "avg_days", "u_c_diff_s", "u_s_diff_use", "ratio16", "s_c_avg_use",
]


def user_profile(history: DataFrame) -> DataFrame:
    """All 37 behaviour columns per user (G1)."""
    counts = history.groupBy(U).agg(
        n().alias("u_cou_sum"),
        n(USED()).alias("u_used_sum"),
        n(UNUSED()).alias("u_nused_sum"),
        n(SENT()).alias("_sent"),
        n(ORD()).alias("u_ord"),
        n(RED15()).alias("u_use"),
        n(ORD15()).alias("_ord15"),
        F.max("use_day").alias("u_max_day"),
        F.min("use_day").alias("u_min_day"),
        F.avg("use_day").alias("u_mean_day"),
        F.sum(F.when(USED(), F.col("rate"))).alias("_rate_sum_used"),
        F.max(F.when(USED(), F.col("rate"))).alias("u_max_count"),
        F.min(F.when(USED(), F.col("rate"))).alias("u_min_count"),
        F.avg(F.when(USED(), F.col("rate"))).alias("u_avg_count"),
        F.sum(F.when(USED(), F.col("distance"))).alias("_dis_sum_used"),
        F.max(F.when(USED(), F.col("distance"))).alias("u_max_dis"),
        F.min(F.when(USED(), F.col("distance"))).alias("u_min_dis"),
        F.avg(F.when(USED(), F.col("distance"))).alias("u_avg_dis_y"),
        F.count(F.col("date_used")).alias("_n_days"),
        F.min("date_used").alias("_first_day"),
        F.max("date_used").alias("_last_day"),
    )
    breadth = user_merchant_breadth(history)
    kinds = user_coupon_kinds(history)
    medians = exact_medians(history, [U], {"u_med_dis": "distance", "u_med_day": "use_day"})
    j = counts.join(breadth, U, "left").join(kinds, U, "left").join(medians, U, "left")
    days = float(LABEL_HORIZON_DAYS)
    out = j.select(
        U,
        "u_med_dis",
        "u_max_day",
        "u_min_day",
        "u_mean_day",
        "u_med_day",
        F.col("u_mean_day").alias("avg_use_day"),
        "u_cou_sum",
        "u_used_sum",
        "u_nused_sum",
        ratio("u_used_sum", "u_nused_sum").alias("ratio_x"),
        ratio("u_used_sum", "u_cou_sum").alias("ratio1"),
        "u_ord",
        F.col("u_used_sum").alias("u_all"),
        ratio("u_used_sum", "u_used_sum").alias("u_use_ratio"),
        ratio(F.coalesce(F.col("_rate_sum_used"), F.lit(0.0)), "u_used_sum").alias("u_avg_cou"),
        ratio(F.coalesce(F.col("_dis_sum_used"), F.lit(0)), "u_used_sum").alias("u_avg_dis_x"),
        "u_get_use",
        "u_get_cou",
        "ratio2",
        "u_max_dis",
        "u_min_dis",
        "u_avg_dis_y",
        "u_max_count",
        "u_min_count",
        "u_avg_count",
        (F.col("_ord15") / F.lit(days)).alias("u_avg_ord_x"),
        (F.col("u_use") / F.lit(days)).alias("u_avg_ord_y"),
        "u_use",
        ratio("u_use", "u_used_sum").alias("ratio13"),
        ratio("u_use", "u_nused_sum").alias("ratio14"),
        ratio("u_use", "_sent").alias("ratio15"),
        ratio("u_cou_sum", "_kinds").alias("u_avg_use_kind"),
        F.when(F.col("_n_days") > 2, F.datediff("_last_day", "_first_day") / F.col("_n_days"))
        .otherwise(F.lit(0.0))
        .cast("double")
        .alias("avg_days"),
        "u_c_diff_s",
        F.col("u_get_use").alias("u_s_diff_use"),
        "ratio16",
        "s_c_avg_use",
    )
    return out


# ---------------------------------------------------------------- G2: coupon


def coupon_profile(history: DataFrame) -> DataFrame:
    """Per coupon: issue days, purchases, unused receipts, lags and purchase distance.

    Distinct issue days are rolled up from the (coupon, day) grain of
    :func:`coupon_daily_issues`, the same plan the feature matrix joins on its
    own, so Spark computes that grain once for both.
    """
    h = history.where(SENT())
    agg = h.groupBy(C).agg(
        n(USED()).alias("c_use_times"),
        n(UNUSED()).alias("c_nuse"),
        F.avg("use_day").alias("c_avg_cost_day"),
    )
    days = coupon_daily_issues(history).groupBy(C).agg(F.count(F.lit(1)).alias("c_send_times"))
    med = exact_median(h.where(USED()), [C], "distance", "u_use_med_dis")
    return (
        agg.join(days, C, "left")
        .join(med, C, "left")
        .select(
            C,
            "u_use_med_dis",
            F.coalesce(F.col("c_send_times"), F.lit(0)).alias("c_send_times"),
            "c_use_times",
            ratio("c_use_times", "c_send_times").alias("ratio10"),
            "c_nuse",
            "c_avg_cost_day",
        )
    )


def merchant_coupon_issues(history: DataFrame) -> DataFrame:
    """Per (merchant, coupon): coupon receipts (``cou_kind``)."""
    return history.where(SENT()).groupBy(M, C).agg(n().alias("cou_kind"))


def coupon_discount_profile(history: DataFrame) -> DataFrame:
    """Per (coupon, discount text): receipts, purchases, unused and the purchase share."""
    return (
        history.where(SENT() & F.col("discount_rate").isNotNull())
        .groupBy(C, "discount_rate")
        .agg(
            n().alias("c_kind_send_x"),
            n(USED()).alias("c_kind_send_y"),
            n(UNUSED()).alias("nuse_x"),
        )
        .withColumn("ratio12", ratio("c_kind_send_y", "c_kind_send_x"))
    )


# ---------------------------------------------------------------- G3: merchant


def merchant_redemption_counts(history: DataFrame) -> DataFrame:
    """Per merchant: lines, purchases, unused, buying customers and mean lag of coupon lines."""
    agg = history.groupBy(M).agg(
        n().alias("s_cou_get"),
        n(USED()).alias("s_cou_use"),
        n(UNUSED()).alias("s_cou_nuse"),
        F.avg(F.when(SENT(), F.col("use_day"))).alias("s_use_day"),
    )
    buyers = (
        user_merchant_grain(history)
        .groupBy(M)
        .agg(F.count_if(F.col("um_used") > 0).alias("s_use_cus"))
    )
    return agg.join(buyers, M, "left").select(
        M,
        "s_cou_get",
        "s_cou_use",
        "s_cou_nuse",
        ratio("s_cou_use", "s_cou_get").alias("ratio3"),
        "s_use_cus",
        ratio("s_cou_use", "s_use_cus").alias("s_cus_avguse"),
        "s_use_day",
    )


def merchant_coupon_variety(history: DataFrame) -> DataFrame:
    """Per merchant: distinct coupon kinds issued and bought; no coupon is one more kind."""
    kind = F.coalesce(F.col(C).cast("string"), F.lit("no coupon"))
    return (
        history.groupBy(M, kind.alias("_kind"))
        .agg(n(USED()).alias("_used"))
        .groupBy(M)
        .agg(
            F.count(F.lit(1)).alias("s_cou_kind"),
            F.count_if(F.col("_used") > 0).alias("s_diff_cou"),
        )
        .withColumn("ratio4", ratio("s_diff_cou", "s_cou_kind"))
    )


def merchant_discount_distance(history: DataFrame) -> DataFrame:
    """Per merchant: range and mean of discount rates and of distances."""
    return history.groupBy(M).agg(
        F.max("rate").alias("s_max_discount"),
        F.min("rate").alias("s_min_discount"),
        F.avg("rate").alias("s_avg_discount"),
        F.max("distance").alias("s_max_dis"),
        F.min("distance").alias("s_min_dis"),
        F.avg("distance").alias("s_avg_dis"),
    )


MERCHANT_PROFILE_COLUMNS = [
    "s_cou_get", "s_cou_use", "s_cou_nuse", "ratio3", "s_max_discount", "s_min_discount",
    "s_avg_discount", "s_use_cus", "s_cus_avguse", "s_cou_kind", "s_diff_cou", "ratio4",
    "s_max_dis", "s_min_dis", "s_avg_dis", "s_shop", "s_ord_shop", "s_use_day",
]


def merchant_profile(history: DataFrame) -> DataFrame:
    """All 18 merchant columns (G3).

    Counts, rate and distance ranges and means, and coupon variety all come
    from one (merchant, coupon kind) grain of sums and counts (no coupon is one
    more kind); buying customers come from the (user, merchant) grain.
    """
    kind = F.coalesce(F.col(C).cast("string"), F.lit("no coupon"))
    per_kind = history.groupBy(M, kind.alias("_kind")).agg(
        n().alias("_all"),
        n(USED()).alias("_used"),
        n(UNUSED()).alias("_unused"),
        F.max("rate").alias("_rate_max"),
        F.min("rate").alias("_rate_min"),
        F.sum("rate").alias("_rate_sum"),
        F.count("rate").alias("_rate_n"),
        F.max("distance").alias("_dis_max"),
        F.min("distance").alias("_dis_min"),
        F.sum("distance").alias("_dis_sum"),
        F.count("distance").alias("_dis_n"),
        n(ORD15()).alias("_ord15"),
        F.sum(F.when(SENT(), F.col("use_day"))).alias("_lag_sum"),
        F.count(F.when(SENT(), F.col("use_day"))).alias("_lag_n"),
    )
    agg = per_kind.groupBy(M).agg(
        F.sum("_all").alias("s_cou_get"),
        F.sum("_used").alias("s_cou_use"),
        F.sum("_unused").alias("s_cou_nuse"),
        F.max("_rate_max").alias("s_max_discount"),
        F.min("_rate_min").alias("s_min_discount"),
        F.try_divide(F.sum("_rate_sum"), F.sum("_rate_n")).alias("s_avg_discount"),
        F.max("_dis_max").alias("s_max_dis"),
        F.min("_dis_min").alias("s_min_dis"),
        F.try_divide(F.sum("_dis_sum").cast("double"), F.sum("_dis_n")).alias("s_avg_dis"),
        F.sum("_ord15").alias("s_ord_shop"),
        F.try_divide(F.sum("_lag_sum").cast("double"), F.sum("_lag_n")).alias("s_use_day"),
        F.count(F.lit(1)).alias("s_cou_kind"),
        F.count_if(F.col("_used") > 0).alias("s_diff_cou"),
    )
    buyers = (
        user_merchant_grain(history)
        .groupBy(M)
        .agg(F.count_if(F.col("um_used") > 0).alias("s_use_cus"))
    )
    j = agg.join(buyers, M, "left")
    return j.select(
        M,
        "s_cou_get",
        "s_cou_use",
        "s_cou_nuse",
        ratio("s_cou_use", "s_cou_get").alias("ratio3"),
        "s_max_discount",
        "s_min_discount",
        "s_avg_discount",
        "s_use_cus",
        ratio("s_cou_use", "s_use_cus").alias("s_cus_avguse"),
        "s_cou_kind",
        "s_diff_cou",
        ratio("s_diff_cou", "s_cou_kind").alias("ratio4"),
        "s_max_dis",
        "s_min_dis",
        "s_avg_dis",
        F.col("s_cou_use").alias("s_shop"),
        "s_ord_shop",
        "s_use_day",
    )


# ---------------------------------------------------------------- G4: user and merchant


def user_merchant_profile(history: DataFrame, with_aliases: bool = False) -> DataFrame:
    """Per (user, merchant): counts and their shares of the user's and merchant's totals."""
    um = user_merchant_grain(history)
    users = um.groupBy(U).agg(F.sum("um_used").alias("_u_used"), F.sum("um_unused").alias("_u_unused"))
    merchants = um.groupBy(M).agg(F.sum("um_used").alias("_m_used"), F.sum("um_unused").alias("_m_unused"))
    j = um.join(users, U, "left").join(merchants, M, "left")
    cols = [
        U,
        M,
        F.col("um_all").alias("u_s_get"),
        F.col("um_unused").alias("u_s_nuse"),
        F.col("um_used").alias("u_s_use"),
        ratio("um_used", "um_all").alias("ratio5"),
        ratio("um_unused", "_u_unused").alias("ratio6"),
        ratio("um_used", "_u_used").alias("ratio7"),
        ratio("um_used", "_m_used").alias("ratio8"),
        ratio("um_unused", "_m_unused").alias("ratio9"),
    ]
    if with_aliases:
        cols += [F.col("um_used").alias("u_s_shop_time"), F.col("um_all").alias("u_s_ord_time")]
    return j.select(*cols)


# ---------------------------------------------------------------- G5: user and coupon or discount


def user_coupon_profile(history: DataFrame) -> DataFrame:
    """Per (user, coupon): receipts, purchases and their ratio."""
    return user_coupon_grain(history).select(
        U,
        C,
        F.col("uc_all").alias("u_c_get"),
        F.col("uc_used").alias("u_c_use"),
        ratio("uc_used", "uc_all").alias("ratio11"),
    )


def user_discount_text_counts(history: DataFrame) -> DataFrame:
    """Per (user, discount text as written): purchase and unused coupon lines."""
    return (
        history.where(F.col("discount_rate").isNotNull())
        .groupBy(U, "discount_rate")
        .agg(n(USED()).alias("u_c_diff_use_time1"), n(UNUSED()).alias("u_c_diff_nuse_time1"))
    )


def user_rate_counts(history: DataFrame) -> DataFrame:
    """Per (user, parsed rate): purchase and unused lines; texts of equal rate share a key."""
    return (
        history.where(F.col("rate").isNotNull())
        .groupBy(U, "rate")
        .agg(n(USED()).alias("u_c_diff_use_time2"), n(UNUSED()).alias("u_c_diff_nuse_time2"))
    )


# ---------------------------------------------------------------- G6: daily activity


def _received(history: DataFrame) -> DataFrame:
    return history.where(F.col(D).isNotNull())


def coupon_daily_issues(history: DataFrame) -> DataFrame:
    """Per (coupon, receipt day): coupon receipts (``c_use_day``)."""
    return _received(history).where(SENT()).groupBy(C, D).agg(n().alias("c_use_day"))


def merchant_daily_issues(history: DataFrame) -> DataFrame:
    """Per (merchant, day): coupon receipts and distinct receiving customers.

    The distinct count is planned as a (merchant, day, user) partial aggregate
    first, so a hot merchant-day is spread over tasks by user.
    """
    return (
        _received(history)
        .where(SENT())
        .groupBy(M, D)
        .agg(n().alias("s_send_day"), F.count_distinct(U).alias("s_send_peo"))
    )


def user_merchant_daily_issues(history: DataFrame) -> DataFrame:
    """Per (user, merchant, receipt day): coupon receipts (``u_s_c_same_day``)."""
    return _received(history).where(SENT()).groupBy(U, M, D).agg(n().alias("u_s_c_same_day"))


def user_daily_receipts(history: DataFrame) -> DataFrame:
    """Per (user, receipt day): lines received (``u_c_get_same_sum``)."""
    return _received(history).groupBy(U, D).agg(n().alias("u_c_get_same_sum"))


def user_coupon_daily_receipts(history: DataFrame) -> DataFrame:
    """Per (user, coupon, receipt day): receipts (``u_c_get_same_day``)."""
    return _received(history).where(SENT()).groupBy(U, C, D).agg(n().alias("u_c_get_same_day"))
