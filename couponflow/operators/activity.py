"""What customers did in the days before a date: counts over windows of fixed length that overlap from date to date.

Lines are never copied into each window that holds them: they are added up by day or by range of windows first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponflow.plans.joins import attach

#: Days before a receipt whose online actions are counted.
LEAD_UP_DAYS = 15
LEAD_UP_COLUMNS = ["actions", "purchases", "claims", "last_action_day", "last_purchase_day"]


def online_lead_up(receipts: DataFrame, actions: DataFrame, days: int = LEAD_UP_DAYS) -> DataFrame:
    """``receipts`` with :data:`LEAD_UP_COLUMNS`: their users' online lines of the ``days`` days before ``date_received``,
    and the latest days of any action and of a purchase before it, however long ago.

    An online line happened on its purchase day or else on its claim day; lines without either are left out.  Lines are
    added up per user and day, so a window holds no more than a user's days.
    """
    count = lambda code: F.count_if(F.col("action") == code)
    daily = (
        actions.select("user_id", "action", F.coalesce("date_used", "date_received").alias("day"))
        .where("day is not null")
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("actions"), count(1).alias("purchases"), count(2).alias("claims"))
    )
    asked = receipts.select("user_id", F.col("date_received").alias("day")).distinct()
    user = Window.partitionBy("user_id").orderBy(F.unix_date("day"))
    recent, before = user.rangeBetween(-days, -1), user.rangeBetween(Window.unboundedPreceding, -1)
    last = lambda c: F.max(F.when(F.col(c) > 0, F.col("day"))).over(before).alias(f"last_{c[:-1]}_day")
    known = (
        daily.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        .select(
            "user_id", F.col("day").alias("date_received"), "asked",
            *[F.coalesce(F.sum(c).over(recent), F.lit(0)).alias(c) for c in ("actions", "purchases", "claims")],
            last("actions"), last("purchases"),
        )
        .where("asked").drop("asked")
    )
    return attach(receipts, known, ["user_id", "date_received"])


def rolling_activity(lines: DataFrame, first: date, weeks: int, days: int) -> DataFrame:
    """Per week and merchant, the receipts, purchases, distinct coupons, customers and buyers of the ``days`` days before it.

    Weeks start on ``first`` and every seventh day after it; the start itself lies outside its window.  A day falls into
    a range of consecutive weeks.  Of a customer's later days only the weeks that no earlier day reached are counted, so
    distinct counts are exact sums and each merchant's ranges can be added up before they are spread over their weeks.
    """
    offset = F.datediff("day", F.lit(first))
    receipt = F.when(F.col("coupon_id").isNotNull(), F.col("date_received"))
    event = lambda day, bought: F.struct(day.alias("day"), F.lit(bought).alias("bought"))
    events = (
        lines.select("merchant_id", "user_id", "coupon_id", F.inline(F.array(event(receipt, False), event(F.col("date_used"), True))))
        .where("day is not null")
        .select(
            "merchant_id", "user_id", "coupon_id", "bought",
            F.greatest(F.floor(offset / 7) + 1, F.lit(0)).alias("from"),
            F.least(F.floor((offset + days) / 7), F.lit(weeks - 1)).alias("to"),
        )
        .where("from <= to")
    )

    def distinct(rows: DataFrame, member: str, name: str) -> DataFrame:
        reached = F.lag("to").over(Window.partitionBy("merchant_id", member).orderBy("from", "to"))
        fresh = rows.select("merchant_id", member, "from", "to").distinct().withColumn(
            "from", F.greatest("from", reached + 1)
        )
        return fresh.where("from <= to").groupBy("merchant_id", "from", "to").agg(F.count(F.lit(1)).alias(name))

    ranges = events.groupBy("merchant_id", "from", "to").agg(
        F.count_if(~F.col("bought")).alias("receipts"), F.count_if("bought").alias("purchases")
    )
    for part in (
        distinct(events.where("not bought"), "coupon_id", "coupons"),
        distinct(events, "user_id", "customers"),
        distinct(events.where("bought"), "user_id", "buyers"),
    ):
        ranges = ranges.unionByName(part, allowMissingColumns=True)
    counts = ["receipts", "purchases", "coupons", "customers", "buyers"]
    return (
        ranges.withColumn("week", F.explode(F.sequence("from", "to")))
        .groupBy(F.date_add(F.lit(first), (F.col("week") * 7).cast("int")).alias("week_start"), "merchant_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    )
