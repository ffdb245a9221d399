"""Time folds: which lines describe the past (history) and which are labelled.

A line belongs to a fold's history when it was received in one date range or
purchased in another (both ends inclusive).  Label rows are receipts within a
30-day window after the history.  The defaults are the three folds of the
first half of 2016; callers may pass their own.

Note that a history's last purchase day is the first label day, so a receipt
redeemed on that day sits in both; :func:`fold_leak_audit` reports how many.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponflow.functions.flags import label_within


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


@dataclass(frozen=True)
class Fold:
    """One time fold: the history's receipt and purchase ranges, and the label window (training folds)."""
    fold: int
    received_from: dt.date
    received_to: dt.date
    used_from: dt.date
    used_to: dt.date
    label_from: dt.date | None = None
    label_to: dt.date | None = None

    def history(self, df: DataFrame) -> DataFrame:
        """Lines received in the first range or purchased in the second."""
        rec = F.col("date_received").between(F.lit(self.received_from), F.lit(self.received_to))
        use = F.col("date_used").between(F.lit(self.used_from), F.lit(self.used_to))
        return df.where(rec | use)

    def label_rows(self, df: DataFrame) -> DataFrame:
        """Receipts within the label window (training folds only)."""
        if self.label_from is None:
            raise ValueError(f"fold {self.fold} has no label window")
        return df.where(F.col("date_received").between(F.lit(self.label_from), F.lit(self.label_to)))


# Training fold 1: 90 days of receipts, 105 of purchases, then 30 labelled days.
FOLD_1 = Fold(1, _d("2016-01-01"), _d("2016-03-30"), _d("2016-01-01"), _d("2016-04-14"),
              _d("2016-04-14"), _d("2016-05-13"))
# Training fold 2: the same shape one month later.
FOLD_2 = Fold(2, _d("2016-02-01"), _d("2016-04-30"), _d("2016-02-01"), _d("2016-05-15"),
              _d("2016-05-15"), _d("2016-06-13"))
# Scoring fold: 105 days of history; its rows are the receipts to score.
FOLD_SCORE = Fold(0, _d("2016-03-16"), _d("2016-06-28"), _d("2016-03-16"), _d("2016-06-28"))

TRAINING_FOLDS = (FOLD_1, FOLD_2)
ALL_FOLDS = (FOLD_1, FOLD_2, FOLD_SCORE)


def _in_history(f: Fold) -> Column:
    rec = F.col("date_received").between(F.lit(f.received_from), F.lit(f.received_to))
    use = F.col("date_used").between(F.lit(f.used_from), F.lit(f.used_to))
    return F.coalesce(rec, F.lit(False)) | F.coalesce(use, F.lit(False))


def _in_labels(f: Fold) -> Column:
    return F.coalesce(F.col("date_received").between(F.lit(f.label_from), F.lit(f.label_to)), F.lit(False))


def _memberships(member) -> Column:
    """The folds a line belongs to, as an array, one element per fold it is in."""
    return F.filter(F.array(*[F.when(cond, F.lit(fold)) for fold, cond in member]), lambda x: x.isNotNull())


def fold_history_rows(lines: DataFrame, folds=ALL_FOLDS) -> DataFrame:
    """One row per (fold, line) history membership; a line may be in several folds.

    One scan of the lines: each line lists the folds whose history holds it.
    """
    member = [(f.fold, _in_history(f)) for f in folds]
    return lines.select(F.explode(_memberships(member)).alias("fold"), "row_id")


def fold_label_rows(lines: DataFrame, folds=TRAINING_FOLDS, days: int = 15) -> DataFrame:
    """Labelled receipts of the training folds, from one scan of the lines."""
    member = [(f.fold, _in_labels(f)) for f in folds]
    return lines.select(
        F.explode(_memberships(member)).alias("fold"),
        "row_id",
        "user_id",
        "coupon_id",
        label_within(days).alias("label"),
    )


def fold_leak_audit(lines: DataFrame, folds=TRAINING_FOLDS, days: int = 15) -> DataFrame:
    """Per training fold: history rows, label rows, positives and rows in both.

    One aggregate over the lines computes every fold's counts (membership in a
    history and in a label window are both per-line predicates, so no join is
    needed); ``stack`` turns them into one row per fold.
    """
    positive = label_within(days) == 1
    counts = []
    for f in folds:
        h, l_ = _in_history(f), _in_labels(f)
        counts += [
            F.count_if(h).alias(f"h{f.fold}"),
            F.count_if(l_).alias(f"l{f.fold}"),
            F.count_if(l_ & positive).alias(f"p{f.fold}"),
            F.count_if(h & l_).alias(f"s{f.fold}"),
        ]
    per_fold = ", ".join(f"{f.fold}, h{f.fold}, l{f.fold}, p{f.fold}, s{f.fold}" for f in folds)
    stacked = f"stack({len(folds)}, {per_fold}) AS (fold, history_rows, label_rows, positives, shared_rows)"
    return lines.agg(*counts).selectExpr(stacked).select(
        F.col("fold").cast("int").alias("fold"), "history_rows", "label_rows", "positives", "shared_rows"
    )
