"""couponflow: coupon-redemption analytics on Spark.

The package turns in-store and online activity logs into labelled, time-windowed
datasets, computes user, merchant, coupon, cross-channel and receipt-sequence
features with DataFrame aggregates, joins and windows, ranks features by a
sum-based chi-square statistic, and trains, scores and blends boosted-tree
models that estimate whether a coupon is redeemed within 15 days.

Layout:

- ``functions``: Column expressions (date parsing, discount parsing, flags).
- ``sources``: fixed-schema readers, typed ingest with quarantine, CSV files.
- ``operators``: DataFrame-to-DataFrame feature families and selection.
- ``plans``: folds, the 140-feature matrix, models and end-to-end jobs.
- ``streaming``: Structured Streaming versions of ingest and aggregates.
- ``jobs``: one function per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
