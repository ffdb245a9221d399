"""Structured Streaming versions of ingest and running aggregates.

Each job reads a landing folder of Parquet files as a stream with a fixed
schema, keeps its progress in a checkpoint folder and processes whatever has
arrived (``availableNow``), so a stop and restart neither loses nor repeats
lines.  Aggregates keep their totals in Spark's state store and upsert changed
keys into a versioned output table (:mod:`couponflow.streaming.tables`).
"""
