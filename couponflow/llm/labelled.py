"""Labelled rows for fitting: a bounded sample that leaves out the held-out third."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a fixed third, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, target: str, rows: int, per_class: bool = False) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents (of each class, with
    ``per_class``), the first by hash of the id.

    The sample is drawn from the labels alone and sent to the documents, so its bound limits what is
    sent.  Null labels and texts, and held-out documents, are left out.
    """
    known = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(target).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .dropDuplicates(["doc_id"])
    )
    parts = [known.where(F.col("label") == k) for k in (0, 1)] if per_class else [known]
    sample = None
    for part in parts:
        first = part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        sample = first if sample is None else sample.unionByName(first)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    return texts.join(F.broadcast(sample), "doc_id")
