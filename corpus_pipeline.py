"""Turn raw documents into packed training sequences, one written stage after another.

Each stage takes the session, the rows that its predecessor kept and the folder of the other tables.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponflow.llm import credentials, decontamination, near_duplicates, packing, quality
from couponflow.llm.queries import read
from couponflow.llm.storage import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    network = quality.fit_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return quality.score_quality(docs, network).where("score >= 0.5").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles, and one of several equal rows.

    Rows are told apart by id and text together, so of two texts under one id only the copy goes, and ids may be null.
    Null and empty texts are copies of nothing.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicates.near_duplicates(docs.select(row.alias("doc_id"), "text"), width=5, percent=80)
    groups = written(groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.min("kept").alias("kept")), "near-copies")
    rest = docs.select(F.struct("*").alias("doc"), row.alias("doc_id")).join(groups.where("not kept"), "doc_id", "left_anti")
    again = groups.where("kept and rows > 1")
    once = rest.join(again, "doc_id", "left_semi").groupBy("doc_id").agg(F.first("doc").alias("doc"))
    return rest.join(again, "doc_id", "left_anti").select("doc.*").unionByName(once.select("doc.*"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, substitutions included."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return credentials.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the remaining documents into pieces and pack these into training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
