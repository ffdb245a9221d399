"""The corpus pipeline on rows made up for the test, with repeated rows, missing ids and ids used twice."""

from __future__ import annotations

import random

import corpus_pipeline
from conftest import tables
from couponflow.llm import near_duplicates, queries, storage

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_copies_go_and_no_text_is_lost(spark):
    rng = random.Random(7)
    a, b, c = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(120)) for _ in range(3))
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (3, a), (None, c), (None, c), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "x", 0) for i, t in rows], DOCUMENT)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 5 and {b, c, "", None} < set(texts) and sum((t or "").startswith(a) for t in texts) == 1
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_all_stages(spark, tmp_path):
    """Every document that is left stands whole in the sequences, and no documents give no sequences."""
    pieces = corpus_pipeline.run(spark, tables("odd")).toPandas()
    whole = pieces.groupby("doc_id").agg(length=("length", "sum"), tokens=("doc_tokens", "first"))
    assert len(whole) > 100 and (whole.length % whole.tokens == 0).all()
    for name in ("documents", "labels", "benchmark"):
        rows = spark.read.parquet(f"{tables('odd')}/{name}.parquet")
        (rows.limit(0) if name == "documents" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_passing_tables_are_deleted(spark, monkeypatch):
    """Only tables that the result still reads stay on disk."""
    made = []

    def noted(df, name):
        made.append((name, storage.written(df, name)))
        return made[-1][1]

    for module in (near_duplicates, near_duplicates.connected_components.__globals__, queries):
        (monkeypatch.setitem if isinstance(module, dict) else monkeypatch.setattr)(module, "written", noted)
    docs = spark.createDataFrame([(i, f"a b c d e f g h i j k l m n o p q r s t u v w {i // 9}") for i in range(60)], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 60
    assert queries.archived_pages(spark, tables("sf0.001")).count() > 0
    left = {name for name, table in made if table in storage._FOLDERS}
    assert len(made) > 12 and left <= {"sketches", "groups", "links", "components"}


def test_few_findings_do_not_shuffle_texts(spark):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    for stage in (corpus_pipeline.drop_benchmark_passages, corpus_pipeline.redact_secrets):
        plan = stage(spark, docs, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
