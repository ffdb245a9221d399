"""Nearest vectors and the web archive against brute force; both classifiers on held-out labels."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables
from couponflow.llm import neighbours, quality, queries, toxicity, web_archive
from couponflow.llm.labelled import held_out


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(6000, 16)).astype("float32").astype("float64")
    v[100:900] = v[100]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df).toPandas()
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    hits = 0
    for q in range(0, 6000, 50):
        near = (unit @ unit[q]).round(12)
        near[q] = -2
        best = np.lexsort((np.arange(6000), -near))[:5]
        rows = got[got.query_id == q].sort_values("rank")
        assert list(rows["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(rows.score, near[rows.vec_id], atol=1e-9)
        hits += len(set(best) & set(rows.vec_id))
    assert len(got) == 600 and hits >= 0.95 * 600
    few = neighbours.nearest_neighbours(df.where("vec_id in (0, 1, 2, 9000)")).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert neighbours.nearest_neighbours(df.limit(0)).count() == 0


# Made-up pages; the second holds what looks like a record of its own.
PAGES = [(1, "http://b.a.example/x", "é" * 80), (2, "http://a.example/", "WARC/1.1\r\n\r\nx"), (3, None, "é" * 80),
         (4, "http://a.example/", None), (5, "http://c.example/?q=1", "short"), (6, "http://c.example/", "short")]


def test_web_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    archive, index = f"{tmp_path}/archive", f"{tmp_path}/index"
    web_archive.write_archive(pages, archive)
    web_archive.write_index(web_archive.read_captures(spark, archive), index)
    rows = {r.page_id: r for r in web_archive.all_captures(spark, index).collect()}
    for page, url, html in PAGES:
        payload, r = (html or "").encode(), rows[page]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payload), sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if page == 3 else ("response", None))
        if page != 3:
            assert web_archive.read_payload(spark, r.file, r.start, r.length) == payload
    assert sorted(r.page_id for r in web_archive.look_up(spark, index, ["http://a.example/", "http://no.example/"]).collect()) == [2, 4]


@pytest.mark.parametrize("job, target, least", [(queries.toxicity_scores, "toxic", 0.9), (queries.quality_scores, "quality", 0.93)])
def test_held_out_accuracy(spark, job, target, least):
    folder = tables("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(target).alias("label"))
    rows = job(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    positive, negative = rows[rows.label == 1], rows[rows.label == 0]
    ranks = rows.score.rank()
    area = (ranks[rows.label == 1].sum() - len(positive) * (len(positive) + 1) / 2) / len(positive) / len(negative)
    print(target, "area", area, "accuracy", (rows.predicted == rows.label).mean(), rows.groupby(["label", "predicted"]).size().to_dict())
    assert area > 0.95 and (rows.predicted == rows.label).mean() > least


def test_classifiers_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", "x"), (None, None, "y"), (1, "", "z")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    network, examples = quality.fit_quality(docs, labels), toxicity.fit_toxicity(docs, labels)
    for scored in (quality.score_quality(docs, network), toxicity.score_toxicity(docs, examples)):
        assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == 3
    assert quality.score_quality(docs.limit(0), network).count() == toxicity.score_toxicity(docs.limit(0), examples).count() == 0


def test_quality_learns_nothing_from_held_out_labels(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "concat('made-up text ', id) AS text")
    usual = F.col("doc_id") % 2
    shifts = [
        quality.fit_quality(docs, docs.select("doc_id", F.when(held_out(F.col("doc_id")), k).otherwise(usual).alias("quality")))
        .weights["out_shift"]
        for k in (0, 1)
    ]
    assert np.array_equal(*shifts)


def test_nearest_examples_are_exact():
    """The index returns what comparing all words with every example gives; a text sharing any word has evidence."""
    rng = np.random.default_rng(6)
    usual, rare = [f"u{i}" for i in range(12)], [f"r{i}" for i in range(300)]

    def draw():
        words = [*rng.choice(usual, rng.integers(0, 6), replace=False), *rng.choice(rare, rng.integers(1, 6), replace=False)]
        return {str(w): int(rng.integers(1, 4)) for w in words}

    counts = [draw() for _ in range(900)] + [{}, {"once": 1}]
    counts[500:540] = [counts[500]] * 40
    index = toxicity.Examples(list(range(902)), [int("r1" in c or "r2" in c) for c in counts], counts)
    assert 0 < len(index.rows) < len(index.column)
    unit = lambda count: dict(zip(*(x.tolist() for x in index.vector(count))))
    examples = [unit(c) for c in counts]
    queries = [draw() for _ in range(60)] + [counts[500], {"once": 2}, {"unknown": 1}, {}]
    for query, (at, cosine) in zip(queries, index.nearest(queries), strict=True):
        q = unit(query)
        all_of = np.array([sum(w * q.get(t, 0) for t, w in e.items()) for e in examples])
        expected = np.sort(all_of[all_of > 0])[::-1][:15]
        assert np.allclose(cosine, expected, atol=1e-9) and np.allclose(all_of[index.ids[at]], cosine, atol=1e-9)
    assert [len(at) for at, _ in index.nearest(queries[-3:])] == [1, 0, 0]
