"""Approximate nearest neighbours by cosine, with multi-probe p-stable hashing.

A table hashes a vector to the cells that some random projections of it fall in.  For each query the
buckets are visited in the order of their estimated chance to hold a near vector, until the chance that one
was missed is small; the candidates of all tables are merged and ranked by exact cosine.

The estimate needs to know how near "near" is.  A bounded sample of vectors gives each query a lower bound
on its nearest cosines, so real neighbours are at least as easy to find as assumed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hash tables, and the share of near vectors that each must reach.
TABLES, REACH = 2, 0.85
#: Width of a projection's cells, in standard deviations of a random vector's projection; cells on either
#: side of zero, the outermost unbounded.
WIDTH, SIDE = 1.0, 2
#: Projections of a table, at most; fewer if buckets would hold under ``ROWS`` vectors.
PROJECTIONS = 5
#: Vectors of a bucket, and queries, that one task compares.
ROWS, QUERIES = 2_048, 20_000
#: Vectors that the bounds come from.
SAMPLE = 1_024

_FOUND = "query_id long, vec_id long, score double"


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in the same order of additions wherever a pair turns up."""
    dot = lambda a, b: (a * b).sum(1)
    return dot(queries, vectors) / np.sqrt(dot(queries, queries)) / np.sqrt(dot(vectors, vectors))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def _nearest(ids: np.ndarray, queries: np.ndarray, other: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> pd.DataFrame:
    """For each query, the ``k`` nearest of ``vectors`` with at least its ``least`` cosine, ties included."""
    out = []
    for i in range(0, len(ids), 512):
        part = slice(i, i + 512)
        near = _unit(queries[part]) @ _unit(vectors).T
        near[ids[part][:, None] == other] = -2
        last = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(near), -1.5)
        q, v = np.nonzero(near >= np.maximum(np.maximum(last, least[part]) - 1e-9, -1.5)[:, None])
        out.append(pd.DataFrame({"query_id": ids[part][q], "vec_id": other[v], "score": cosines(queries[part][q], vectors[v])}))
    return pd.concat(out)


class Tables:
    """Random projections, and the buckets they give."""

    def __init__(self, size: int, rows: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.projections = int(np.clip(np.log(max(rows, 1) / ROWS) / np.log(2 * SIDE), 1, PROJECTIONS))
        self.planes = rng.normal(size=(TABLES, size, self.projections))
        self.shifts = rng.uniform(0, WIDTH, (TABLES, self.projections))

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector: its cells as digits of one number."""
        cells = np.floor((_unit(vectors) @ self.planes[table] + self.shifts[table]) / WIDTH).clip(-SIDE, SIDE - 1)
        return (cells + SIDE) @ (2 * SIDE) ** np.arange(self.projections)

    def chances(self, queries: np.ndarray, near: np.ndarray, table: int) -> np.ndarray:
        """For each query and bucket, the chance that a vector of cosine ``near`` falls in it."""
        edges = np.arange(-SIDE, SIDE + 1) * WIDTH
        spread = np.sqrt(np.maximum(1 - near**2, 1e-6))[:, None, None]
        middle = near[:, None] * (_unit(queries) @ self.planes[table]) + self.shifts[table]
        below = np.vectorize(erf)((edges - middle[:, :, None]) / spread / np.sqrt(2)) / 2 + 0.5
        below[:, :, 0], below[:, :, -1] = 0, 1
        cell = np.diff(below, axis=2)
        chance = np.ones((len(queries), 1))
        for p in range(self.projections):
            chance = (cell[:, p, :, None] * chance[:, None, :]).reshape(len(queries), -1)
        return chance


def _valid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` of the vectors that take part, one for each id."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0)
    )
    return rows.groupBy("vec_id").agg(F.min("v").alias("v"))


def nearest_neighbours(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` nearest found of each row whose
    ``vec_id`` is divisible by ``every``, among all other rows; ties go to the smaller ``vec_id``.

    Vectors that are null, zero or of another length than most, or that hold null or non-finite
    components, take no part.  Of rows that repeat an id, the one with the smallest vector counts.  With
    fewer than ``k`` other rows all are returned; an empty table gives none.

    Of equal vectors only the ``k`` + 1 with the smallest ids are indexed, since no other can be among a
    query's nearest; large groups of copies are cut to these before any shuffle of the index.
    """
    valid = _valid(vectors)
    sizes = valid.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return valid.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("v") == sizes["size"])
    tables = Tables(sizes["size"], sizes["count"])
    first = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    sample_ids, sample = first["vec_id"].to_numpy(), np.stack(first["v"].to_numpy())

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                v = np.stack(batch["v"].to_numpy())
                for t in range(TABLES):
                    yield batch.assign(bucket=tables.buckets(v, t).astype("int64") * TABLES + t)

    copies = Window.partitionBy("v").orderBy("vec_id")
    index = (
        valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
        .mapInPandas(hashed, "vec_id long, v array<double>, bucket long")
    )
    # At most (2 * SIDE) ** PROJECTIONS buckets for each table.
    parts = {r.bucket: -(-r["count"] // ROWS) for r in index.groupBy("bucket").count().collect()}
    blocks = -(-sizes["count"] // every // QUERIES) + 1

    def bounds(ids: np.ndarray, v: np.ndarray) -> np.ndarray:
        near = _unit(v) @ _unit(sample).T
        near[ids[:, None] == sample_ids] = -1
        return np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(v), -1.0)

    def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.iloc[i : i + 256]
                ids, v = part["vec_id"].to_numpy(), np.stack(part["v"].to_numpy())
                least = bounds(ids, v)
                for t in range(TABLES):
                    chance = tables.chances(v, least.clip(0), t)
                    order = np.argsort(-chance, axis=1)
                    sought = np.take_along_axis(chance, order, 1)
                    q, n = np.nonzero(np.cumsum(sought, axis=1) - sought < REACH)
                    bucket = order[q, n] * TABLES + t
                    times = np.array([parts.get(b, 0) for b in bucket], "int64")
                    q, chunk = np.repeat(q, times), np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    yield part.iloc[q].assign(least=least[q], bucket=np.repeat(bucket, times), part=chunk, block=ids[q] // every % blocks)

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ids, v = batch["vec_id"].to_numpy(), np.stack(batch["v"].to_numpy())
                yield _nearest(ids, v, sample_ids, sample, np.full(len(ids), -2.0), k)

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stack = lambda frame: (frame["vec_id"].to_numpy(), np.stack(frame["v"].to_numpy()))
        return _nearest(*stack(queries), *stack(rows), queries["least"].to_numpy(), k)

    queries = valid.where(F.col("vec_id") % every == 0)
    probes = queries.mapInPandas(
        probed, "vec_id long, v array<double>, least double, bucket long, part long, block long"
    )
    in_bucket = F.create_map(*[F.lit(x) for item in parts.items() for x in item])[F.col("bucket")]
    rows = index.withColumn("part", F.pmod(F.xxhash64("vec_id"), in_bucket)).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )
    keys = ["bucket", "part", "block"]
    found = probes.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(search, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.unionByName(queries.mapInPandas(sampled, _FOUND))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
