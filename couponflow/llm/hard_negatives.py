"""Mine hard negatives by exact integer inner products, computed in a residue number system.

Vectors are rounded to integers.  Modulo a small prime their components are small enough for float32 matrix products
to be exact, and the remainders modulo several primes give the signed score back by the Chinese remainder theorem.

Every anchor is compared with every row, in blocks.  A first pass finds each anchor's nearest rows of its own label,
its positives; a second pass looks for rows of other labels whose score lies in a window below a positive's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponflow.llm.storage import written

#: Rows, and anchors, that one task compares.
ROWS, ANCHORS = 4_096, 16_384
#: Anchors whose scores are held at a time.
SLICE = 256
#: Scores must stay below this, so that a hundred times as much is exact in float64.
LARGEST = 2**46

_NONE = -float("inf")


def primes_for(size: int, largest: int) -> list[int]:
    """Primes whose product exceeds twice ``largest``, each small enough for exact products of ``size`` components."""
    half = isqrt((2**24 - 1) // size)
    found, product, candidate = [], 1, 2 * half + 1
    while product <= 2 * largest:
        if candidate < 3:
            raise ValueError(f"vectors of {size} components are too long for exact scores")
        if all(candidate % d for d in range(2, isqrt(candidate) + 1)):
            found.append(candidate)
            product *= candidate
        candidate -= 1
    return found


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo the odd ``p``, from -(p - 1) / 2 to (p - 1) / 2."""
    return x - p * np.rint(x / p)


def exact_scores(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """Inner products of the integer rows of ``a`` and ``b``, each below half the primes' product."""
    total, modulus = np.zeros((len(a), len(b))), 1
    for p in primes:
        rest = (_centred(a, p).astype("float32") @ _centred(b, p).astype("float32").T).astype("float64")
        step = _centred(_centred(rest - total, p) * pow(modulus, -1, p), p)
        total += modulus * step
        modulus *= p
    return total


def _best(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and scores of each row's ``k`` best, the first column where scores are equal; ``scores`` is used up."""
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        column = scores.argmax(1)
        best = scores[rows, column]
        there = best > _NONE
        yield rows[there], column[there], best[there]
        scores[rows, column] = _NONE


def _compared(
    anchors: DataFrame, rows: DataFrame, primes: list[int], pick: Callable, schema: str
) -> DataFrame:
    """``pick`` applied to slices of anchors, their scores and all rows of a block."""

    def compare(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        names = [field.split()[0] for field in schema.split(", ")]
        if not len(anchors) or not len(rows):
            return pd.DataFrame({name: [] for name in names})
        rows = rows.sort_values("vec_id")
        v, found = np.stack(rows["v"].to_numpy()).astype("float64"), []
        for i in range(0, len(anchors), SLICE):
            part = anchors.iloc[i : i + SLICE]
            scores = exact_scores(np.stack(part["v"].to_numpy()).astype("float64"), v, primes)
            found += pick(part, scores, rows["vec_id"].to_numpy(), rows["label"].to_numpy())
        return pd.DataFrame({name: np.concatenate([f[n] for f in found]) for n, name in enumerate(names)})

    keys = ["block", "part"]
    return anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(compare, schema)


def _valid(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the integer vector ``v`` of the rows that take part, one for each id."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), x.alias("x")
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("x") > 0))
    once = rows.groupBy("vec_id").agg(F.min(F.struct("x", "label")).alias("row"))
    return once.select("vec_id", "row.label", F.transform("row.x", lambda c: F.floor(c * scale)).alias("v"))


def hard_negatives(
    vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Anchors are the rows whose id is divisible by ``every``;
    a score is the inner product of two vectors, with components multiplied by ``scale`` and rounded down.  For each of
    an anchor's best ``positives`` rows of its own label, these are the best ``negatives`` rows of other labels whose
    score lies within ``window``, in hundredths of the positive's score.  Equal scores are ordered by id.

    Rows without id or label, and vectors that are null, empty, of another length than most, or that hold null or
    non-finite components, take no part.  Of rows that repeat an id the one with the smallest vector counts.  An anchor
    without positives, and a positive without negatives in its window, give no row; an empty table gives none.  Other
    columns are left out.  Scores of 2**46 or more are refused.
    """
    valid = written(_valid(vectors, scale), "integer-vectors")
    length = F.aggregate("v", F.lit(0.0), lambda a, c: a + c.cast("double") * c)
    sizes = valid.groupBy(F.size("v").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("vec_id") % every == 0).alias("anchors"), F.max(length).alias("largest")
    ).orderBy(F.desc("rows"), "size").first()
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], out)
    if sizes["largest"] >= LARGEST:
        raise ValueError(f"scores up to {sizes['largest']:.0f} are too large; choose a smaller scale than {scale}")
    primes = primes_for(sizes["size"], int(sizes["largest"]))
    parts, blocks = -(-sizes["rows"] // ROWS), -(-sizes["anchors"] // ANCHORS) or 1

    dealt = valid.where(F.size("v") == sizes["size"]).select(
        "vec_id", "label", F.col("v").cast("array<int>").alias("v"),
        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"),
    )
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = dealt.withColumn("block", each(blocks))
    anchors = dealt.where(F.col("vec_id") % every == 0)

    def nearest(part: pd.DataFrame, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        own, label = part["vec_id"].to_numpy(), part["label"].to_numpy()
        scores[(label[:, None] != labels) | (own[:, None] == ids)] = _NONE
        return [(own[r], ids[c], s.astype("int64")) for r, c, s in _best(scores, positives)]

    def below(part: pd.DataFrame, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        own, label, found = part["vec_id"].to_numpy(), part["label"].to_numpy(), []
        scores[label[:, None] == labels] = _NONE
        for i in range(positives):
            there = np.array([len(n) > i for n in part["near"]])
            positive, level = (np.array([x[i] if len(x) > i else 0 for x in part[c]], "int64") for c in ("near", "levels"))
            inside = (100 * scores >= window[0] * level[:, None]) & (100 * scores <= window[1] * level[:, None]) & there[:, None]
            for r, c, s in _best(np.where(inside, scores, _NONE), negatives):
                found.append((own[r], positive[r], ids[c], level[r], s.astype("int64")))
        return found

    best = lambda *keys: Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    pairs = _compared(anchors.withColumn("part", each(parts)), rows, primes, nearest, "anchor_id long, vec_id long, score long")
    near = (
        pairs.withColumn("rank", F.row_number().over(best("anchor_id"))).where(F.col("rank") <= positives)
        .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("near"))
    ).select("vec_id", F.col("near.vec_id").alias("near"), F.col("near.score").alias("levels"))
    known = written(anchors.join(near, "vec_id"), "anchors")
    found = _compared(
        known.withColumn("part", each(parts)), rows, primes, below,
        "anchor_id long, positive_id long, vec_id long, positive_score long, score long",
    )
    return (
        found.withColumn("rank", F.row_number().over(best("anchor_id", "positive_id"))).where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
