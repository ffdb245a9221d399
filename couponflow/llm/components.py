"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.llm.storage import discard, written


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours ``b`` of each ``a`` to the least node among ``a`` and them: all of them, or only
    those above ``a``.  The distinct links are written."""
    least = written(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "components")
    moved = links.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        both = F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))
        moved = moved.select(F.inline(both)).where("a <> b")
    moved = written(moved.distinct(), "components")
    discard(least)
    return moved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it reaches, for every node of ``links`` (``a``, ``b``).

    Every round links nodes to the least one near them, from both ends of each link, until each component is
    a star around its least node.  Rounds grow with the logarithm of a component's length, and no task holds
    a component.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both_ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both_ways, True)
        discard(links)
        links = _to_least(large, False)
        discard(large)
