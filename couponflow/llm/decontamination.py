"""Find benchmark passages in documents, word substitutions included, with spaced-seed hashes.

A seed is the hash of some words in a window; its mask says which words are left out.  A substituted
word breaks only the seeds that include it, so others still join the passage with the benchmark item.
Each hit lines the item up with the document, and the words that agree at their places are counted.  Words added or
left out shift the rest of a passage, so the places that agree in neighbouring alignments count together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponflow.llm.licenses import words_of
from couponflow.llm.storage import written

#: Which words of a window are hashed: five each.
MASKS = ("11111", "1101011", "110010011")
#: Share of an item's words that must agree, or words in a row that are a quotation even where the rest is missing.
SIMILARITY, QUOTED = 0.8, 13
#: Benchmark seeds sent to every executor at once; more are joined block by block.
SEEDS_PER_BLOCK = 1_000_000


def _seeds(words: Column, at: Column, masks: list[str]) -> Column:
    """The hash of each mask laid on ``words`` from ``at`` on; null where it runs past the end."""
    return F.array(
        *[
            F.when(
                at + len(mask) <= F.size(words),
                F.xxhash64(F.lit(mask), *[F.get(words, at + i) for i, bit in enumerate(mask) if bit == "1"]),
            )
            for mask in masks
        ]
    )


def _positions(words: Column, masks: list[str]) -> Column:
    """Every place where the shortest mask fits; none in shorter texts."""
    last = F.size(words) - min(map(len, masks))
    return F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document and benchmark item it holds: ``doc_id``, ``text_key`` (a hash of the
    text), ``item_id``, ``start`` (word where the item would start), ``matched`` and ``item_words``.

    An item is held if at least ``similarity`` of its words stand in the document at the same relative
    places, give or take as many words added or left out as may differ, or if ``QUOTED`` of them stand there in a row.
    Items of fewer than five words must stand there whole.  Null and empty texts match nothing.
    Repeated rows give one result; items with equal texts each give theirs.

    Documents are read in place.  The benchmark goes to them in blocks of ``SEEDS_PER_BLOCK`` seeds, one
    scan each, however large it is.
    """
    items = benchmark.select("item_id", words_of("text").alias("item")).distinct()
    items = items.withColumn("item_key", F.xxhash64("item_id", "item"))
    seeds = items.agg(F.sum(F.greatest(F.size("item"), F.lit(0)) * len(MASKS))).first()[0] or 0
    blocks = seeds // SEEDS_PER_BLOCK + 1
    # Items too short for the masks are seeds of their own; texts are searched only for lengths that occur.
    short = items.select(F.size("item").alias("n")).where(F.col("n").between(1, min(map(len, MASKS)) - 1)).distinct().collect()
    found = None
    for block in range(blocks):
        part = items.where(F.pmod("item_key", F.lit(blocks)) == block)
        hits = _hits(docs, part.where(F.size("item") >= min(map(len, MASKS))), list(MASKS))
        for n in sorted(r["n"] for r in short):
            hits = hits.unionByName(_hits(docs, part.where(F.size("item") == n), ["1" * n]))
        found = hits if found is None else found.unionByName(hits)
    spare = F.col("item_words") * (1 - similarity)
    near = F.filter("hits", lambda h: F.abs(h["back"] - F.col("best.back")) <= spare)
    return (
        found.groupBy("doc_id", "text_key", "item_id", "item_words")
        .agg(F.collect_set(F.struct(F.size("places").alias("n"), (-F.col("start")).alias("back"), "places")).alias("hits"), F.max("run").alias("run"))
        .withColumn("best", F.array_max("hits"))
        .withColumn("matched", F.size(F.array_distinct(F.flatten(near["places"]))))
        .where((F.col("matched") >= F.col("item_words") * similarity) | (F.col("run") >= QUOTED))
        .select("doc_id", "text_key", "item_id", (-F.col("best.back")).alias("start"), "matched", "item_words")
    )


def _hits(docs: DataFrame, items: DataFrame, masks: list[str]) -> DataFrame:
    """Each alignment of an item with a text that a seed gives: where the item would start, the ``places`` in it that
    agree, and the longest ``run`` of these."""
    seeds = (
        items.select("item_key", "item", _positions(F.col("item"), masks).alias("at"))
        .select("item_key", "at", F.explode(_seeds(F.col("item"), F.col("at"), masks)).alias("seed"))
        .where("seed is not null")
        .groupBy("seed")
        .agg(F.collect_list(F.struct("item_key", "at")).alias("places"))
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), words_of("text").alias("words")
    )
    placed = texts.select("*", _positions(F.col("words"), masks).alias("here"))
    hashed = placed.select("*", F.explode(_seeds(F.col("words"), F.col("here"), masks)).alias("seed"))
    agrees = lambda i: F.coalesce(F.get("words", F.col("start") + i) == F.get("item", i), F.lit(False))
    places = F.filter(F.sequence(F.lit(0), F.size("item") - 1), agrees)
    run = F.aggregate(
        "places", F.struct(F.lit(-2).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("longest")),
        lambda a, i: F.struct(
            i.alias("last"), F.when(i == a["last"] + 1, a["run"] + 1).otherwise(1).alias("run"),
            F.greatest(a["longest"], F.when(i == a["last"] + 1, a["run"] + 1).otherwise(1)).alias("longest"),
        ),
        lambda a: a["longest"],
    )
    return (
        hashed.join(F.broadcast(seeds), "seed")
        .select("doc_id", "text_key", "words", "here", F.explode("places").alias("place"))
        .select("doc_id", "text_key", "words", "place.item_key", (F.col("here") - F.col("place.at")).alias("start"))
        .join(F.broadcast(items), "item_key")
        .select("doc_id", "text_key", "item_id", "start", places.alias("places"), F.size("item").alias("item_words"))
        .select("*", run.alias("run"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; null and empty texts stay."""
    # Written, so that Spark knows how few they are and need not shuffle the texts to meet them.
    keys = written(find_passages(docs, benchmark, similarity).select("text_key").distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_key"))
    return rows.join(keys, "text_key", "left_anti").select("doc.*")
