"""Find near-duplicate documents with bottom-k sketches of their word shingles.

1. One hash function orders all shingles; the smallest hashes of a document are its sketch.  Documents with
   equal shingle sets become one text.
2. Inverted lists of retained values tell which texts overlap others enough to have a near copy at all.  Similar texts
   retain several values in a row alike; those that merely share common phrases seldom do, however many texts there are.
3. For these, lists of their rarest shared shingles give pairs to compare: two texts that are similar enough
   must meet in one.  Exact Jaccard confirms them.
4. Confirmed links give components, and each component keeps its smallest ``doc_id``.

Lists may hold a large part of all texts, so a long list is never paired out.  The text with the most widely
shared shingles leads it, and every other text is compared with the leader alone.  What is linked to the leader
is in one component.  A text that is not can still be linked to others in the list, but then it shares shingles
with them that the leader lacks: if all they share lay within the leader, and the leader were no larger than they,
the text would be linked to the leader as well.  So the list is split by such shingles, and no link is lost; where
the leader is larger and the margin small, the few texts in question are compared with the rest of the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.llm.components import connected_components
from couponflow.llm.storage import discard, written

#: Hashes in a sketch.
SKETCH = 32
#: From this percentage on, texts are set apart by two retained values in a row: similar ones have fewer than two such pairs
#: in common less than once in 10^7 times.  Below it, by single values.
PAIRED = 80
#: Parts that shared shingles are looked for in, one after the other, so that few are shuffled at once.
PARTS = 4
#: Lists with up to this many texts left to place compare these with all others; longer ones get a leader.
SHORT = 32
#: Word hashes that a worker keeps before it starts afresh.
KNOWN_WORDS = 500_000
_MULTIPLIERS = np.random.default_rng(3).integers(1, 2**63, 64, dtype="uint64") | np.uint64(1)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, width: int, known: dict[bytes, int]) -> np.ndarray:
    """The distinct hashes of a text's shingles of ``width`` words, ascending.

    Words are separated by ASCII white space, and A to Z are lower-cased.  A text of fewer words is one shingle;
    one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(known) > KNOWN_WORDS:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), "uint64", len(words))
    size = min(width, len(words))
    if not size:
        return np.zeros(0, "int64")
    n = len(words) - size + 1
    mixed = sum(hashes[i : i + n] * _MULTIPLIERS[i] for i in range(size)) + np.uint64(size)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _MULTIPLIERS[-1]
    return np.unique((mixed ^ (mixed >> np.uint64(29))).view("int64"))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``same`` (digest of the whole set) and ``sketch``."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Hashes()
        for batch in batches:
            sets = [shingles(text, width, known) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "n": [len(s) for s in sets],
                    "same": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "sketch": [s[:SKETCH] for s in sets],
                }
            )

    return docs.mapInPandas(sketched, "doc_id long, n long, same binary, sketch array<long>")


def _overlapping(texts: DataFrame, percent: int) -> DataFrame:
    """``node`` of the texts that share enough retained values with any others to be similar to one."""
    if percent >= PAIRED:
        in_a_row = lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))
        keys, least = F.zip_with(F.slice("sketch", 1, SKETCH - 1), F.slice("sketch", 2, SKETCH), in_a_row), 2
    else:
        keys, least = F.col("sketch"), 1
    values = texts.select("node", F.explode(keys).alias("value")).where("value is not null")
    shared = written(values.groupBy("value").count().where("count > 1").select("value"), "shared-values")
    nodes = written(values.join(shared, "value").groupBy("node").count().where(F.col("count") >= least).select("node"), "overlapping")
    discard(shared)
    return nodes


def _full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node``, ``n``, ``common``: the shingles found in other texts too, rarest first, and ``weight``, how often these occur."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Hashes()
        for batch in batches:
            sets = [shingles(text, width, known) for text in batch["text"]]
            yield pd.DataFrame({"node": batch["doc_id"], "n": [len(s) for s in sets], "shingles": sets})

    texts = docs.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi")
    sets = written(texts.mapInPandas(listed, "node long, n long, shingles array<long>"), "shingle-sets")
    parts = []
    for part in range(PARTS):
        mine = F.filter("shingles", lambda v: F.pmod(v, F.lit(PARTS)) == part)
        values = sets.select("node", "n", F.explode(mine).alias("value"))
        frequent = written(values.groupBy("value").count().where("count > 1"), "shared-shingles")
        common = values.join(frequent, "value").groupBy("node", "n").agg(F.collect_list(F.struct("count", "value")).alias("common"))
        parts.append(written(common, "shared-shingles"))
        discard(frequent)
    discard(sets)
    everything = parts[0]
    for part in parts[1:]:
        everything = everything.unionByName(part)
    common = everything.groupBy("node", "n").agg(F.array_sort(F.flatten(F.collect_list("common"))).alias("common"))
    weight = F.aggregate("common.count", F.lit(0).cast("long"), lambda a, b: a + b)
    compact = written(common.select("node", "n", F.col("common.value").alias("common"), weight.alias("weight")), "shingle-sets")
    discard(*parts)
    return compact


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) with both sides' sizes and common shingles, ``inter`` (how many they share) and ``linked``."""
    side = lambda x: sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("common").alias(f"common_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.withColumn("inter", F.size(F.array_intersect("common_a", "common_b")))
    return both.withColumn("linked", F.col("inter") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("inter")) * percent)


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """All links that matter for components, as ``a`` and ``b``."""
    # Similar texts share one of these: so few of a set's shingles may be missing from the other.
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("common"))
    lists = sets.where(spare > 0).select(
        F.explode(F.slice("common", F.lit(1), spare.cast("int"))).alias("key"), "node", "n", "weight", F.lit(True).alias("open")
    )
    found, used = None, ()
    while True:
        lists = written(lists, "lists")
        discard(*used)
        heads = lists.groupBy("key").agg(
            F.count(F.lit(1)).alias("size"),
            F.count_if("open").alias("left"),
            F.min("n").alias("least_n"),
            F.max(F.struct("weight", -F.col("node"), "node"))["node"].alias("lead"),
        )
        heads = written(heads.where("size > 1 and left > 0"), "lists")
        if not heads.take(1):
            discard(lists, heads)
            break
        entries = lists.select("key", "node", "open").join(heads, "key")
        few = entries.where(F.col("left") <= SHORT)
        placed = few.where("open").groupBy("key").agg(F.collect_list("node").alias("nodes"))
        pairs = (
            few.select("key", "node").join(placed, "key")
            .select("node", F.explode("nodes").alias("other")).where("node <> other")
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
            .distinct()
        )
        links = _compared(pairs, sets, percent).where("linked").select("a", "b")
        led = entries.where((F.col("left") > SHORT) & (F.col("node") != F.col("lead")))
        led = led.groupBy(F.col("node").alias("a"), F.col("lead").alias("b")).agg(F.min("least_n").alias("least_n"))
        led = written(_led(_compared(led, sets, percent), percent), "lists")
        links = written(links.unionByName(led.where("linked").select("a", "b")), "links")
        found = links if found is None else found.unionByName(links)
        used = (lists, heads, led)
        lists = (
            led.select("b", "a", (~F.col("linked")).alias("open"), F.explode("beyond").alias("value"))
            .select(F.xxhash64("b", "value").alias("key"), F.col("a").alias("node"), "open")
            .unionByName(led.where("rest").select(F.xxhash64("b").alias("key"), F.col("a").alias("node"), F.col("close").alias("open")))
            .groupBy("key", "node").agg(F.max("open").alias("open"))
            .join(sets.select("node", "n", "weight"), "node")
            .select("key", "node", "n", "weight", "open")
        )
    return found if found is not None else sets.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)


def _led(compared: DataFrame, percent: int) -> DataFrame:
    """``a``, its leader ``b``, ``linked``, and how the list goes on.

    ``beyond`` are shingles that the leader lacks, one of which ``a`` shares with whatever else it is linked to.
    That holds unless ``a`` is ``close``: not linked, but so near the leader that a smaller text could be linked
    to it within the leader.  Close and smaller texts are the ``rest``.
    """
    inter = F.size(F.array_intersect("common_a", "common_b"))
    least = F.ceil((F.col("n_a") + F.col("least_n")) * percent / (100 + percent)) - inter
    close = ~F.col("linked") & (least < 1)
    beyond = F.array_except("common_a", "common_b")
    few = F.greatest(F.lit(0), F.size(beyond) - F.greatest(least, F.lit(1)) + 1).cast("int")
    return compared.select(
        "a", "b", "linked", close.alias("close"), (close | (F.col("n_a") < F.col("n_b"))).alias("rest"),
        F.slice(beyond, F.lit(1), few).alias("beyond"),
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` reachable over links, and that document is
    kept.  Null and empty texts are linked to nothing.  Rows without ``doc_id`` take no part; they are returned
    with a null component and kept.  Repeated rows share a component.  Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = written(_sketches(docs, width), "sketches")
    able = rows.where("doc_id is not null and n > 0")
    texts = written(able.groupBy("same").agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")), "texts")
    nodes = _overlapping(texts, percent)
    sets = _full_sets(docs, nodes, width)
    groups = connected_components(_links(sets, percent))
    discard(nodes, sets)
    named = written(
        texts.join(groups, "node", "left").select("same", F.coalesce("component", "node").alias("component_id")), "groups"
    )
    discard(texts)
    return rows.join(named, "same", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
