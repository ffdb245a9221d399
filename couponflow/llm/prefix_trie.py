"""The trie of all conversation beginnings, built as a burst trie.

A container holds the remaining turns of all conversations below one node.  It starts with everything below the
root.  While a container is too large for one task it bursts: its shared turns become heads of the trie, and the
next turn deals its conversations to smaller containers.  The remaining containers are sorted, each in one task, and
swept into nodes; the heads then add up what lies below them.

Equal conversations are merged first, so a conversation that many people had is one entry, and turns are carried as
digests, so texts are read once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.llm.storage import written

#: Distinct conversations that a container holds before it bursts.
CONTAINER = 2_000
#: Ids that are joined to one piece of text on their way into a digest.
IDS_PER_PIECE = 512

NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``path``: the root and the conversation's turns, each a digest and a text length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").alias("turn"), digest.alias("id"), F.length(text).cast("long").alias("size")).alias("said"),
    )
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        said = said.unionByName(ids, allowMissingColumns=True)
    root = F.array(F.struct(F.lit(b"").alias("id"), F.lit(0).cast("long").alias("size")))
    ordered = F.transform(F.array_sort(F.collect_list("said")), lambda s: F.struct(s["id"].alias("id"), s["size"].alias("size")))
    return said.where("conv_id is not null").groupBy("conv_id").agg(F.concat(root, ordered).alias("path"))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join runs of ids under one key, which arrive in order, to pieces of text."""
    for batch in batches:
        run = (batch["key"] != batch["key"].shift()).cumsum()
        rows = [
            (part["key"].iloc[0], len(ids := part["conv_id"]), ids.iloc[0], ",".join(map(str, ids)))
            for _, group in batch.groupby(run, sort=False)
            for part in (group.iloc[i : i + IDS_PER_PIECE] for i in range(0, len(group), IDS_PER_PIECE))
        ]
        yield pd.DataFrame(rows, columns=["key", "n", "least", "ids"])


def _digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each key, whose pieces arrive in order."""
    key, n, least, digest = None, 0, None, None
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.key != key:
                if key is not None:
                    done.append((key, n, least, digest.hexdigest()))
                key, n, least, digest = row.key, 0, row.least, hashlib.sha256()
            digest.update((("," if n else "") + row.ids).encode())
            n += row.n
        yield pd.DataFrame(done, columns=["key", "n", "least", "ends"])
    if key is not None:
        yield pd.DataFrame([(key, n, least, digest.hexdigest())], columns=["key", "n", "least", "ends"])


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """``path``, ``n``, ``least`` and ``ends`` (digest of all ids in order) of each distinct conversation.

    Ids are sorted by key and value over all tasks, so a key with very many ids is read by several; only their
    joined pieces meet, one after the other.
    """
    keyed = written(paths.select("conv_id", "path", F.md5(F.to_json(F.col("path.id"))).alias("key")), "conversation-paths")
    pieces = (
        keyed.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
        .mapInPandas(_pieces, "key string, n long, least long, ids string")
    )
    ends = (
        pieces.repartition("key").sortWithinPartitions("key", "least")
        .mapInPandas(_digested, "key string, n long, least long, ends string")
    )
    first = keyed.join(ends.withColumnRenamed("least", "conv_id"), ["key", "conv_id"])
    return first.select("path", "n", F.col("conv_id").alias("least"), "ends")


def _large(rows: DataFrame) -> DataFrame:
    """The containers with more than ``CONTAINER`` rows, with the number and text lengths of the turns that all share.

    All paths of a container share as many turns as the smallest and the largest of them.
    """
    low, high = F.col("low"), F.col("high")
    shorter = F.least(F.size(low), F.size(high))
    differs = F.array_position(F.transform(F.sequence(F.lit(1), shorter), lambda i: F.get(low, i - 1) == F.get(high, i - 1)), False)
    found = rows.groupBy("head").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n"), F.min("least").alias("least"), F.min("path").alias("low"),
        F.max("path").alias("high"), F.first("up").alias("up"), F.first("base").alias("base"), F.first("parent").alias("parent"),
    )
    large = found.where(F.col("rows") > CONTAINER).withColumn("shared", F.when(differs == 0, shorter).otherwise(differs - 1).cast("int"))
    return large.select(
        "head", "up", "base", "parent", "n", "least", "shared", F.slice(low, F.lit(1), F.col("shared"))["size"].alias("sizes")
    )


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of containers whose paths arrive in order.

    The stack holds the nodes of the current path.  A node is complete when a path leaves it; it is passed on when
    its parent is complete too and has a smallest conversation.
    """
    stack, path, head, up, out = [], [], None, None, []
    columns = [field.split() for field in (_NODE + ", up string").split(", ")]

    def complete() -> pd.DataFrame:
        kinds = {"long": "Int64", "string": "object"}
        frame = pd.DataFrame({name: pd.array([row[i] for row in out], kinds[kind]) for i, (name, kind) in enumerate(columns)})
        out.clear()
        return frame

    def close() -> None:
        node = stack.pop()
        node["saved"] += (node["n"] - 1) * node["size"]
        leaves = node["leaves"] or 1
        row = [node["least"], node["depth"], node["parent"], node["n"], len(node["below"]), leaves, node["saved"], node["ends"], None]
        for child in node["below"]:
            child[2] = node["least"]
        out.extend(node["below"])
        if stack:
            above = stack[-1]
            above["n"] += node["n"]
            above["least"] = min(above["least"], node["least"])
            above["leaves"] += leaves
            above["saved"] += node["saved"]
            above["below"].append(row)
        else:
            row[8] = up
            out.append(row)

    for batch in batches:
        for row in batch.itertuples(index=False):
            ids = list(row.ids)
            shared = 0
            if row.head == head:
                while shared < min(len(ids), len(path)) and ids[shared] == path[shared]:
                    shared += 1
            while len(stack) > shared:
                close()
            head, path, up = row.head, ids, row.up
            parent = None if up is None else int(row.parent)
            for i in range(shared, len(ids)):
                stack.append({
                    "depth": row.base + i, "size": int(row.sizes[i]), "parent": parent, "n": 0, "least": row.least,
                    "leaves": 0, "saved": 0, "below": [], "ends": NO_ENDS,
                })
            stack[-1].update(n=row.n, ends=row.ends)
            stack[-1]["least"] = min(stack[-1]["least"], row.least)
        yield complete()
    while stack:
        close()
    yield complete()


def _head_nodes(heads: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes of ``heads``, and in ``up`` the head above, for the first node of each.

    ``below`` are the topmost nodes of the containers that each head was dealt to.
    """
    under = below.groupBy(F.col("up").alias("head")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    last = F.col("at") == F.col("shared") - 1
    size_from = F.aggregate(F.slice("sizes", F.col("at") + 1, F.col("shared")), F.lit(0).cast("long"), lambda a, b: a + b)
    return heads.join(under, "head").select("*", F.explode(F.sequence(F.lit(0), F.col("shared") - 1)).alias("at")).select(
        F.col("least").alias("conv_id"),
        (F.col("base") + F.col("at")).alias("depth"),
        F.when(F.col("at") == 0, F.col("parent")).otherwise(F.col("least")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(last, F.col("children")).otherwise(F.lit(1)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") + (F.col("n") - 1) * size_from).alias("saved_tokens"),
        F.when(last, F.coalesce("ends", F.lit(NO_ENDS))).otherwise(NO_ENDS).alias("ends_sha256"),
        F.when(F.col("at") == 0, F.col("up")).alias("up"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node of ``depth`` d stands for the first d turns of its ``n_convs`` members; ``conv_id`` is the smallest of them
    and ``parent_conv_id`` that of the node above (null for the root, depth 0).  ``n_children`` counts the nodes right
    below, ``n_leaves`` the childless ones in the whole subtree.  ``saved_tokens`` adds up, over the subtree, the code
    points that sharing a node's last text saves.  ``ends_sha256`` digests the ids of members that end here.

    Turns are ordered by ``turn``, null first, and by content where numbers repeat; repeated rows are turns of their
    own.  Null roles and texts count as empty.  ``conversations`` may name further ``conv_id`` that have no turns.
    Rows without ``conv_id`` take no part, and without any conversation there is no node.  Other columns are left out.
    The turns of one conversation are held by one task, as digests of 16 bytes.
    """
    spark = turns.sparkSession
    rows = _distinct_paths(_paths(turns, conversations)).select(
        F.lit("").alias("head"), F.lit(None).cast("string").alias("up"), F.lit(0).cast("long").alias("base"),
        F.lit(None).cast("long").alias("parent"), "path", "n", "least", "ends",
    )
    rows = written(rows, "trie-container")
    containers, bursts = None, []
    while True:
        heads = written(_large(rows), "trie-heads")
        if not heads.take(1):
            containers = rows if containers is None else containers.unionByName(rows)
            break
        small = rows.join(heads.select("head"), "head", "left_anti")
        containers = small if containers is None else containers.unionByName(small)
        above = heads.select("head", F.col("least").alias("above"), "shared")
        dealt = written(rows.join(above, "head"), "trie-dealt")
        ended = dealt.where(F.size("path") == F.col("shared")).select("head", "ends")
        bursts.append(written(heads.join(ended, "head", "left"), "trie-heads"))
        turn = F.get("path", F.col("shared"))["id"]
        rows = written(
            dealt.where(F.size("path") > F.col("shared")).select(
                F.md5(F.concat(F.col("head").cast("binary"), turn)).alias("head"), F.col("head").alias("up"),
                (F.col("base") + F.col("shared")).alias("base"), F.col("above").alias("parent"),
                F.slice("path", F.col("shared") + 1, F.size("path")).alias("path"), "n", "least", "ends",
            ),
            "trie-container",
        )
    swept = (
        containers.repartition("head").sortWithinPartitions("head", "path")
        .select("head", "up", "base", "parent", F.col("path.id").alias("ids"), F.col("path.size").alias("sizes"), "n", "least", "ends")
        .mapInPandas(_sweep, _NODE + ", up string")
    )
    nodes = written(swept, "trie-nodes")
    found = nodes
    for heads in reversed(bursts):
        rolled = written(_head_nodes(heads, found.where("up is not null")), "trie-nodes")
        found = found.unionByName(rolled)
    return found.drop("up")
