"""Near copies, benchmark passages and packing, against brute force on made-up texts."""

from __future__ import annotations

import os
import random
import zlib
from difflib import SequenceMatcher

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from couponflow.llm import decontamination, near_duplicates, packing
from couponflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, n long, component_id string"


def family(rng, size, copies, edits):
    """A text and copies of it with some words replaced."""
    words = [f"w{rng.randrange(5000)}" for _ in range(size)]
    out = [" ".join(words)]
    for _ in range(copies):
        own = list(words)
        for at in rng.sample(range(size), rng.randrange(edits + 1)):
            own[at] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(own))
    return out


def brute_force(texts, width, percent):
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            same = len(sets[i] & sets[j])
            if same and 100 * same >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_near_duplicates(spark):
    rng = random.Random(1)
    texts = family(rng, 120, 150, 9) + family(rng, 60, 40, 4) + family(rng, 9, 5, 1)
    texts += ["one", "One", "one two", "", None, "  \t ", " ".join(f"u{i}" for i in range(30000))]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    want = brute_force(rows, 3, 85)
    df = spark.createDataFrame([(i, t, 0, "") for i, t in [*rows, rows[0]]] + [(None, "one", 0, "")], SCHEMA)
    got = near_duplicates.near_duplicates(df, 3, 85).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == want[r.doc_id]
            assert r.kept == (r.doc_id == r.component_id)
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_near_duplicates_at_the_threshold(spark):
    """Exactly 85 % in common, though only 18 of the 32 hashes in their sketches agree."""
    rng = random.Random(2584)
    words = [f"w{rng.randrange(10**6)}" for _ in range(1112)]
    other = list(words)
    for at in range(5, 1085, 36):
        other[at] = f"x{rng.randrange(10**6)}"
    df = spark.createDataFrame([(1, " ".join(words), 0, ""), (2, " ".join(other), 0, "")], SCHEMA)
    assert {r.component_id for r in near_duplicates.near_duplicates(df, 3, 85).collect()} == {1}


def test_common_phrases_do_not_make_texts_overlap(spark):
    """Made-up texts of phrases that others use too, in another order: most of their shingles are known, none is a copy."""
    rng = random.Random(4)
    phrases = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(6)) for _ in range(3000)]
    texts = [" ".join(rng.sample(phrases, 60)) for _ in range(400)]
    texts.append(texts[0] + " and more")
    df = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)], SCHEMA)
    sketches = near_duplicates._sketches(df, 3).withColumnRenamed("doc_id", "node")
    found = {r.node for r in near_duplicates._overlapping(sketches, 80).collect()}
    assert {0, 400} <= found and len(found) < 200


def test_components_of_a_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(100, 101), (102, 101)], "a long, b long")
    )
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in (100, 101, 102)}


def test_benchmark_passages(spark):
    rng = random.Random(2)
    item = [f"q{rng.randrange(900)}" for _ in range(40)]
    swapped = list(item)
    for at in (3, 11, 17, 24, 33):
        swapped[at] = "other"
    filler = " ".join(f"f{i}" for i in range(50))
    longer, quoted = item[:20] + ["added"] + item[20:], item[:20]
    passages = [item, swapped, [], quoted, item[:10], longer, item[:17] + item[18:], "four short words here".split()]
    texts = [f"{filler} {' '.join(p)} {filler}" for p in passages] + ["", None, "four short other words here"]
    df = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)] + [(0, texts[0], 0, "")], SCHEMA)
    benchmark = spark.createDataFrame(
        [(7, " ".join(item)), (8, "four short words here"), (9, None), (None, "")], "item_id long, text string"
    )
    got = sorted((r.doc_id, r.item_id, r.start, r.matched) for r in decontamination.find_passages(df, benchmark).collect())
    assert got == [(0, 7, 50, 40), (1, 7, 50, 35), (3, 7, 50, 20), (5, 7, 50, 40), (6, 7, 49, 39), (7, 8, 50, 4)]
    kept = decontamination.drop_contaminated(df, benchmark)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4, 8, 9, 10]
    assert decontamination.find_passages(df, benchmark.limit(0)).count() == 0
    assert decontamination.find_passages(df.limit(0), benchmark).count() == 0


def test_recall_of_edited_benchmark_passages(spark):
    """Made-up items of many lengths, each quoted with a tenth of its words replaced, added or left out, found as a
    plain comparison of word sequences finds them."""
    rng = random.Random(12)
    items = [[f"w{rng.randrange(3000)}" for _ in range(rng.randrange(12, 80))] for _ in range(120)]
    rows = []
    for i, item in enumerate(items):
        edited = list(item)
        for _ in range(max(1, len(item) // 10)):
            at, kind = rng.randrange(len(edited)), rng.randrange(3)
            edited[at : at + (kind < 2)] = ["new"] * (kind != 1)
        rows.append((i, " ".join(f"f{rng.randrange(3000)}" for _ in range(30)) + " " + " ".join(edited), 0, ""))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}

    def holds(text, item):
        blocks = SequenceMatcher(None, text, item, autojunk=False).get_matching_blocks()
        return sum(b.size for b in blocks) >= 0.8 * len(item)

    held = {(i, i) for i, item in enumerate(items) if holds(rows[i][1].split(), item)}
    assert all(i == j for i, j in found) and len(found & held) >= 0.9 * len(held) and len(held) > 100


def test_packing(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["word " * n for n in (1, 50, 700, 1023, 1024, 5000)] + ["", None, "a  b\n\n c's <|endoftext|> ²é", "x" * 3000]
    df = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)] + [(None, "word", 0, "")], SCHEMA)
    rows = packing.pack_documents(df, folder).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = rows[rows.doc_id == i].sort_values("start")
        assert (pieces.doc_tokens == len(ids)).all() and pieces.length.sum() == len(ids)
        for p in pieces.itertuples():
            assert zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes()) == p.ids_crc32
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024
    assert packing.pack_documents(df.limit(0), folder).count() == 0


def test_best_filling_is_the_closest():
    rng = random.Random(3)
    for _ in range(60):
        lengths = [rng.randrange(1, 60) for _ in range(9)]
        counts = {x: lengths.count(x) for x in lengths}
        used = packing.best_filling(100, counts)
        sums = {sum(x for k, x in enumerate(lengths) if m >> k & 1) for m in range(512)}
        assert sum(x * n for x, n in used.items()) == max(s for s in sums if s <= 100)
        assert all(n <= counts[x] for x, n in used.items())
