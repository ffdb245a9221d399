"""The conversation trie, URL filters and hard negatives against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from couponflow.llm import hard_negatives as hn
from couponflow.llm import prefix_trie as pt
from couponflow.llm import url_filter as uf

TURNS = "conv_id long, turn int, role string, text string, path string"


def all_prefixes(rows, others=()):
    """The trie by its definition: every prefix of every conversation, with all its members."""
    said = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, (role or "", text or "")))
    paths = {c: tuple(t[2] for t in sorted(turns)) for c, turns in said.items()} | {c: () for c in others if c not in said}
    members, below = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in members:
        if path:
            below[path[:-1]].append(path)
    leaves, saved, out = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        ids = members[path]
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = sum(saved[p] for p in below[path]) + (len(ids) - 1) * (len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c in sorted(ids) if paths[c] == path)
        parent = min(members[path[:-1]]) if path else None
        out.append((min(ids), len(path), parent, len(ids), len(below[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("container", [3, 2_000])
def test_trie_equals_all_prefixes(spark, monkeypatch, container):
    """Made-up turns: few different texts, so conversations share beginnings, and one that many had."""
    monkeypatch.setattr(pt, "CONTAINER", container)
    monkeypatch.setattr(pt, "IDS_PER_PIECE", 4)
    rnd = random.Random(4)
    rows = [(c, t, "user", rnd.choice(["hi", "no 😀", "why?"]), "x") for c in range(60) for t in range(rnd.randrange(1, 6))]
    rows += [(c, t, "user", "same", "x") for c in range(100, 140) for t in range(9)]
    rows += [(200, None, None, None, None), (200, 0, "user", "hi", "x"), (201, 0, "", "", "x"), (None, 0, "user", "hi", "x")]
    rows += [(202, 0, "user", "a" * 100_000, "x"), (2**60 + 1, 0, "user", "hi", "x")]
    others = [300, 301, 5]
    got = pt.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in others], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == all_prefixes(rows, others)


def test_trie_of_nothing(spark):
    assert pt.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_longest_listed_key_of_each_url(spark, monkeypatch):
    """A first filter that lets half of all foreign keys pass makes the cascade deep."""
    monkeypatch.setattr(uf, "FIRST", 1 / 2)
    rnd = random.Random(5)
    name = lambda: ".".join(rnd.choice("abcde") for _ in range(rnd.randrange(1, 5)))
    urls = [f"https://{name()}/{rnd.choice('xyz')}/{rnd.randrange(30)}?q=/a#b" for _ in range(400)]
    urls += urls[:3] + [None, "", "a.b/x", "http://", "http://A.B", "x://a?/x/1", "http://é.a/x/" + "1" * 50_000, "http://a..b/x"]
    keys = sorted({name() + rnd.choice(["", "/", "/x/", "/y/1", "/z/2"]) for _ in range(120)}) + [None, ""]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, host string")
    lists = {"listed": spark.createDataFrame([(k,) for k in keys + keys[:5]], "key string"), "none": spark.createDataFrame([], "key string")}
    got = uf.match_lists(pages, lists)
    assert got.columns == ["page_id", "url", "host", "path", "listed", "none"]

    def fits(key, host, path):
        listed, slash, start = key.partition("/")
        return key and (host == listed or host.endswith("." + listed)) and path.startswith(slash + start)

    for row in got.collect():
        host, path = uf.split_url(row.url)
        fitting = sorted((len(k), len(k.partition("/")[0]), k) for k in keys if k and fits(k, host, path))
        assert (row.host, row.path, row.listed, row.none) == (host, path, fitting[-1][2] if fitting else None, None)
    assert uf.split_url("http://A.Éb?/x") == ("a.Éb", "")


def test_residues_give_exact_scores():
    rng = np.random.default_rng(1)
    for size, most in ((1, 2**22), (64, 30_000), (700, 2_000)):
        a, b = rng.integers(-most, most + 1, (20, size)), rng.integers(-most, most + 1, (30, size))
        largest = int(max((a * a).sum(1).max(), (b * b).sum(1).max()))
        primes = hn.primes_for(size, largest)
        assert (hn.exact_scores(a.astype(float), b.astype(float), primes) == a @ b.T).all()


def best_negatives(rows):
    """Every anchor against every row, with Python integers."""
    valid = {}
    for i, v, label in rows:
        if None not in (i, v, label) and len(v) == 3 and all(x is not None and np.isfinite(x) for x in v):
            valid[i] = min(valid.get(i, ([9e9], 0)), ([float(x) for x in v], label))
    ints = {i: ([int(np.floor(256 * x)) for x in v], label) for i, (v, label) in valid.items()}
    out = []
    for a in (i for i in ints if i % 50 == 0):
        score = {i: sum(x * y for x, y in zip(ints[a][0], v)) for i, (v, _) in ints.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if ints[i][1] == ints[a][1]][:5]:
            found = [i for i in order if ints[i][1] != ints[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(found[:3])]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    """Blocks of a few rows, many equal vectors, and rows that take no part."""
    monkeypatch.setattr(hn, "ROWS", 40)
    monkeypatch.setattr(hn, "ANCHORS", 4)
    rnd = random.Random(6)
    rows = [(i, [round(rnd.uniform(-1, 1), 1) for _ in range(3)], rnd.randrange(3)) for i in range(500)]
    rows += [(i, [0.5, 0.5, 0.5], i % 2) for i in range(600, 800)]
    rows += [(50, [-1.0, 0.0, 0.0], 1), (None, [1.0, 1.0, 1.0], 1), (900, None, 1), (950, [1.0, 1.0, 1.0], None)]
    rows += [(1000, [1.0, None, 1.0], 1), (1050, [1.0, float("nan"), 1.0], 1), (1100, [1.0], 1), (1150, [0.0, 0.0, 0.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("part", F.lit("x"))
    assert sorted(map(tuple, hn.hard_negatives(table).collect())) == best_negatives(rows)
    assert hn.hard_negatives(table.limit(0)).count() == 0
