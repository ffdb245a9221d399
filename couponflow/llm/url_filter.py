"""Filter URLs by lists of hosts and paths, kept in cascades of Bloom filters.

The first filter of a cascade holds the listed keys.  The second holds those keys of the corpus that pass the first
though they are not listed, the third the listed keys that pass the second, and so on until none is left.  Every key
of the corpus took part, so the depth at which a key drops out tells exactly whether it is listed, and pages are
judged where they are read: no page is joined or moved.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.llm.storage import written

#: Share of foreign keys that pass the first filter, and each later one.
FIRST, LATER = 1 / 256, 1 / 2

_URL = re.compile(r"://([^/?#]*)([^?#]*)")
#: Lower-cases A to Z alone.
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path; both are empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def url_keys(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """All keys that a list could hold for a URL, the longest first, longer hosts before longer paths.

    A key is the host or one of its parent domains, and a beginning of the path with one of ``lengths``.
    """
    labels = host.split(".")
    domains = [d for i in range(len(labels)) if (d := ".".join(labels[i:]))]
    fitting = [n for n in lengths if n <= len(path)]
    return (d + path[:n] for d, n in sorted(((d, n) for d in domains for n in fitting), key=lambda x: (-len(x[0]) - x[1], -len(x[0]))))


def _passes(key: bytes, words: np.ndarray, hashes: int, depth: int) -> bool:
    """Whether all bits of ``key`` are set in the filter at ``depth``."""
    mixed = xxhash.xxh64_intdigest(b"%d:" % depth + key, 42)
    low, high = mixed & 0xFFFFFFFF, mixed >> 32 | 1
    places = ((low + i * high) % (len(words) * 64) for i in range(hashes))
    return all(int(words[at >> 6]) >> (at & 63) & 1 for at in places)


def listed_in(key: bytes, cascade: list[tuple[np.ndarray, int]]) -> bool:
    """Whether ``key``, one of those that the cascade was built over, is listed: it drops out at an odd depth."""
    depth = next((d for d, (words, hashes) in enumerate(cascade) if not _passes(key, words, hashes, d)), len(cascade))
    return depth % 2 == 1


def _filter(keys: DataFrame, count: int, depth: int) -> tuple[np.ndarray, int]:
    """A filter of the ``key`` column; the tasks set bits, and only the finished words reach the driver."""
    rate = LATER if depth else FIRST
    hashes = round(-math.log2(rate))
    words = math.ceil(count * hashes / math.log(2) / 64)
    mixed = F.xxhash64(F.concat(F.lit(f"{depth}:"), "key"))
    low, high = mixed.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(mixed, 32).bitwiseOR(F.lit(1).cast("long"))
    bits = keys.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)), lambda i: (low + i * high) % (words * 64))).alias("at"))
    one = F.expr("shiftleft(1L, cast(at % 64 as int))")
    found = bits.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(one).alias("mask")).toPandas()
    out = np.zeros(words, "int64")
    out[found["word"].to_numpy("int64")] = found["mask"].to_numpy("int64")
    return out.view("uint64"), hashes


def build_cascade(keys: DataFrame, urls: DataFrame, lengths: list[int]) -> list[tuple[np.ndarray, int]]:
    """The cascade of the listed ``keys`` (column ``key``) over all keys of ``urls`` (column ``url``).

    It takes about 13 bits for each listed key, 160 MB for a hundred million, and is held by the driver and every
    worker.  No other data are.
    """
    listed = written(keys.where("key <> ''").select("key").distinct(), "listed-keys")
    filters: list[tuple[np.ndarray, int]] = []

    def passing(rows: DataFrame, column: str, split: bool) -> DataFrame:
        """Distinct keys that pass the latest filter (and, for URLs, are cut into keys first)."""
        depth, latest = len(filters) - 1, filters[-1]

        def tested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = {k for x in batch[column] for k in (url_keys(*split_url(x), lengths) if split else (x,))}
                yield pd.DataFrame({"key": [k for k in found if _passes(k.encode(), *latest, depth)]}, dtype="str")

        return rows.select(column).mapInPandas(tested, "key string").distinct()

    inside, outside = listed, None
    while count := inside.count():
        filters.append(_filter(inside, count, len(filters)))
        if outside is None:
            foreign = passing(urls, "url", True).join(listed, "key", "left_anti")
        else:
            foreign = passing(outside, "key", False)
        inside, outside = written(foreign, "passing-keys"), inside
    return filters


def match_lists(pages: DataFrame, lists: dict[str, DataFrame]) -> DataFrame:
    """``pages`` with ``host``, ``path`` and, for each of ``lists``, its longest key that fits the ``url``.

    A list has a column ``key``: a host, or a host followed by the beginning of a path (``example.org/en/``).  It fits
    the host and all its subdomains, if the path begins so.  Of equally long keys the one with the longer host counts.

    A null URL, or one without ``://``, has an empty host and path and fits no key; neither does an empty or null key
    fit any URL.  Repeated pages are judged alike, and columns of ``pages`` that have the names of new ones are
    replaced.  A broken or very long URL is treated like any other.
    """
    cascades, lengths = {}, {}
    for name, keys in lists.items():
        sizes = keys.select(F.explode(F.array(F.length("key") - F.length(F.substring_index("key", "/", 1)))).alias("n"))
        lengths[name] = sorted(r["n"] for r in sizes.where("n is not null").distinct().collect())
        cascades[name] = build_cascade(keys, pages.select("url"), lengths[name])
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    def judged(url: pd.Series) -> pd.DataFrame:
        rows = []
        for host, path in map(split_url, url):
            fitting = (url_keys(host, path, lengths[name]) for name in lengths)
            longest = [next((k for k in keys if listed_in(k.encode(), c)), None) for keys, c in zip(fitting, shared.value.values())]
            rows.append((host, path, *longest))
        return pd.DataFrame(rows, columns=["host", "path", *lengths])

    fields = ", ".join(f"`{c}`: string" for c in ["host", "path", *lists])
    found = F.pandas_udf(judged, f"struct<{fields}>")(F.col("url").cast("string"))
    kept = [c for c in pages.columns if c not in ("host", "path", *lists)]
    return pages.select(*kept, found.alias("_found")).select(*kept, "_found.*")
