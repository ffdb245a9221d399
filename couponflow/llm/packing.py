"""Pack tokenised documents into fixed-length training sequences.

Every document is cut into full windows and one remainder.  The remainders of a
group of documents are packed by minimum bin slack: a bitset subset-sum search
finds the multiset of remaining lengths that fills a window closest to its
capacity, the counts of each length are read back from the search, and the same
filling is repeated while those lengths last.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOW = 1024
#: Documents packed together; bounds what one task holds.
DOCS_PER_GROUP = 20_000

#: The pre-tokeniser's split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TOKENS = "doc_id long, doc_tokens long, crcs array<long>"
_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def document_encoder(folder: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids (unsigned 32-bit, little-endian), by the
    vocabulary ``byte_bpe_50k`` in ``folder``.

    Two libraries read the same vocabulary.  The faster one knows no special tokens, so texts that
    may hold one go to the other.
    """
    special = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    plain = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        if "<|" in text:
            return array("I", special.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", plain.encode_ordinary(text)).tobytes()

    return encode


def best_filling(capacity: int, counts: dict[int, int]) -> dict[int, int]:
    """The lengths, with how many of each, whose sum comes closest to ``capacity`` from below.

    Bit ``s`` of ``reach`` says that some choice of the lengths seen so far sums to ``s``.
    Each length enters in doubling batches, so any number of copies up to its count can be used.
    """
    reach, mask, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        left, batch = min(counts[length], capacity // length), 1
        while left:
            batch = min(batch, left)
            steps.append((length, batch, reach))
            reach |= (reach << (length * batch)) & mask
            left -= batch
            batch *= 2
        if reach >> capacity & 1:
            break
    total, used = reach.bit_length() - 1, defaultdict(int)
    for length, batch, before in reversed(steps):
        if not before >> total & 1:
            used[length] += batch
            total -= length * batch
    return dict(used)


def fill_windows(counts: dict[int, int], window: int = WINDOW) -> Iterator[tuple[list[int], int]]:
    """Fillings that use up ``counts`` (length to number): lengths in one window, and repeats.

    Each filling starts from the longest length left.
    """
    counts = {k: n for k, n in counts.items() if n}
    while counts:
        first = max(counts)
        counts[first] -= 1
        used = best_filling(window - first, {k: n for k, n in counts.items() if n})
        counts[first] += 1
        used[first] = used.get(first, 0) + 1
        times = min(counts[k] // n for k, n in used.items())
        for k, n in used.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
        yield [k for k, n in sorted(used.items(), reverse=True) for _ in range(n)], times


def _pack_group(rows: pd.DataFrame, window: int, groups: int) -> pd.DataFrame:
    pieces = rows["crcs"].map(len).to_numpy()
    doc = np.repeat(np.arange(len(rows)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    tokens = rows["doc_tokens"].to_numpy()
    length = np.minimum(window, tokens[doc] - start)
    sequence, offset = np.empty(len(doc), "int64"), np.zeros(len(doc), "int64")
    full = length == window
    made = int(full.sum())
    sequence[full] = np.arange(made)
    left = {}
    for k in np.unique(length[~full]):
        left[int(k)] = list(np.flatnonzero(length == k)[::-1])
    for lengths, times in fill_windows({k: len(v) for k, v in left.items()}, window):
        for _ in range(times):
            at = 0
            for k in lengths:
                i = left[k].pop()
                sequence[i], offset[i] = made, at
                at += k
            made += 1
    return pd.DataFrame(
        {
            "doc_id": rows["doc_id"].array[doc],
            "start": start,
            "length": length,
            "ids_crc32": np.concatenate(rows["crcs"].to_numpy()),
            "doc_tokens": tokens[doc],
            "sequence_id": sequence * groups + int(rows["part"].iloc[0]),
            "offset": offset,
        }
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document's tokens are its
    text's ids and ``end_id``; a null or empty text is ``end_id`` alone.  A null ``doc_id`` stays
    null and repeated rows are packed once each.  No rows give no pieces.

    Documents are tokenised where they are read, and only lengths and checksums move on.  Groups
    are dealt by hash and hold about ``DOCS_PER_GROUP`` documents at any input size.
    """
    groups = max(1, -(-docs.count() // DOCS_PER_GROUP))
    end = array("I", [end_id]).tobytes()

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = document_encoder(tokenizer_dir)
        for batch in batches:
            tokens, crcs = [], []
            for text in batch["text"]:
                ids = memoryview((encode(text) if text else b"") + end)
                tokens.append(len(ids) // 4)
                crcs.append([zlib.crc32(ids[i : i + 4 * window]) for i in range(0, len(ids), 4 * window)])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "doc_tokens": tokens, "crcs": crcs})

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInPandas(tokenise, _TOKENS)
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "doc_tokens", "crcs"), F.lit(groups)))
        .groupBy("part")
        .applyInPandas(lambda rows: _pack_group(rows, window, groups), _PIECES)
    )
