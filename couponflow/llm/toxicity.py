"""Score toxicity by the nearest labelled examples.

Examples and documents are TF-IDF vectors over all words of the examples; words that go with the toxic label weigh more.
A block-max inverted index finds a document's nearest examples by exact cosine: each word's postings are cut into blocks,
whose largest weights bound what any example in them can reach, so blocks that can't hold a nearest one are never opened.
Words of many examples would open every block; their weights stand in full rows and are multiplied for many texts at once.
The examples vote, weighted by nearness, and are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.llm.labelled import training_rows

#: Labelled documents that serve as examples, at most.
SAMPLE = 3_000
#: Examples in a block of the index, and how many nearest ones vote.
BLOCK, NEAREST = 64, 15
#: Share of the examples from which on a word's weights stand in a full row, and texts compared at once.
COMMON, TEXTS = 1 / 16, 64
#: Least evidence (log-likelihood ratio) that a word goes with the toxic label, and how much more such words weigh.
EVIDENCE, TELLING = 20.0, 5.0
#: Weight of the share of toxic examples against the votes.
PRIOR = 0.1
_WORD = re.compile(r"[^\W\d_]+")


def word_counts(text: str | None) -> Counter:
    """How often a text holds each word, lower-cased."""
    return Counter(_WORD.findall((text or "").lower()))


def _within(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of several ranges, one range after the other, and the range that each belongs to."""
    size = end - first
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) + (first - size.cumsum() + size)[of], of


class Examples:
    """Labelled examples and their block-max inverted index, in plain arrays."""

    def __init__(self, ids: list[int], labels: list[int], counts: list[dict[str, int]]):
        both, toxic = Counter(), Counter()
        for label, count in zip(labels, counts, strict=True):
            both.update(count.keys())
            toxic.update(count.keys() if label else ())
        both = dict(both.most_common())
        self.column = {word: i for i, word in enumerate(both)}  # the most frequent words come first
        self.share = (sum(labels) + 0.5) / (len(labels) + 1)
        self.weight, telling = self._weights(
            np.array(list(both.values()), "float64"), np.array([toxic[w] for w in both], "float64"), len(labels), sum(labels)
        )

        def alike(example):  # alike examples share blocks, which tightens the bounds
            words = sorted(example[2], key=lambda w: (-example[2][w], w))
            return [w for w in sorted(words) if telling[self.column[w]]], words[:2], example[0]

        held = sorted(zip(ids, labels, counts, strict=True), key=alike)
        self.ids = np.array([e[0] for e in held], "int64")
        self.labels = np.array([e[1] for e in held], "float64")
        at = np.repeat(np.arange(len(held)), [len(e[2]) for e in held])
        column = np.array([self.column[w] for e in held for w in e[2]], "int64")
        value = (1 + np.log(np.array([n for e in held for n in e[2].values()], "float64"))) * self.weight[column]
        value /= np.sqrt(np.bincount(at, value**2, len(held)))[at]
        order = np.lexsort((at, column))
        at, value, column = at[order].astype("int32"), value[order], column[order]
        self.rows = np.zeros((sum(n >= COMMON * len(held) for n in both.values()), len(held)))
        rare = np.searchsorted(column, len(self.rows))
        self.rows[column[:rare], at[:rare]] = value[:rare]
        self.at, self.value, column = at[rare:], value[rare:], column[rare:]
        # A block of a word's postings begins where the word or the block of examples changes.
        block = self.at // BLOCK
        new = np.ones(len(block), bool)
        new[1:] = (column[1:] != column[:-1]) | (block[1:] != block[:-1])
        self.start = np.append(np.flatnonzero(new), len(block))
        self.block = block[new]
        self.highest = np.maximum.reduceat(self.value, self.start[:-1]) if len(block) else self.value
        self.first = np.searchsorted(column[new], np.arange(len(self.column) + 1))

    @staticmethod
    def _weights(both: np.ndarray, toxic: np.ndarray, rows: int, positive: int) -> tuple[np.ndarray, np.ndarray]:
        """Each word's weight, from the number of all and of toxic examples that hold it, and whether it is telling."""
        idf = np.log(rows / both) + 0.1
        if not 0 < positive < rows:
            return idf, np.zeros(len(both), bool)
        share, clean = positive / rows, both - toxic
        part = lambda n, expected: n * np.log(np.maximum(n, 0.5) / expected)
        ratio = 2 * (part(toxic, both * share) + part(clean, both * (1 - share)))
        telling = (ratio > EVIDENCE) & (toxic / positive > 3 * clean / (rows - positive))
        return np.where(telling, TELLING, 1.0) * idf, telling

    def vector(self, count: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """The columns of a text's known words and their weights, a vector of length 1."""
        known = [(self.column[w], n) for w, n in count.items() if w in self.column]
        column, n = np.array(known, "int64").reshape(-1, 2).T
        weight = (1 + np.log(n)) * self.weight[column]
        return column, weight / np.sqrt(weight @ weight) if len(weight) else weight

    def nearest(self, counts: list[dict[str, int]], k: int = NEAREST) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``k`` examples of largest cosine above 0, and the cosines; ties go to earlier examples."""
        vectors, common = [self.vector(c) for c in counts], np.zeros((len(counts), len(self.rows)))
        for row, (column, weight) in zip(common, vectors):
            full = column < len(self.rows)
            row[column[full]] = weight[full]
        return [self._nearest(*v, part, k) for v, part in zip(vectors, common @ self.rows)]

    def _nearest(self, column: np.ndarray, weight: np.ndarray, cosine: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of one vector, given what its common words add to each cosine."""
        if not len(column):
            return np.zeros(0, "int64"), np.zeros(0)
        place, of = _within(self.first[column], self.first[column + 1])
        block, weight = self.block[place], weight[of]
        starts = np.arange(0, len(cosine), BLOCK)
        bound = np.maximum.reduceat(cosine, starts) + np.bincount(block, self.highest[place] * weight, len(starts)) + 1e-9

        def opened(blocks: np.ndarray) -> np.ndarray:
            """The cosines of the examples in some blocks, 0 elsewhere."""
            here = blocks[block]
            posting, of = _within(self.start[place[here]], self.start[place[here] + 1])
            rare = np.bincount(self.at[posting], self.value[posting] * weight[here][of], len(cosine))
            return (cosine + rare) * np.repeat(blocks, BLOCK)[: len(cosine)]

        first = np.zeros(len(bound), bool)
        first[np.argsort(-bound, kind="stable")[:4]] = True
        found = opened(first)
        least = np.partition(found, -k)[-k] if len(found) >= k else 0.0
        found = np.round(found + opened(~first & (bound >= least)), 12)
        best = np.flatnonzero(found >= max(np.partition(found, -k)[-k] if len(found) >= k else 0.0, 1e-12))
        best = best[np.lexsort((best, -found[best]))[:k]]
        return best, found[best]

    def scores(self, texts: list[str | None]) -> Iterator[tuple[float, list[int]]]:
        """For each text the probability that it is toxic, and the ids of the examples that say so."""
        for n in range(0, len(texts), TEXTS):
            for at, cosine in self.nearest([word_counts(text) for text in texts[n : n + TEXTS]]):
                votes = cosine @ self.labels[at] + PRIOR * self.share
                yield float(votes / (cosine.sum() + PRIOR)), self.ids[at].tolist()


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Examples:
    """The index over at most ``sample`` labelled documents, whole texts; without any, every text gets
    the same score."""

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [word_counts(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "label": batch["label"],
                "words": [list(c) for c in counts], "counts": [list(c.values()) for c in counts],
            })

    rows = training_rows(docs, labels, "toxic", sample)
    found = rows.mapInPandas(described, "doc_id long, label int, words array<string>, counts array<int>").collect()
    found.sort(key=lambda r: (r.doc_id, r.words))
    return Examples([r.doc_id for r in found], [r.label for r in found], [dict(zip(r.words, r.counts)) for r in found])


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``evidence`` (ids of the nearest examples, nearest first).

    Null and empty texts, and texts without a word of the examples, get the share of toxic examples and no
    evidence.  Repeated rows and null ids pass through; other columns are left out.
    """
    # Plain values only: workers may not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(examples.__dict__)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Examples.__new__(Examples)
        model.__dict__.update(shared.value)
        for batch in batches:
            found = list(model.scores(batch["text"].tolist()))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"].astype("Int64"), "score": [s for s, _ in found], "evidence": [e for _, e in found]}
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(scored, "doc_id long, score double, evidence array<long>")
