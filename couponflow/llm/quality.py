"""Score text quality with a byte-level convolutional network written in numpy.

Filters slide over a document's UTF-8 bytes.  Their mean responses in overlapping chunks, and the squares
of these (large where a chunk repeats itself), feed hidden units; each unit's largest value over all chunks
enters one probability.  Chunks cover the whole document, however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.llm.labelled import held_out, training_rows

#: Labelled documents of each class that the network is fitted on, at most.
SAMPLE = 600
#: Bytes a filter sees, filters, hidden units.
WIDTH, FILTERS, HIDDEN = 4, 16, 12
#: A chunk has this many blocks of this many bytes; the next one starts half a chunk later.
BLOCKS, BLOCK = 4, 64
#: Bytes looked at together; bounds a task's memory for texts of any length.
PART = 1 << 18
EPOCHS, BATCH, RATE = 6, 32, 0.01


def _padded(text: str | None) -> np.ndarray:
    """A text's bytes, filled with zeros to whole half chunks, one chunk at least."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), "uint8")
    half = BLOCKS // 2 * BLOCK
    size = max(2, -(-len(raw) // half)) * half
    return np.concatenate([raw, np.zeros(size - len(raw), "uint8")])


class Network:
    """The network's weights, its forward pass and its gradient steps (Adam)."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype("float32")
        self.weights = {
            "filters": normal(WIDTH, 256, FILTERS, scale=0.5),
            "shift": np.zeros(FILTERS, "float32"),
            "hidden": normal(2 * FILTERS, HIDDEN, scale=0.4),
            "hidden_shift": np.full(HIDDEN, 0.1, "float32"),
            "out": normal(HIDDEN, scale=0.3),
            "out_shift": np.zeros(1, "float32"),
        }
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self.steps = 0
        self.look_up()

    def look_up(self) -> None:
        """Tabulate the filters by pairs of bytes, two look-ups a position instead of four."""
        f = self.weights["filters"]
        self.pairs = [(f[k][:, None] + f[k + 1]).reshape(-1, FILTERS) for k in (0, 2)]
        self.pairs[0] += self.weights["shift"]

    def responses(self, raw: np.ndarray) -> np.ndarray:
        """Each filter's response at each byte, zero on filling; ``raw`` has ``WIDTH`` - 1 bytes more."""
        n = len(raw) - WIDTH + 1
        pairs = raw[:-1].astype("uint16") * 256 + raw[1:]
        at = self.pairs[0][pairs[:n]]
        at += self.pairs[1][pairs[2 : n + 2]]
        np.maximum(at, 0, out=at)
        at[raw[:n] == 0] = 0
        return at

    def chunk_means(self, padded: np.ndarray) -> np.ndarray:
        """Mean responses of each chunk, one row each."""
        half = BLOCKS // 2 * BLOCK
        sums, sizes = [], []
        more = np.concatenate([padded, np.zeros(WIDTH - 1, "uint8")])
        for start in range(0, len(padded), PART):
            part = more[start : min(start + PART, len(padded)) + WIDTH - 1]
            n = len(part) - WIDTH + 1
            sums.append(self.responses(part).reshape(n // half, half, FILTERS).sum(1))
            sizes.append((part[:n] != 0).reshape(n // half, half).sum(1))
        total, size = np.concatenate(sums), np.concatenate(sizes)
        return (total[:-1] + total[1:]) / np.maximum(size[:-1] + size[1:], 1)[:, None]

    def hidden(self, means: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.maximum(np.hstack([means, means**2]) @ w["hidden"] + w["hidden_shift"], 0)

    def log_odds(self, text: str | None) -> float:
        best = self.hidden(self.chunk_means(_padded(text))).max(0)
        return float(best @ self.weights["out"] + self.weights["out_shift"][0])

    def learn(self, batch: list[np.ndarray], labels: np.ndarray) -> None:
        """One step on the documents of ``batch``; only chunks that gave some unit its largest value
        have a gradient."""
        w, half = self.weights, BLOCKS // 2 * BLOCK
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        chunks, inputs, slopes = [], [], []
        for padded, label in zip(batch, labels, strict=True):
            means = self.chunk_means(padded)
            hidden = self.hidden(means)
            top = hidden.argmax(0)
            best = hidden[top, np.arange(HIDDEN)]
            error = 1 / (1 + np.exp(-(best @ w["out"] + w["out_shift"][0]))) - label
            grad["out"] += error * best
            grad["out_shift"] += error
            for c in np.unique(top):
                back = np.where((top == c) & (best > 0), error * w["out"], 0)
                both = np.concatenate([means[c], means[c] ** 2])
                grad["hidden"] += np.outer(both, back)
                grad["hidden_shift"] += back
                slope = w["hidden"] @ back
                chunk = padded[c * half : (c + 2) * half]
                chunks.append(np.concatenate([chunk, padded[(c + 2) * half :][: WIDTH - 1], np.zeros(WIDTH, "uint8")]))
                inputs.append(max(1, np.count_nonzero(chunk)))
                slopes.append(slope[:FILTERS] + 2 * means[c] * slope[FILTERS:])
        raw = np.stack([c[: 2 * half + WIDTH - 1] for c in chunks])
        positions = np.lib.stride_tricks.sliding_window_view(raw, WIDTH, axis=1).reshape(-1, WIDTH)
        at = sum(w["filters"][k][positions[:, k]] for k in range(WIDTH)) + w["shift"]
        each = np.repeat(np.stack(slopes) / np.array(inputs)[:, None], 2 * half, axis=0)
        each = np.where((at > 0) & (positions[:, :1] != 0), each, 0)
        grad["shift"] += each.sum(0)
        for k in range(WIDTH):
            for f in range(FILTERS):
                grad["filters"][k, :, f] = np.bincount(positions[:, k], each[:, f], 256)
        self.steps += 1
        for k, g in grad.items():
            mean, square = self.moments[k]
            g = g / len(batch)
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w[k] -= RATE * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8)
        self.look_up()


def fit(texts: list[str], labels: np.ndarray, share: float, epochs: int = EPOCHS) -> Network:
    """A network fitted to ``texts``; ``share`` is label 1's share among all labelled documents that
    are not held out, which the sample need not keep."""
    network, rng = Network(), np.random.default_rng(11)
    padded = [_padded(t) for t in texts]
    for _ in range(epochs):
        order = rng.permutation(len(padded))
        for i in range(0, len(order), BATCH):
            part = order[i : i + BATCH]
            network.learn([padded[j] for j in part], labels[part])
    odds = lambda p: np.log(np.clip(p, 1e-3, 1 - 1e-3) / (1 - np.clip(p, 1e-3, 1 - 1e-3)))
    network.weights["out_shift"] += np.float32(odds(share) - odds(labels.mean() if len(labels) else share))
    return network


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """A network fitted to at most ``sample`` documents of each quality label, whole texts.

    Without labelled documents it is left at its start and gives scores near one half.
    """
    rows = training_rows(docs, labels, "quality", sample, per_class=True).orderBy("doc_id").toPandas()
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id").cast("long")))
    share = known.agg(F.avg("quality")).first()[0]
    return fit(list(rows["text"]), rows["label"].to_numpy("float32"), 0.5 if share is None else share)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """The rows of ``docs`` with their ``score`` from 0 to 1, as the structs ``doc`` and the column
    ``score``.  Null and empty texts get the score of an empty text; repeated rows and null ids stay."""
    weights = {k: v.copy() for k, v in network.weights.items()}
    schema = docs.select(F.struct("*").alias("doc"), F.lit(0.0).alias("score")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network()
        model.weights = weights
        model.look_up()
        for batch in batches:
            texts = batch.column("doc").field("text")
            odds = np.array([model.log_odds(t.as_py()) for t in texts], "float64")
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(1 / (1 + np.exp(-odds)))], ["doc", "score"])

    return docs.select(F.struct("*").alias("doc")).mapInArrow(scored, schema)
