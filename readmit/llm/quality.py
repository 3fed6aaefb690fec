"""Quality classifier: histogram gradient-boosted trees over document statistics.

One pass turns every text into a row of statistics; trees are fitted on a
bounded sample of labelled rows and applied as flat arrays, a batch at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from readmit.llm.words import text_slices, word_hashes
from readmit.session import materialize

SAMPLE_ROWS = 20_000  # labelled rows, drawn evenly from all, that the trees are fitted on
ACCEPT_SCORE = 0.7

#: Byte classes whose shares are statistics: each is a set of bytes; the last one is everything else.
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'-()\"", b"!?", b"|", b"*#$%&@^~_=+<>/\\[]{}`", bytes(range(128, 256))]
_CLASS_OF = np.full(256, len(_CLASSES), np.int64)
for _i, _c in enumerate(_CLASSES):
    _CLASS_OF[list(_c)] = _i
N_STATISTICS = len(_CLASSES) + 1 + 7


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; all zeros for null, empty and blank texts except the byte shares."""
    out = np.zeros((len(texts), N_STATISTICS), np.float32)
    shares = len(_CLASSES) + 1
    for row, raw, at in text_slices(texts):
        n = np.diff(at)
        owner = np.repeat(np.arange(len(n)) * shares, n)
        rows = out[row : row + len(n)]
        rows[:, :shares] = np.bincount(owner + _CLASS_OF[raw], minlength=len(n) * shares).reshape(-1, shares) / np.maximum(n, 1)[:, None]
        words, first, length = word_hashes(raw, at)
        for i, (lo, hi) in enumerate(zip(first[:-1], first[1:])):
            if hi > lo:
                _, counts = np.unique(words[lo:hi], return_counts=True)
                size = length[lo:hi]
                rows[i, shares:] = (
                    np.log1p(hi - lo), size.mean(), size.std(), len(counts) / (hi - lo), counts.max() / (hi - lo),
                    (words[lo + 1 : hi] == words[lo : hi - 1]).sum() / (hi - lo), (size > 20).mean())
    return out


@dataclass
class Trees:
    """Complete trees of one depth as arrays: inner nodes (trees, 2**depth - 1), leaves (trees, 2**depth)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Fit boosted trees to 0/1 labels; splits are chosen from histograms of binned statistics.

    Without rows the score is 0.5 for all; with one label value it is near that value.
    """
    n, width = x.shape
    mean = (y.sum() + 1) / (n + 2)
    out = Trees(np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf), np.zeros((trees, 2**depth)), float(np.log(mean / (1 - mean))))
    if not n:
        return out
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)], 1)  # bin > b means x > cuts[b]
    total = np.full(n, out.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            cell = ((node[:, None] * width + np.arange(width)) * bins + binned).ravel()
            shape = (2**level, width, bins)
            g, h = (np.bincount(cell, np.repeat(v, width), np.prod(shape)).reshape(shape).cumsum(2) for v in (slope, weight))
            rest_g, rest_h = g[..., -1:] - g, h[..., -1:] - h
            gain = g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge) - g[..., -1:] ** 2 / (h[..., -1:] + ridge)
            gain[(h < 1) | (rest_h < 1)] = 0
            best = gain.reshape(2**level, -1).argmax(1)
            feature, cut = best // bins, best % bins
            useful = gain.reshape(2**level, -1).max(1) > 1e-9
            for i in np.flatnonzero(useful):
                out.feature[t, 2**level - 1 + i] = feature[i]
                out.threshold[t, 2**level - 1 + i] = cuts[feature[i]][cut[i]]
            node = 2 * node + (useful[node] & (binned[np.arange(n), feature[node]] > cut[node]))
        g, h = np.bincount(node, slope, 2**depth), np.bincount(node, weight, 2**depth)
        out.leaf[t] = rate * g / (h + ridge)
        total += out.leaf[t][node]
    return out


def score_quality(docs: DataFrame, labels: DataFrame, held_out=None, sample_rows: int = SAMPLE_ROWS, accept: float = ACCEPT_SCORE) -> DataFrame:
    """Score every document's text by a classifier fitted on labelled documents.

    ``held_out`` is a condition on doc_id; such rows are never learned from.
    Returns doc_id, held_out, score (0 to 1) and predicted (1 from ``accept``
    on).  Null and empty texts get the score of an empty text.  Rows with a
    null label are not learned from; without any labelled row every score is
    0.5.  Rows that repeat a doc_id are scored one by one.
    """

    def measured(batches):
        for batch in batches:
            x = text_statistics(batch["text"])
            values = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), N_STATISTICS).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "x"])

    held_out = F.lit(False) if held_out is None else held_out
    stats = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measured, "doc_id long, x array<float>"), "text-statistics")
    known = labels.where("quality is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("y")).where(~held_out)
    share = sample_rows / max(known.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    sample = stats.join(known.where(draw < share), "doc_id").select("x", "y").toPandas()
    x = np.stack(sample.x).astype(np.float32) if len(sample) else np.zeros((0, N_STATISTICS), np.float32)
    trees = fit_trees(x, sample.y.to_numpy(float))

    def scored(batches):
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(trees.score(x))], ["doc_id", "score"])

    return stats.mapInArrow(scored, "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))
