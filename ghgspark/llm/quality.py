"""Text quality: histogram gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents and flattened
into arrays, so that one numpy step moves all rows of a batch a level down.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is fitted on at most, those with the least hash of their id.
SAMPLE_ROWS = 20_000
REJECT_BELOW = 0.3

BYTE_GROUPS = {
    "upper": range(0x41, 0x5B),
    "lower": range(0x61, 0x7B),
    "digits": range(0x30, 0x3A),
    "spaces": (0x20, 0x09),
    "lines": (0x0A,),
    "stops": b".,;:",
    "shouts": b"!?",
    "bars": b"|/\\_*#=<>{}[]",
    "beyond_ascii": range(0x80, 0x100),
}
FEATURES = 12 + len(BYTE_GROUPS)


def statistics(text: str) -> list[float]:
    """Length, character mix, word shape and repetition of one whole text."""
    raw = text.encode()
    histogram = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    counts = Counter(words)
    n = max(1, len(words))
    pairs = len(set(zip(words, words[1:], strict=False)))
    lengths = np.fromiter(map(len, words), int, len(words)) if words else np.zeros(1, int)
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        lengths.mean(),
        lengths.std(),
        lengths.max(),
        len(counts) / n,
        pairs / n,
        max(counts.values(), default=0) / n,
        len(lines) / n,
        len(set(lines)) / len(lines),
        np.log1p(max(map(len, lines))),
        sum(c for w, c in counts.items() if len(w) <= 3) / n,
        *(histogram[list(group)].sum() / size for group in BYTE_GROUPS.values()),
    ]


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth; node i has the children 2i+1 and 2i+2."""

    prior: float
    feature: np.ndarray  # by tree and inner node
    threshold: np.ndarray  # larger values go right; infinity where a node isn't split
    leaf: np.ndarray  # by tree and leaf

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.prior)
        each = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), int)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64
) -> BoostedTrees:
    """Boost trees on the log loss; each split is the best edge of per-node gradient histograms.

    Without rows every prediction is 0.5.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = BoostedTrees(
        float(np.log(share / (1 - share))),
        np.zeros((trees, inner), int),
        np.full((trees, inner), np.inf),
        np.zeros((trees, leaves)),
    )
    if not len(rows):
        return model
    n, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)], axis=1)
    slot = np.arange(width) * bins + binned
    total = np.full(n, model.prior)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, int)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * bins + slot).ravel()
            g, h = (
                np.bincount(cell, np.repeat(w, width), many * width * bins).reshape(many, width, bins).cumsum(axis=2)
                for w in (slope, bend)
            )
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
            gain[(h < 1) | (h_all - h < 1)] = 0
            best = gain[:, :, :-1].reshape(many, -1).argmax(axis=1)
            f, b = np.divmod(best, bins - 1)
            split = gain[np.arange(many), f, b] > 1e-6
            model.feature[tree, first : first + many] = f
            model.threshold[tree, first : first + many] = np.where(split, edges[f, b], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), model.feature[tree, node]] > model.threshold[tree, node])
        g, h = (np.bincount(node - inner, w, leaves) for w in (slope, bend))
        model.leaf[tree] = rate * g / (h + 1)
        total += model.leaf[tree][node - inner]
    return model


def held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """Whether a document is kept from training: one id hash in ``folds`` is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % folds == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit on the texts of at most ``sample_rows`` labelled documents that aren't held out."""
    sample = (
        labels.select("doc_id", "quality")
        .where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out("doc_id"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = [[float(x) for x in statistics(t.as_py() or "")] for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["quality"], pa.array(measured, pa.list_(pa.float64()))], names)

    names = ["doc_id", "quality", "statistics"]
    measured = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "text", F.col("quality").cast("int"))
        .mapInArrow(measure, "doc_id long, quality int, statistics array<double>")
        .dropDuplicates(["doc_id"])
        .toPandas()
        .sort_values("doc_id")
    )
    rows = np.array(measured["statistics"].tolist(), float).reshape(-1, FEATURES)
    return fit_trees(rows, measured["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better), one row per input row; a null text counts as empty."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py() or "") for t in batch["text"]], float).reshape(-1, FEATURES)
            yield pa.record_batch([batch["doc_id"], pa.array(model.predict(rows))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good_texts(docs: DataFrame, model: BoostedTrees, least: float = REJECT_BELOW) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(t.as_py() or "") for t in batch["text"]], float).reshape(-1, FEATURES)
            yield batch.filter(pa.array(model.predict(rows) >= least))

    return docs.mapInArrow(keep, docs.schema)
