"""Text quality scores from histogram gradient-boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents and flattened into arrays, so that
whole batches of documents are scored by array lookups. Scoring reads each text once, in place:
nothing is shuffled, and the other columns of the documents pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.llm.shared import unused_names, whole_text

_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".?;:",
    "commas": b",",
    "exclamations": b"!",
    "symbols": b"#*$%&|<>@^~_=+\\/{}[]",
    "newlines": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_CLASS_OF_BYTE = np.zeros((256, len(_CLASSES)))
for _i, _members in enumerate(_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members), _i] = 1

STATISTICS = [*_CLASSES, "log_words", "word_length", "distinct_words", "commonest_word", "distinct_lines",
              "capitalised_words", "short_words"]


def document_statistics(text: str | None) -> list[float]:
    """Shares and lengths that describe a whole text, in the order of ``STATISTICS``. Empty or NULL: zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS_OF_BYTE / len(raw)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in raw.split(b"\n") if line]
    n = len(words)
    return [*shares.tolist(), float(np.log1p(n)), sum(map(len, words)) / n, len(counts) / n,
            max(counts.values()) / n, len(set(lines)) / len(lines), sum(map(bytes.istitle, words)) / n,
            sum(c for w, c in counts.items() if len(w) <= 3) / n]


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth. Row t holds tree t; node i has children 2i+1 and 2i+2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        at_row = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[at_row, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, smoothing: float = 5.0) -> BoostedTrees:
    """Fit boosted trees for 0/1 labels on gradient histograms of binned statistics.

    Without rows the score is 0.5; with one class only it is constant and close to that class.
    """
    n, width = rows.shape
    base = float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5)))
    inner = 2 ** depth - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), base)
    if len(np.unique(labels)) < 2:
        return model
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            gains = np.zeros((count, width))
            cuts = np.zeros((count, width), np.int64)
            for f in range(width):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, gradient, count * bins).reshape(count, bins).cumsum(1)
                h = np.bincount(cell, curvature, count * bins).reshape(count, bins).cumsum(1)
                left = g ** 2 / (h + smoothing)
                right = (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smoothing)
                gain = (left + right - g[:, -1:] ** 2 / (h[:, -1:] + smoothing))[:, :len(edges[f])]
                if gain.size:
                    cuts[:, f] = gain.argmax(1)
                    gains[:, f] = gain.max(1)
            for k in range(count):
                f = int(gains[k].argmax())
                if gains[k, f] > 1e-9:
                    model.features[t, first + k] = f
                    model.thresholds[t, first + k] = edges[f][cuts[k, f]]
            node = 2 * node + 1 + (rows[np.arange(n), model.features[t][node]] > model.thresholds[t][node])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, curvature, inner + 1)
        model.leaves[t] = rate * g / (h + smoothing)
        total += model.leaves[t][leaf]
    return model


def is_held_out(doc_id: str = "doc_id", folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept out of learning: a fixed share of the ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Fit on at most ``max_rows`` labelled documents that are not held out.

    ``labels`` has doc_id and quality (0 or 1); rows with a NULL in either are passed over. The sample
    is spread evenly by a hash of the id. It is the only thing that reaches Spark's driver: one row
    of statistics per sampled document.
    """
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~is_held_out())
              .select(F.col("doc_id").alias("_labelled"), F.col("quality").cast("double").alias("_label"))
              .orderBy(F.xxhash64("_labelled"), "_labelled", "_label").limit(max_rows))
    statistics = F.pandas_udf(lambda texts: texts.map(document_statistics), T.ArrayType(T.DoubleType()))
    found = (docs.select("doc_id", whole_text("text").alias("text"))
             .join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled"))
             .select("_label", statistics("text").alias("_row")).toPandas())
    rows = np.array(found["_row"].tolist(), dtype=float).reshape(len(found), len(STATISTICS))
    return fit_trees(rows, found["_label"].to_numpy(float))


def with_quality(docs: DataFrame, model: BoostedTrees, column: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 for every whole text, empty and NULL ones included.

    A column that already has the name is replaced; repeated rows are scored alike.
    """
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([document_statistics(t) for t in texts], dtype=float).reshape(len(texts), len(STATISTICS))
        return pd.Series(model.scores(rows))

    scored = F.pandas_udf(score, "double").asNondeterministic()  # so that a filter on it doesn't run it twice
    return docs.withColumn(column, scored(whole_text("text")))


def keep_good(docs: DataFrame, model: BoostedTrees, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns."""
    [quality] = unused_names(docs, "quality")
    return with_quality(docs, model, quality).where(F.col(quality) >= threshold).drop(quality)
