"""Packing documents into token sequences of one length with little padding.

Documents are cut into full windows and a remainder. How many remainders share which combination of
lengths is solved from their histogram: combinations of up to three lengths that fill a window are
enumerated, their repeat counts fitted by non-negative least squares and rounded down, and what is
left is packed greedily. The histogram has a fixed number of classes, so the plan's size does not
depend on the data; Spark then deals the pieces into the planned places by their rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.shared import stored, whole_text
from filmlake.llm.tokens import ID_BYTES, encoder

WINDOW = 4096
END_ID = 2
#: Lengths are rounded up to a multiple of this for planning.
STEP = 16


def _fit_counts(patterns: np.ndarray, wanted: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose combinations come closest to the wanted histogram (least squares)."""
    bound = np.abs(patterns).sum(0).max() * np.abs(patterns).sum(1).max()
    x = ahead = np.zeros(patterns.shape[1])
    speed = 1.0
    for _ in range(steps):  # projected gradient steps with momentum
        new = np.maximum(0, ahead - patterns.T @ (patterns @ ahead - wanted) / bound)
        faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
        ahead = new + (speed - 1) / faster * (new - x)
        x, speed = new, faster
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """How often to repeat which combination of size classes, using up ``counts`` exactly.

    ``counts[c]`` is the number of pieces of class c, which take c units each; a sequence has
    ``len(counts) - 1`` units. Returns (repeats, pieces per class).
    """
    room = len(counts) - 1
    left = counts.astype(np.int64).copy()
    plan: list[tuple[int, dict[int, int]]] = []

    def use(pattern: dict[int, int], repeats: int) -> None:
        if repeats > 0:
            for c, k in pattern.items():
                left[c] -= k * repeats
            plan.append((repeats, pattern))

    use({room: 1}, int(left[room]))
    combinations = [(a, b, room - a - b) for a in range(room // 3 + 1) for b in range(max(a, 1), (room - a) // 2 + 1)]
    if left.any() and combinations:
        matrix = np.zeros((room + 1, len(combinations)))
        for parts in range(3):
            np.add.at(matrix, ([c[parts] for c in combinations], range(len(combinations))), 1)
        matrix[0] = 0
        fitted = _fit_counts(matrix, left)
        for i in np.argsort(-fitted):
            if fitted[i] < 1:
                break
            pattern = {int(c): int(matrix[c, i]) for c in set(combinations[i]) if c}
            use(pattern, min(int(fitted[i]), *(int(left[c]) // k for c, k in pattern.items())))
    while left.any():
        pattern, gap = {}, room
        for c in np.flatnonzero(left)[::-1].tolist():
            if k := min(int(left[c]), gap // c):
                pattern[c] = k
                gap -= k * c
        use(pattern, min(int(left[c]) // k for c, k in pattern.items()))
    return plan


class _Places:
    """Looks up the sequence of the n-th piece of a class."""

    def __init__(self, plan: list[tuple[int, dict[int, int]]], classes: int):
        entries: list[list[tuple[int, int, int]]] = [[] for _ in range(classes)]
        used, sequence = [0] * classes, 0
        for repeats, pattern in plan:
            for c, k in pattern.items():
                entries[c].append((used[c], sequence, k))
                used[c] += k * repeats
            sequence += repeats
        self._tables = [np.array(e, np.int64).reshape(-1, 3) for e in entries]

    def sequence(self, classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        out = np.empty(len(ranks), np.int64)
        for c in np.unique(classes):
            at, table = classes == c, self._tables[c]
            row = table[np.searchsorted(table[:, 0], ranks[at], side="right") - 1]
            out[at] = row[:, 1] + (ranks[at] - row[:, 0]) // row[:, 2]
        return out


def token_pieces(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Each document's pieces: doc_id, start, length, ids_crc32, doc_tokens, size_class, part, nth.

    ``nth`` numbers the pieces of a class within the task ``part`` that cut them.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), [0] * (window // STEP + 1)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].array, encoder(tokenizer).encode(batch["text"]), strict=True):
                ids = memoryview(ids + end)
                n = len(ids) // ID_BYTES
                for start in range(0, n, window):
                    length = min(window, n - start)
                    c = -(-length // STEP)
                    piece = ids[ID_BYTES * start:ID_BYTES * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(piece), n, c, part, seen[c]))
                    seen[c] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size_class",
                                              "part", "nth"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text")).mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size_class int, part int, nth long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Where each piece of each document goes: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document is its token ids followed by the end id, so an empty or NULL text is the end id alone.
    ``window`` is a multiple of 16. Only remainders shorter than a window share a sequence, whole.
    Repeated rows are packed as often as they occur, and further columns are not read.
    """
    pieces = stored(token_pieces(docs, tokenizer, window))
    per_part = pieces.groupBy("size_class", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(window // STEP + 1, np.int64)
    for c, n in per_part.groupBy("size_class").agg(F.sum("n")).collect():  # a row for each class
        counts[c] = n
    places = _Places(plan_sequences(counts), len(counts))

    @F.pandas_udf("long")
    def sequence(classes: pd.Series, ranks: pd.Series) -> pd.Series:
        return pd.Series(places.sequence(classes.to_numpy(), ranks.to_numpy()))

    earlier = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_part.select("size_class", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = (pieces.join(firsts, ["size_class", "part"])
              .withColumn("sequence_id", sequence("size_class", F.col("first") + F.col("nth"))))
    before = (Window.partitionBy("sequence_id").orderBy(F.col("length").desc(), "doc_id", "start")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
