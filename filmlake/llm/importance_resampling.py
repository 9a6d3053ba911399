"""Drawing the documents that look most like a target collection.

Features are runs of consecutive words, hashed into buckets. A bucket's gain says how much commoner it is
in the target than in the documents. A document's weight is the sum of its gains, and random noise of
Gumbel shape turns the highest scores into a sample without replacement. Batches are taken apart by Arrow's own
string kernels: every distinct word or run is hashed once, and gains are looked up and added by document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.shared import stored, whole_text

#: What separates words: all of ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Text that is taken apart at a time.
_SLICE_BYTES = 16_000_000
#: Noise is drawn from a hash of this many values.
_HASHES = 1 << 32


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, joined by a space, in ``buckets`` buckets by their CRC-32."""

    longest: int = 1
    buckets: int = 10_000


def text_features(texts: pa.Array, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every feature, and each text's number of words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    owner, words = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
    real = pc.greater(pc.binary_length(words), 0)  # a separator at either end leaves an empty piece
    owner, coded = owner[real.to_numpy(zero_copy_only=False)], pc.filter(words, real).dictionary_encode()
    names, codes = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy().astype(np.int64)
    buckets, owners, runs, n_words = [], [], codes, len(names)
    run_names = names
    for length in range(1, features.longest + 1):
        if length > 1:  # a run is the run before it and one word more; only distinct pairs are joined and hashed
            ends = codes[length - 1:]
            inside = owner[length - 1:] == owner[:len(ends)]
            pairs, found = np.unique(np.where(inside, runs[:len(ends)] * n_words + ends, -1), return_inverse=True)
            run_names = [b"" if p < 0 else run_names[p // n_words] + b" " + names[p % n_words] for p in pairs.tolist()]
            runs = found
        hashed = np.fromiter((zlib.crc32(name) % features.buckets for name in run_names), np.int64, len(run_names))
        whole = slice(None) if length == 1 else inside
        buckets.append(hashed[runs][whole])
        owners.append(owner[:len(runs)][whole])
    return np.concatenate(buckets), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have a bounded size together; a larger text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype(np.int64)
    part = np.cumsum(sizes) // _SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(starts, starts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def bucket_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket. Each task adds up its own first."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for part in _slices(batch, "text"):
                total += np.bincount(text_features(part["text"], features)[0], minlength=features.buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    counts = np.zeros(features.buckets, np.int64)
    rows = texts.select(whole_text("text").alias("text")).mapInArrow(count, "bucket long, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # a row for each bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of a bucket's share in the target over its share in the documents, rounded down.

    One is added to every count.
    """
    n = len(docs)
    ratio = (target + 1) * float(docs.sum() + n) / ((docs + 1) * float(target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, features: Features) -> DataFrame:
    """Per row: doc_id, n_words, n_features and weight, the sum of its features' gains."""
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, "text"):
                buckets, owners, n_words = text_features(part["text"], features)
                order = np.argsort(owners, kind="stable") if features.longest > 1 else slice(None)
                sums = np.concatenate([[0], np.cumsum(gains[buckets[order]])])
                n = np.bincount(owners, minlength=len(part))
                ends = np.cumsum(n)
                yield pa.record_batch({"doc_id": part["doc_id"], "n_words": n_words, "n_features": n,
                                       "weight": sums[ends] - sums[ends - n]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, features: Features | None = None, percent: int = 10,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` percent of the documents with at least ``min_words`` words, those most like ``target`` likelier.

    One row per document: doc_id, n_features, weight, score and rank (1 for the highest score, NULL if it isn't drawn).
    Both tables have a column ``text``; NULL and empty texts have no features and weigh 0. Equal scores go by the smaller
    doc_id. Rows that repeat a doc_id are drawn each on their own, a NULL doc_id has the noise of an empty one, and
    further columns are not read.
    """
    features = features or Features()
    gains = bucket_gains(bucket_counts(docs, features), bucket_counts(target, features))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(_HASHES))
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(document_weights(docs, gains, features).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("eligible")))
    rows, eligible = scored.agg(F.count(F.lit(1)), F.count(F.when(F.col("eligible"), 1))).first()
    # Ranks without a single task for all rows: ranges of the order are sorted side by side, and each starts where the
    # one before ends. The number of a row holds its range in the upper bits and its place there in the lower 33.
    ranges = max(1, -(-rows // 1_000_000))
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc()]
    placed = stored(scored.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                    .withColumn("number", F.monotonically_increasing_id()))
    part, place = F.shiftright("number", 33), F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())  # a row for each range
    starts, total = {}, 0
    for number, n in sizes:
        starts[number], total = total, total + n
    first = F.lit(0).cast("long")
    if starts:
        first = F.element_at(F.create_map(*[F.lit(v).cast("long") for pair in starts.items() for v in pair]), part)
    rank = first + place + 1
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("eligible") & (rank <= percent * eligible // 100), rank).alias("rank"))
