"""Groups of documents with identical texts.

Each text gets a polynomial fingerprint. Chunks are fingerprinted side by side and combined by
length-shifted arithmetic, so a huge text needs no more memory than a block of chunks. Texts whose
fingerprints and lengths agree are then compared chunk by chunk, and only identical ones form a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.llm.shared import stored, unused_names, whole_text

CHUNK_BYTES = 4096
_BLOCK_CHUNKS = 256
# Two primes just under 2^31: products of residues fit 62 bits.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    for i in range(1, n):
        out[i] = int(out[i - 1]) * base % prime
    return out


_POWERS = [_powers(b, p, CHUNK_BYTES) for b, p in zip(BASES, PRIMES, strict=True)]


def combine(left: int, left_bytes: int, right: int, lane: int) -> int:
    """Fingerprint of two texts joined, from the fingerprint of each and the length of the first."""
    return (left + pow(BASES[lane], left_bytes, PRIMES[lane]) * right) % PRIMES[lane]


def fingerprint(raw: bytes) -> int:
    """62-bit polynomial fingerprint of a byte string: two residues side by side."""
    lanes = []
    for lane, (powers, prime) in enumerate(zip(_POWERS, PRIMES, strict=True)):
        total = 0
        for start in range(0, len(raw), CHUNK_BYTES * _BLOCK_CHUNKS):
            block = np.frombuffer(raw, np.uint8, min(len(raw) - start, CHUNK_BYTES * _BLOCK_CHUNKS), start)
            whole = len(block) // CHUNK_BYTES * CHUNK_BYTES
            # A chunk's sum stays below 4096 * 255 * 2^31 < 2^63.
            hashes = (block[:whole].reshape(-1, CHUNK_BYTES) * powers).sum(1) % prime if whole else []
            tail = int((block[whole:] * powers[:len(block) - whole]).sum()) % prime
            for i, h in enumerate([*hashes, tail]):
                total = combine(total, start + i * CHUNK_BYTES, int(h), lane)
        lanes.append(total)
    return lanes[0] << 31 | lanes[1]


@F.pandas_udf(T.LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t.encode("utf-8", "replace")) for t in texts], dtype="int64")


def _differing(docs: DataFrame, groups: DataFrame, chunk_bytes: int) -> DataFrame:
    """Keys of ``groups`` (doc_id, fingerprint, n_bytes) whose texts aren't all the same, once for each place that differs.

    Chunks at the same place are reduced to their smallest and largest value before they are shuffled,
    so a text with any number of copies costs one chunk per task.
    """
    members = groups.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id", "fingerprint", "n_bytes"])
    raw = docs.select("doc_id", whole_text("text").cast("binary").alias("raw"))
    last = F.greatest((F.octet_length("raw") - 1) / chunk_bytes, F.lit(0)).cast("int")
    chunks = (raw.join(members, "doc_id")
              .where(F.octet_length("raw") == F.col("n_bytes"))
              .select("fingerprint", "n_bytes", "raw", F.explode(F.sequence(F.lit(0), last)).alias("place"))
              .select("fingerprint", "n_bytes", "place",
                      F.expr(f"substring(raw, place * {chunk_bytes} + 1, {chunk_bytes})").alias("chunk")))
    return (chunks.groupBy("fingerprint", "n_bytes", "place")
            .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
            .where(F.col("low") != F.col("high")).select("fingerprint", "n_bytes"))


def exact_groups(docs: DataFrame, fingerprints=_fingerprints, chunk_bytes: int = 1 << 16) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of identical texts the row with the largest doc_id stays. NULL counts as an empty text, so all of
    these form one group. A NULL doc_id ranks below every other; repeated rows with the id that stays
    are all marked kept (:func:`drop_exact_duplicates` leaves one of them). Further columns of ``docs`` are not read.
    """
    key = ["fingerprint", "n_bytes"]
    text = whole_text("text")
    narrow = stored(docs.select("doc_id", fingerprints(text).alias("fingerprint"),
                                F.octet_length(text).alias("n_bytes"), F.sha2(text, 256).alias("text_sha256")))
    members = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    groups = stored(narrow.groupBy(*key).agg(*members).where("group_size > 1"))
    clashes = stored(_differing(docs, narrow.join(groups, key, "left_semi").select("doc_id", *key), chunk_bytes))
    if not clashes.isEmpty():  # texts that differ in spite of equal fingerprints are told apart by their digest
        narrow = (narrow.join(clashes.distinct().withColumn("clash", F.lit(True)), key, "left")
                  .withColumn("tie", F.when(F.col("clash"), F.col("text_sha256")).otherwise("")).drop("clash"))
        key = [*key, "tie"]
        groups = stored(narrow.groupBy(*key).agg(*members).where("group_size > 1"))
    return narrow.join(groups, key, "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("group_size").isNull(), True)
        .otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`exact_groups` drops, columns unchanged.

    Rows that repeat both the kept id and its text come back once. Rows with a NULL id and a text that
    no numbered document has all stay.
    """
    groups = stored(exact_groups(docs).where("group_size > 1"))
    key, sha = unused_names(docs, "key", "sha")
    named = groups.select(F.col("doc_id").alias(key), F.col("text_sha256").alias(sha), "kept")
    dropped = named.where(~F.col("kept")).select(key, sha)
    again = stored(named.where(F.col("kept") & F.col(key).isNotNull()).groupBy(key, sha).count().where("count > 1").select(key, sha))
    digest = F.sha2(whole_text("text"), 256)
    left = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col(key)) & (digest == F.col(sha)), "left_anti")
    if again.isEmpty():
        return left
    same = (F.col("doc_id") == F.col(key)) & (digest == F.col(sha))
    return left.join(again, same, "left_anti").unionByName(
        left.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))
