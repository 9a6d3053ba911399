"""Drawing documents that look like a target, against a plain calculation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmlake.llm.importance_resampling import Features, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_draws(docs, target, longest, percent, buckets, seed=2024):
    """The same draws, one text and one feature at a time."""
    def found(text):
        words = WORD.findall((text or "").translate(UPPER))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % buckets
                            for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    ours = Counter(b for _, t in docs for b in found(t)[1])
    theirs = Counter(b for t in target for b in found(t)[1])
    total, wanted = sum(ours.values()), sum(theirs.values())
    rows = []
    for doc_id, text in docs:
        n_words, features = found(text)
        weight = sum(math.floor(1000 * math.log((theirs[b] + 1) * (total + buckets) / ((ours[b] + 1) * (wanted + buckets))))
                     for b in features)
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(features), weight, score, n_words >= 20])
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(drawn[:percent * len(drawn) // 100])}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=repr)


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_match_a_plain_calculation(spark, make_docs, odd_rows, small_dir, longest):
    rows = [(r[0], r[1]) for r in odd_rows] + [
        (100 + r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    rows += [(900, "ÉTÉ, Straße 42x! " * 9), (901, "..."), (902, "one\x00two|three " * 10)]
    target = spark.read.parquet(f"{small_dir}/benchmark.parquet").unionByName(
        spark.createDataFrame([(-1, None), (-2, "")], "item_id long, text string"))
    docs = make_docs(rows).withColumn("score", F.lit("clash")).withColumn("rank", F.lit("clash"))
    found = resample(docs, target, Features(longest, 500), percent=30)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    texts = [r["text"] for r in target.collect()]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_draws(rows, texts, longest, 30, 500)


def test_empty_tables(spark, make_docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert resample(make_docs([]), empty).count() == 0
    assert [tuple(r) for r in resample(make_docs([(1, "a " * 30)]), empty, percent=100).select("doc_id", "rank").collect()] == [(1, 1)]
