"""Ranked search, against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from filmlake.llm import lexical_search
from filmlake.llm.lexical_search import BallTree, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs, items, k=20):
    def terms(text):
        return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in TERM.findall(text or "")]

    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in found]
    n_docs, total = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(w for _, c in found for w in c)
    out = []
    for item_id, text in items:
        scores = []
        for (doc_id, counts), n in zip(found, sizes, strict=True):
            score = 0
            for w in terms(text):
                if tf := counts[w]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                    m = 100 - 25 + (25 * n * n_docs) // total
                    score += weight * ((1000000000 * tf) // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, i + 1, None if null else doc_id, -score) for i, (score, null, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=repr)


def test_search_matches_scoring_everything(spark, make_docs, odd_rows, small_dir, monkeypatch):
    rows = [(r[0], r[1]) for r in odd_rows] + [
        (100 + r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    rows += [(1000 + i, f"Tied words {i % 2} x") for i in range(60)]
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    items += [(-1, "tied WORDS tied"), (-2, None), (-3, "!?"), (-4, "seven ß 漢字 Seven"), (None, "one two")]
    docs = make_docs(rows).withColumn("score", F.lit("clash")).withColumn("item_id", F.lit(5))
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    wanted = plain_search(rows, items)
    found = search_documents(docs, table)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == wanted
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 3000)  # several groups of items
    assert sorted((tuple(r) for r in search_documents(docs, table).collect()), key=repr) == wanted
    assert search_documents(docs, table.limit(0)).count() == search_documents(docs.limit(0), table).count() == 0


def test_balls_hold_their_members_and_are_skipped():
    rng = np.random.default_rng(4)
    n, width, groups = 3000, 60, 4
    dense = rng.integers(0, 50, (n, width)) * (rng.random((n, width)) < 0.1)
    dense[:, 0] += 1
    kinds = rng.integers(0, groups, n)
    dense[np.arange(n), 1 + kinds] += 2000  # documents of one kind lie close together
    rows, columns = np.nonzero(dense)
    tree = BallTree(rows, columns, dense[rows, columns], n, width)
    queries = rng.integers(0, 3, (width, 5)).astype(float)
    queries[1:1 + groups] = 0
    queries[3] = 1
    exact, limits = dense @ queries, tree.limits(queries)
    for leaf in range(2 ** tree.levels):
        for j in range(5):
            members, scores = tree.leaf_scores(leaf, queries[:, j])
            assert (scores == exact[members, j]).all() and scores.max() <= limits[2 ** tree.levels - 1 + leaf, j]
    opened, search = 0, tree.search(queries[:, 0], limits[:, 0], 1.0)
    leaf = next(search)
    best = np.sort(exact[:, 0])[-20]
    while leaf is not None:
        opened += 1
        try:
            leaf = search.send(best)
        except StopIteration:
            leaf = None
    assert opened < 2 ** tree.levels / 2
