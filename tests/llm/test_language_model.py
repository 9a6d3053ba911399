"""The n-gram model against counting n-grams in dictionaries."""

from __future__ import annotations

import math
import mmap
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.llm import language_model
from filmlake.llm.language_model import score_texts
from filmlake.llm.ngram_trie import STEPS, NgramTrie, Smoothing, pack_rising, quantised, unpack_rising


def plain_scores(rows, smoothing):
    """rows: (doc_id, text, training). Per row what the model returns, from plain counts."""
    def tokens(text):
        return [w.lower().encode() if w.isascii() else w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]

    before = smoothing.order - 1
    padded = [[b" start"] * before + tokens(text) + [b" end"] for _, text, _ in rows]
    counts = [Counter() for _ in range(smoothing.order + 1)]
    contexts = [Counter() for _ in range(smoothing.order)]
    for words, (_, _, training) in zip(padded, rows, strict=True):
        for i in range(before, len(words) if training else 0):
            for n in range(1, smoothing.order + 1):
                counts[n][tuple(words[i - n + 1:i + 1])] += 1
            for n in range(1, smoothing.order):
                contexts[n][tuple(words[i - n:i])] += 1
    total, distinct = sum(counts[1].values()), len(counts[1])
    out = []
    for words, (doc_id, _, training) in zip(padded, rows, strict=True):
        base = score = known = 0
        for i in range(before, len(words)):
            c = counts[1][(words[i],)]
            known += c > 0
            base += math.log10((c + 1) / (total + distinct + 1))
            share = (c - smoothing.discount if c else smoothing.discount * max(distinct, 1)) / max(total, 1)
            top, bottom = smoothing.share * share, smoothing.share
            for n, weight in enumerate(smoothing.weights, 1):
                top += weight * counts[n + 1][tuple(words[i - n:i + 1])]
                bottom += weight * contexts[n][tuple(words[i - n:i])]
            score += math.log10(top / bottom)
        out.append((doc_id, training, len(words) - before, known, total, base, score))
    return sorted(out, key=repr)


@pytest.mark.parametrize("small_slots", [False, True])
def test_scores_match_plain_counts(spark, make_docs, odd_rows, small_dir, monkeypatch, small_slots):
    if small_slots:  # several batches, slots and parts of the commoner words
        for name, value in (("SLOT_BYTES", 20_000), ("BATCH_DOCS", 7), ("COMMON", 50), ("SPLIT_WORDS", 100)):
            monkeypatch.setattr(language_model, name, value)
    rows = [(r[0], r[1]) for r in odd_rows] + [
        (100 + r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    docs = make_docs(rows).withColumn("score", F.lit("clash")).withColumn("training", F.lit("clash"))
    smoothing = Smoothing()
    found = sorted((tuple(r) for r in score_texts(docs, F.col("doc_id") % 4 != 1, smoothing).collect()), key=repr)
    wanted = plain_scores([(i, t, i is not None and i % 4 != 1) for i, t in rows], smoothing)
    assert [r[:5] for r in found] == [r[:5] for r in wanted]
    assert np.allclose([r[5] for r in found], [r[5] for r in wanted], rtol=1e-12)
    tokens = np.array([r[2] for r in found])
    assert (np.abs(np.array([r[6] - w[6] for r, w in zip(found, wanted, strict=True)])) < 2 * tokens / STEPS).all()
    assert math.isclose(sum(r[6] for r in found), sum(r[6] for r in wanted), rel_tol=1e-3)


def test_held_out_texts_are_likelier_than_by_single_words(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir.replace('sf0.001', 'sf0.01')}/documents.parquet")
    base, score = score_texts(docs, F.col("doc_id") % 7 != 2).where("not training").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.9 * base


def test_tables_without_texts(spark, make_docs):
    assert score_texts(make_docs([]), F.lit(True)).count() == 0
    alone = score_texts(make_docs([(1, "some words"), (2, None)]), F.lit(False)).collect()
    assert {(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in alone} == {(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)}


def test_probabilities_add_up_to_one_and_a_file_can_be_mapped(tmp_path):
    rng = np.random.default_rng(6)
    text = np.minimum(rng.geometric(0.2, 4000), 15)
    ngrams, smoothing = np.stack([text[2:], text[1:-1], text[:-2]]), Smoothing()
    words, distinct, none = ngrams.shape[1], len(np.unique(ngrams[0])), np.zeros(0, np.int64)
    (tmp_path / "trie").write_bytes(NgramTrie.to_bytes(ngrams, (none, none), words, distinct, smoothing))
    with open(tmp_path / "trie", "rb") as file:
        trie = NgramTrie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    for context in ((1, 1), (3, 7), (15, 14), (99, 1), (1, 99), (99, 99)):
        after = np.array([[w, context[0], context[1]] for w in [*np.unique(ngrams[0]), 77]]).T  # 77 stands for all unknown words
        weights, _ = trie.look_up(after)
        _, total = trie.look_up(np.array([[context[0]], [context[1]], [1]]))
        assert abs((10.0 ** ((weights - total[0]) / STEPS)).sum() - 1) < 0.01
    assert abs(10 ** ((int(quantised(0.003)) / STEPS) - 18) - 0.003) < 1e-5


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [1, 1, 7, 1 << 40], list(range(0, 300_000, 3))])
def test_rising_numbers_round_trip(values):
    assert unpack_rising(*pack_rising(np.array(values, np.int64))).tolist() == values
