"""Operators that judge, group, count and mix documents, against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from filmlake.llm import exact_duplicates, host_rules, mixing, near_duplicates, quality_model, token_counts
from filmlake.llm.tokens import WordEncoder


def test_quality_model_separates_held_out_documents(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.fit_quality_model(docs, labels)
    scored = quality_model.with_quality(docs.join(labels, "doc_id").where(quality_model.is_held_out()), model)
    found = scored.select("quality", "score").toPandas()
    assert len(found) > 500
    assert ((found["score"] >= 0.3) == (found["quality"] == 1)).mean() > 0.97


def test_quality_scores_of_odd_rows(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 9)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs, labels)
    scores = [r["score"] for r in quality_model.with_quality(docs, model).collect()]
    assert len(scores) == len(odd_rows) and all(0 <= s <= 1 for s in scores)
    without = quality_model.fit_quality_model(docs, labels.limit(0))
    assert {r["score"] for r in quality_model.with_quality(docs, without).collect()} == {0.5}
    assert quality_model.keep_good(docs, without, 0.3).columns == docs.columns
    assert quality_model.with_quality(docs.limit(0), model).count() == 0


def test_trees_learn_a_split():
    rows = np.random.default_rng(1).random((2000, 3))
    labels = ((rows[:, 0] > 0.4) & (rows[:, 2] < 0.7)).astype(float)
    assert ((quality_model.fit_trees(rows, labels).scores(rows) > 0.5) == labels).mean() > 0.98


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_measures_match_a_plain_count(odd_rows):
    rng = np.random.default_rng(3)
    texts = [r[1] for r in odd_rows if len(r[1] or "") < 10_000]
    texts += ["".join(rng.choice(list("ab \n#é"), 300)) for _ in range(60)]
    texts += ["one two three four five six seven eight " * k for k in (1, 2, 3)]
    for text in texts:
        assert host_rules.measure(text) == plain_measures(text)


def test_hosts_that_fail_mostly_are_turned_down(make_docs, odd_rows):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good if i % 50 == 0 else "short", "bad.example") for i in range(400)]
    rows += [(1000 + i, good if i % 20 else "short", f"host{i % 8}") for i in range(800)]
    rows += [(5000, good, None)]
    verdicts = {r["doc_id"]: r for r in host_rules.judge_documents(make_docs(rows)).collect()}
    assert len(verdicts) == len(rows)
    assert not verdicts[50]["base_failed"] and not verdicts[50]["kept"]
    assert verdicts[1001]["kept"] and not verdicts[1000]["kept"]
    assert verdicts[5000]["kept"] and verdicts[5000]["host_rate"] is None
    assert host_rules.judge_documents(make_docs(odd_rows)).count() == len(odd_rows)
    assert host_rules.judge_documents(make_docs([])).count() == 0


def test_small_hosts_lean_on_the_corpus(spark):
    """A fifth of all documents fails. Hosts with one document say nothing on their own; large hosts that differ do."""
    rows = [(f"small{i}", i % 5 == 0) for i in range(5000)]
    rates = {r["host"]: r["host_rate"] for r in host_rules.host_rates(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert all(abs(rate - 0.2) < 0.02 for rate in rates.values())
    rows += [(f"large{i}", k % 10 < (9 if i == 0 else 2)) for i in range(20) for k in range(200)]
    rates = {r["host"]: r["host_rate"] for r in host_rules.host_rates(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert rates["large0"] > 0.7 and abs(rates["large1"] - 0.2) < 0.03 and abs(rates["small0"] - 0.2) < 0.15


def test_own_columns_pass_through_whatever_their_names(make_docs, odd_rows):
    names = ["key", "sha", "more", "gone", "quality", "Key_", "_id", "_sha", "_more", "_quality"]
    docs = make_docs([(100 + i, f"text number {i} " * 9, f"s{i % 3}") for i in range(12)] + odd_rows)
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    model = quality_model.fit_trees(np.zeros((0, len(quality_model.STATISTICS))), np.zeros(0))
    for left in (quality_model.keep_good(docs, model), exact_duplicates.drop_exact_duplicates(docs),
                 near_duplicates.drop_near_duplicates(docs), mixing.apply_mix(docs, mixing.mix_sources(docs))):
        assert left.columns == docs.columns
        kept = left.where("doc_id >= 100").collect()
        assert len(kept) >= 12 and all(r[name] == f"{name}{r['doc_id']}" for r in kept for name in names)


def test_trees_score_like_a_walk_from_node_to_node():
    rng = np.random.default_rng(8)
    rows = rng.random((300, 4))
    model = quality_model.fit_trees(rows, (rows[:, 1] > rows[:, 2]).astype(float), trees=9, depth=3)
    for row, score in zip(rows, model.scores(rows), strict=True):
        total = model.base
        for features, thresholds, leaves in zip(model.features, model.thresholds, model.leaves, strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            total += leaves[node - len(features)]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_mix_follows_a_direct_calculation(make_docs):
    """Shares 0.64, 0.32 and 0.04: the exponent that reaches the entropy, and the weights and repeats that follow."""
    sizes = {"a": 640, "b": 320, "c": 40}
    rows = [(i, "x", name) for i, name in enumerate(n for n, size in sizes.items() for _ in range(size))]
    draws = mixing.mix_sources(make_docs(rows), tokens=F.lit(10), target_entropy=0.9, max_repeats=50, block_tokens=100).toPandas()
    shares = np.array([0.64, 0.32, 0.04])

    def weights(exponent):
        return shares ** exponent / (shares ** exponent).sum()

    exponent = max((e for e in np.linspace(0, 1, 5001) if -(weights(e) * np.log(weights(e))).sum() / np.log(3) >= 0.9), default=0)
    found = draws.groupby("source").agg(weight=("weight", "first"), n=("doc_id", "size"))
    assert np.allclose(found["weight"], weights(exponent), atol=1e-3)
    assert np.allclose(found["n"] / [640, 320, 40], (0.64 / shares) ** (1 - exponent), rtol=0.03)


def test_fingerprints_combine():
    raw = np.random.default_rng(5).integers(0, 256, 3_000_000, np.uint8).tobytes()
    for cut in (0, 1, 4096, 1_234_567, len(raw)):
        left, right, both = (exact_duplicates.fingerprint(x) for x in (raw[:cut], raw[cut:], raw))
        mask = (1 << 31) - 1
        lanes = [exact_duplicates.combine(a, cut, b, lane) for lane, (a, b)
                 in enumerate([(left >> 31, right >> 31), (left & mask, right & mask)])]
        assert lanes == [both >> 31, both & mask]


def plain_groups(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("clashing", [False, True])
def test_exact_groups(make_docs, odd_rows, clashing):
    """With a fingerprint that is the same for every text, the comparison alone has to tell texts apart."""
    rows = odd_rows + [(10 + i, f"text {i % 3}") for i in range(9)]
    same = F.pandas_udf(lambda texts: texts.map(lambda _: 7), T.LongType())
    found = exact_duplicates.exact_groups(make_docs(rows), **({"fingerprints": same, "chunk_bytes": 4} if clashing else {}))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_groups(rows)


def test_dropping_exact_duplicates(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    left = exact_duplicates.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 4, 6, 7, 8, 9]
    assert exact_duplicates.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_word_encoder_matches_the_tokenizer(odd_rows, small_dir, spark):
    import os
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [r[1] or "" for r in odd_rows] + ["<|endoftext|> a<|startoftext|>b ", "x" * 300, "I'll  don't\tİ ΑΣ é"]
    texts += [r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    for text, ids in zip(texts, WordEncoder().encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_context_totals(make_docs, odd_rows):
    lengths = sorted(len(i) // 4 for i in WordEncoder().encode([r[1] or "" for r in odd_rows]))
    totals = token_counts.context_totals(token_counts.length_histogram(make_docs(odd_rows)))
    rows = {r["context_limit"]: r for r in totals.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r["documents_within"] == sum(n <= limit for n in lengths)
        assert r["documents_cut"] == sum(n > limit for n in lengths)
        assert r["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert r["tokens_cut"] == sum(lengths) - r["tokens_kept"]
    assert token_counts.length_quantile(totals, 0.5).first()["length"] == lengths[(len(lengths) + 1) // 2 - 1]
    assert token_counts.context_totals(token_counts.length_histogram(make_docs([]))).count() == 0


def test_mix_reaches_its_weights_and_leaves_nothing_out(make_docs, odd_rows):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 < 7 else f"small{i % 3}") for i in range(6000)]
    docs = make_docs(rows)
    draws = mixing.mix_sources(docs, max_repeats=2.5, target_entropy=0.9, block_tokens=500).toPandas()
    assert set(draws["doc_id"]) == {r[0] for r in rows}
    assert not draws.duplicated(["doc_id", "repeat"]).any()
    shares = draws.groupby("source")["tokens"].sum() / draws["tokens"].sum()
    wanted = draws.groupby("source")["weight"].first()
    assert (shares - wanted).abs().max() < 0.01
    assert draws["repeat"].max() <= 2 and wanted["big"] < 0.65
    early = draws[draws["position"] < 0.25]
    assert ((early.groupby("source")["tokens"].sum() / early["tokens"].sum()) - wanted).abs().max() < 0.05
    mixed = mixing.apply_mix(docs, mixing.mix_sources(docs, max_repeats=2.5, target_entropy=0.9, block_tokens=500))
    assert mixed.columns == docs.columns and mixed.count() == len(draws)
    odd = make_docs(odd_rows)
    assert mixing.apply_mix(odd, mixing.mix_sources(odd)).count() >= len(odd_rows)
    assert mixing.mix_sources(odd.limit(0)).count() == 0


def test_sources_without_spaces_weigh_by_their_tokens(make_docs):
    texts = {"spaced": "the cat sat on the mat " * 40, "unspaced": "漢字仮名交じり文" * 40, "tabs": "a\tb\t12\t" * 60, "empty": None}
    draws = mixing.mix_sources(make_docs([(i, text, name) for i, (name, text) in enumerate(texts.items())])).collect()
    lengths = {name: max(1, len(ids) // 4) for name, ids in zip(texts, WordEncoder().encode([t or "" for t in texts.values()]), strict=True)}
    assert {r["source"]: r["tokens"] for r in draws} == lengths and lengths["unspaced"] > 240
