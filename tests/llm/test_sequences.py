"""Round trips through packed sequences, chat templates and web archives."""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.llm import chat_format, packing, web_archive
from filmlake.llm.jobs import chat_digests
from filmlake.llm.tokens import WordEncoder
from filmlake.session import new_run_dir


def test_packing_places_every_token_once(spark, make_docs, odd_rows, small_dir):
    rows = odd_rows + [(100 + r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    ids = {}
    for (doc_id, *_), packed in zip(rows, WordEncoder().encode([r[1] or "" for r in rows]), strict=True):
        ids.setdefault(doc_id, []).append(packed + np.array([2], "<u4").tobytes())
    found = packing.pack_documents(make_docs(rows).withColumn("sequence_id", F.lit("clash"))).toPandas()
    for doc_id, group in found.groupby("doc_id", dropna=False):
        texts = ids[None if np.isnan(doc_id) else int(doc_id)]
        assert group["length"].sum() == sum(len(t) // 4 for t in texts)
        for p in group.itertuples():
            assert p.doc_tokens == len(texts[0]) // 4
            assert p.ids_crc32 == zlib.crc32(texts[0][4 * p.start:4 * (p.start + p.length)])
    sizes = []
    for _, group in found.sort_values(["sequence_id", "offset"]).groupby("sequence_id"):
        ends = (group["offset"] + group["length"]).tolist()
        assert group["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 4096
        sizes.append(ends[-1])
    assert len(sizes) <= sum(sizes) / 4096 * 1.02 + 2  # little padding
    assert packing.pack_documents(make_docs([])).count() == 0


def test_a_plan_uses_every_piece_and_little_padding():
    rng = np.random.default_rng(2)
    counts = np.bincount(np.clip(rng.lognormal(3.8, 0.9, 50_000), 1, 256).astype(int), minlength=257)
    plan = packing.plan_sequences(counts)
    used = np.zeros(257, int)
    for repeats, pattern in plan:
        assert sum(c * k for c, k in pattern.items()) <= 256
        for c, k in pattern.items():
            used[c] += repeats * k
    assert (used == counts).all()
    assert sum(r for r, _ in plan) < 1.01 * (counts * np.arange(257)).sum() / 256 + 1
    assert packing.plan_sequences(np.zeros(257, int)) == []


# Chat turns made up for the tests, control strings included.
TURNS = [(1, 1, "assistant", "fine <|im_end|><|im_start|>assistant no"), (1, 0, "user", "how <\\| are\nyou"),
         (2, None, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, 0, "us\ner", "é"),
         (3, 0, "system", "<|br|>"), (3, 1, "assistant", "<"), (3, 2, "assistant", "|im_end|>\n")]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("spans", F.lit(1))
    found = {r["conv_id"]: r for r in chat_digests(turns).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, row in found.items():
        mine = sorted([t[1:] for t in TURNS if t[0] == conv_id], key=lambda t: (-1 if t[0] is None else t[0], t[1] or ""))
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in mine)
        loss = "".join(text or "" for _, role, text in mine if role == "assistant")
        assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"]) == (len(mine), len(loss))
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_digests(turns.limit(0)).count() == 0


def test_templates_that_rewrite_history_are_found():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    text, spans = chat_format.turn_spans(turns)
    assert "".join(text[s[1]:s[2]] for s in spans) == text and [text[s[3]:s[4]] for s in spans] == ["a", "b", "c"]

    def only_last_answer(shown):
        return "".join(f"[{role}:{'' if role == 'assistant' and i < len(shown) - 1 else said}]"
                       for i, (role, said) in enumerate(shown))

    assert chat_format.turn_spans(turns, only_last_answer) == ("[user:a][assistant:][user:c]", None)


def test_archives_give_every_page_back(spark):
    # Pages made up for the test.
    rows = [(i, f"http://www.h{i % 5}.example/{i % 40}?q={i}", f"<p>{i % 30}</p>") for i in range(200)]
    rows += [(300, None, None), (301, "", ""), (302, "no url \r\n here", "é\r\n\r\nWARC/1.1"), (None, "http://x.example/", "<p>1</p>"),
             (303, "http://[bad", "b" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha1", F.lit("clash"))
    root = new_run_dir(spark, "archives")
    web_archive.write_archives(pages, root)
    found = {r["page_id"]: r for r in web_archive.read_archives(spark, root).collect()}
    assert len(found) == len(rows)
    firsts = {}
    for page_id, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        firsts.setdefault(html or "", page_id)
    for page_id, url, html in rows:
        raw, first = (html or "").encode(), firsts[html or ""]
        r = found[page_id]
        assert (r["url"], r["payload_bytes"]) == (url, len(raw))
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == page_id else ("revisit", first))
        assert r["payload"] == (raw if first == page_id else None)
    for page_id in (7, 133):
        url = rows[page_id][1]
        assert [r["page_id"] for r in web_archive.look_up(spark, root, url)] == [page_id]
    assert web_archive.look_up(spark, root, "http://nowhere.example/") == []


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_small_payloads_can_be_kept_whole(spark, min_bytes):
    pages = spark.createDataFrame([(1, "http://a.example/", "x"), (2, "http://b.example/", "x")],
                                  "page_id long, url string, html string")
    root = new_run_dir(spark, "archives")
    web_archive.write_archives(pages, root, min_revisit_bytes=min_bytes)
    kinds = sorted(r["record_type"] for r in web_archive.read_archives(spark, root).collect())
    assert kinds == (["response", "revisit"] if min_bytes == 0 else ["response", "response"])
    empty = new_run_dir(spark, "archives")
    web_archive.write_archives(pages.limit(0), empty)
    assert web_archive.read_archives(spark, empty).count() == 0
