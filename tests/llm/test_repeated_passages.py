"""Removed passages against a search through all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from filmlake.llm import repeated_passages


def plain_removal(rows, size=100):
    """Per distinct row: (doc_id, n_bytes, n_removed, n_spans, kept)."""
    seen, out = {}, {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = text.encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - size + 1):
            if seen.setdefault(raw[i:i + size], (doc_id, i)) != (doc_id, i):
                gone[i:i + size] = b"\1" * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id, text] = (doc_id, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    return sorted((out[r[0], r[1] or ""] for r in rows), key=repr)


@pytest.mark.parametrize("most_contents", [3000, 2])
def test_removal_matches_a_search_through_all_windows(make_docs, odd_rows, monkeypatch, most_contents):
    """With a low limit, the edges of passages are dealt out by single windows instead."""
    rng = random.Random(most_contents)
    def word():
        return "".join(rng.choices("abcdeé", k=rng.randint(1, 9)))

    def text(n):
        return " ".join(word() for _ in range(n))

    passages = [text(rng.choice([16, 18, 20, 60])) for _ in range(12)]
    rows = [r[:2] for r in odd_rows if len(r[1] or "") < 10_000]
    rows += [(50, "a" * 700), (51, "b" + "a" * 250), (52, "ab" * 200), (53, "x" * 99), (54, "x" * 99), (55, "y" * 100), (56, "y" * 100)]
    for i in range(150):
        parts = [text(rng.randint(0, 40)) if rng.random() < 0.5 else rng.choice(passages) for _ in range(rng.randint(1, 6))]
        rows.append((100 + i, "".join(parts)))
    rows += [rows[-1], (400, rows[-3][1]), (401, rows[-3][1] + "!")]
    rng.shuffle(rows)
    monkeypatch.setattr(repeated_passages, "MOST_CONTENTS", most_contents)
    found = repeated_passages.remove_repeated_passages(make_docs(rows).repartition(5)).collect()
    got = sorted(((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found), key=repr)
    assert got == plain_removal(rows)


def test_short_periodic_texts(make_docs):
    """Stretches whose windows all lie in one run that no other text shares, and one of two equal runs."""
    rows = [(1, "a" * 150), (2, "=-" * 60), (3, "word " * 35 + "end"), (4, "z" * 299), (5, "b" * 100), (6, "c" * 101)]
    found = repeated_passages.remove_repeated_passages(make_docs(rows)).collect()
    got = sorted(((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found), key=repr)
    assert got == plain_removal(rows) and got[0][2] == 149


def test_long_and_no_texts(make_docs, odd_rows):
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(make_docs(odd_rows)).collect()}
    assert found[6]["n_removed"] == found[6]["n_bytes"] > 200_000 and found[6]["n_spans"] == 1
    assert found[2]["n_bytes"] == found[2]["n_spans"] == 0
    assert repeated_passages.remove_repeated_passages(make_docs([])).count() == 0


def test_previous_smaller_and_longest_previous_factors():
    rng = random.Random(5)
    for n in (0, 1, 2, 3, 17, 64, 301):
        for values in ([rng.randrange(n // 2 + 1) for _ in range(n)], list(range(n)), list(range(n))[::-1]):
            plain = [max((j for j in range(i) if values[j] < v), default=-1) for i, v in enumerate(values)]
            assert repeated_passages.previous_smaller(np.array(values, np.int64)).tolist() == plain

    def common(a, b):
        return next((k for k in range(100) if a[k] != b[k]), 100)

    for letters in ("ab", "a", "abcdefgh"):
        piece = "".join(rng.choices(letters, k=130))
        raw = (piece + "".join(rng.choices(letters, k=90)) + piece[7:] + piece[:60]).encode()
        starts = np.arange(len(raw) - 99)
        positions = np.array(rng.sample(range(len(starts)), len(starts))) // 2
        plain = [max((common(raw[i:], raw[j:]) for j in starts if positions[j] < positions[i]), default=0) for i in starts]
        got = repeated_passages.longest_previous_factors(np.frombuffer(raw, np.uint8), starts, positions)
        assert got.tolist() == plain
