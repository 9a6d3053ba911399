"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pandas as pd
import pytest

from filmlake.llm import near_duplicates
from filmlake.llm.components import connected_components


def plain_sets(text, words=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))}


def plain_groups(rows):
    sets = [plain_sets(t) for _, t, *_ in rows]
    label = {i: i for i, *_ in rows if i is not None}
    links = [(a[0], b[0]) for k, a in enumerate(rows) for m, b in enumerate(rows[:k]) if None not in (a[0], b[0])
             and sets[k] and sets[m] and 100 * len(sets[k] & sets[m]) >= 80 * len(sets[k] | sets[m])]
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sorted(((i, len(s), label.get(i)) for (i, *_), s in zip(rows, sets, strict=True)), key=repr)


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("turns", [0, 2])
def test_groups_match_all_pairs(make_docs, odd_rows, turns):
    """Chains of edited copies, so that some members link only through others; similarities on both sides of 0.8."""
    rng = random.Random(turns)
    rows = [r for r in odd_rows if len(r[1] or "") < 1000] + [(20, "Few words"), (21, "few WORDS"), (22, "few words more")]
    rows += [(26, "ha ha ha ha ha"), (27, "ha Ha ha ha ha ha"), (28, "ha ha ha ha")]
    rows += [(23, "é É x"), (24, "É é x"), (25, "one two three four five six seven")]
    for group in range(8):
        base = " ".join(f"g{group}w{i}" for i in range(rng.choice([12, 60, 150])))
        for k in range(12):
            rows.append((100 * (group + 1) + k, base))
            base = edited(rng, base, rng.choice([0, 1, 1, 2, 3]))
    rng.shuffle(rows)
    found = near_duplicates.near_duplicate_groups(make_docs(rows), turns=turns).collect()
    assert sorted((tuple(r) for r in found), key=repr) == plain_groups(rows)


def test_one_document_of_each_group_stays(make_docs):
    text = " ".join(f"w{i}" for i in range(100))
    docs = make_docs([(5, text), (3, text + " more"), (4, "else"), (6, None), (7, None)])
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [3, 4, 6, 7]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    random.Random(4).shuffle(links)
    found = {r["id"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long").repartition(16)).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200}


def test_packed_sets_do_not_grow_with_the_number_of_slots():
    docs = pd.DataFrame({"doc_id": range(300), "text": [f"w{i} b c d e f" for i in range(300)]})
    [rows] = near_duplicates._sliced(1000, 5)([docs])
    assert sum(map(len, rows["high"])) == 600 and sum(map(len, rows["docs"])) <= 4 * 600
