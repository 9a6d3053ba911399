"""Character names and alike titles, with small inputs made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from filmlake.plans import casting
from filmlake.plans.catalog import Catalog


def test_only_whole_lists_name_characters(spark):
    texts = {'["A", 1, null, ["x"], {"b": 2}, "B\\u00e9"]': ["A", "Bé"], '["a\tb"]': ["a b"], ' [ ] ': [], '["a"] x': None,
             '["a"]]': None, '["a"]}': None, '["a"],["b"]': None, '["a"],"c":["b"]': None, '{"list":["a"]}': None, '"a"': None,
             '["a",]': None, "": None, "Self": None}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[0]: r[1] for r in df.select("text", casting.listed_texts(F.col("text"))).collect()} == texts


def made_up_catalog(spark, credits, crew):
    """A catalogue from (title, person) credits of actors and (title, person) of directors."""
    titles = sorted({t for t, _ in credits + crew})
    return Catalog(None, 2021, tables={
        "titles": spark.createDataFrame([(t,) for t in titles], "tconst string"),
        "principals": spark.createDataFrame([(t, p, "actor") for t, p in credits], "tconst string, nconst string, category string"),
        "directors": spark.createDataFrame(crew, "tconst string, director string"),
        "writers": spark.createDataFrame(crew[:3], "tconst string, writer string")})


@pytest.mark.parametrize("k,min_shared", [(1, 1), (3, 2), (10, 3)])
def test_similar_titles_match_a_comparison_of_all_pairs(spark, k, min_shared):
    """One person is on nearly every title, and many titles have the same people."""
    rng = random.Random(k)
    credits, crew = [], []
    for i in range(90):
        people = ["busy", *rng.sample("abcdefghij", rng.randint(0, 5))] if i % 3 else ["busy", "a", "b", "c"]
        credits += [(f"t{i:02}", p) for p in people + people[:1]]
        crew.append((f"t{i:02}", rng.choice("abxyz")))
    people = defaultdict(set)
    for title, person in credits + crew:
        people[title].add(person)
    want = set()
    for t, mine in people.items():
        alike = sorted((-len(mine & other) / len(mine | other), o, len(mine & other)) for o, other in people.items()
                       if o != t and len(mine & other) >= min_shared)
        want |= {(t, n + 1, o, shared, -score) for n, (score, o, shared) in enumerate(alike[:k])}
    got = casting.similar_titles(made_up_catalog(spark, credits, crew), k, min_shared).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("busy_from", [0, 12, 1000])
def test_who_counts_as_busy_changes_no_similar_title(spark, busy_from):
    rng = random.Random(busy_from)
    cast = {f"t{i:03}": set(rng.sample("abcd", rng.randint(0, 4)) + rng.sample("efghijklmnop", rng.randint(0, 3))) for i in range(150)}
    want = set()
    for t, mine in cast.items():
        alike = sorted((-len(mine & other) / len(mine | other), o, len(mine & other)) for o, other in cast.items()
                       if o != t and len(mine & other) >= 2)
        want |= {(t, n + 1, o, shared, -score) for n, (score, o, shared) in enumerate(alike[:4])}
    c = made_up_catalog(spark, [(t, p) for t, mine in cast.items() for p in mine], [("t999", "nobody")])
    got = casting.similar_titles(c, 4, 2, busy_from).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_titles_that_share_only_busy_people_are_not_compared_pair_by_pair(spark):
    """600 titles have two people in common and one of their own. Each meets only the first few of the others."""
    groups = spark.createDataFrame([(f"t{i:03}", [f"own{i}", "busy", "busier"], [f"own{i}"], ["busy", "busier"]) for i in range(600)],
                                   "group string, people array<string>, rare array<string>, busy array<string>")
    assert casting._pairs_by_rare_people(groups, 2).count() == 0
    assert 600 * 10 <= casting._pairs_by_busy_people(groups, 10, 2).count() <= 600 * 11
