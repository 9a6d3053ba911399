"""Collaboration graphs and approximate statistics against brute-force answers computed here."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from filmlake import jobs
from filmlake.plans.catalog_sql import CATALOG_CTES_SQL
from tests.conftest import duck_over

PAIRS_SQL = CATALOG_CTES_SQL + " select distinct tconst, nconst from c_principals where nconst is not null"
ACTING_EDGES_SQL = CATALOG_CTES_SQL + """
select distinct p.nconst, d.director from c_principals p join c_directors d on d.tconst = p.tconst
where p.category in ('actor', 'actress') and p.nconst <> d.director
"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_root
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def adjacency(folder):
    by_title = defaultdict(set)
    for tconst, nconst in duck_over(folder).execute(PAIRS_SQL).fetchall():
        by_title[tconst].add(nconst)
    adj = defaultdict(set)
    for people in by_title.values():
        for p in people:
            adj[p] |= people - {p}
    return adj


def test_components_match_union_find(spark, folder, adjacency):
    got = {r["nconst"]: (r["component"], r["component_size"])
           for r in jobs.collaboration_components(spark, folder).collect()}
    assert set(got) == set(adjacency)
    parent = {p: p for p in adjacency}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for p, ns in adjacency.items():
        for q in ns:
            a, b = find(p), find(q)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in adjacency:
        members[find(p)].append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    assert got == want


def test_distance_matches_breadth_first_search(spark, folder, adjacency):
    source = "nm0000004"
    got = {r["nconst"]: r["distance"] for r in jobs.collaboration_distance(spark, folder, source).collect()}
    want = {}
    if source in adjacency:
        want[source] = 0
        queue = deque([source])
        while queue:
            p = queue.popleft()
            for q in adjacency[p]:
                if q not in want:
                    want[q] = want[p] + 1
                    queue.append(q)
    assert got == want


def test_distance_from_an_unknown_person_is_empty(spark, small_dir):
    assert jobs.collaboration_distance(spark, small_dir, "nm9999999").count() == 0


def test_person_rank_matches_power_iteration(spark, folder):
    edges = duck_over(folder).execute(ACTING_EDGES_SQL).fetchall()
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[index[a]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.zeros(n)
        for a, b in edges:
            new[index[b]] += rank[index[a]] / out[index[a]]
        new = 0.15 / n + 0.85 * (new + rank[out == 0].sum() / n)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    got = {r["nconst"]: r["rank"] for r in jobs.person_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - rank[index[k]]) for k in nodes) < 1e-9


def test_distinct_people_per_genre_within_five_percent(spark, folder):
    exact = dict(duck_over(folder).execute(CATALOG_CTES_SQL + """
        select g.genre, count(distinct p.nconst) from c_principals p join c_title_genres g on g.tconst = p.tconst
        where p.nconst is not null and g.genre is not null group by 1""").fetchall())
    got = {r["genre"]: r["approx_people"] for r in jobs.approx_distinct_people_per_genre(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def test_runtime_quantiles_within_rank_error(spark, folder):
    rows = duck_over(folder).execute(CATALOG_CTES_SQL + """
        select title_type, runtime from c_titles where runtime is not null and title_type is not null""").fetchall()
    groups = defaultdict(list)
    for t, r in rows:
        groups[t].append(r)
    got = {r["title_type"]: r for r in jobs.approx_runtime_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        assert got[t]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[t][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (t, col)
            lo, hi = positions[0], positions[-1]
            # Positions lo..hi cover the rank interval (lo - 1, hi].
            assert lo - 1 - 0.01 * n <= q * n <= hi + 0.01 * n, (t, col, v)


def test_heavy_credited_people(spark, folder):
    rows = duck_over(folder).execute(CATALOG_CTES_SQL + """
        select nconst, count(*) * 1.0 / sum(count(*)) over () from c_principals group by 1""").fetchall()
    share = {k: float(v) for k, v in rows}
    got = {r["nconst"]: r["approx_share"] for r in jobs.approx_heavy_credited_people(spark, folder).collect()}
    assert {k for k, v in share.items() if v >= 0.01} <= set(got)
    assert all(share[k] >= 0.009 and abs(got[k] - share[k]) <= 0.0005 for k in got)


def test_rating_prediction_beats_the_mean_on_held_out_titles(spark, folder):
    from pyspark.sql import functions as F
    predicted = jobs.rating_prediction(spark, folder)
    ratings = jobs.titles_with_ratings(spark, folder)
    assert predicted.count() == jobs.build_titles(spark, folder).count()
    rated = ratings.where(F.col("rating").isNotNull()).select("tconst", F.col("rating").cast("double").alias("r"))
    mean = rated.where(~F.col("tconst").endswith("0")).agg(F.avg("r")).first()[0]
    held = rated.where(F.col("tconst").endswith("0")).join(predicted, "tconst")
    row = held.agg(F.sqrt(F.avg((F.col("predicted_rating") - F.col("r")) ** 2)).alias("model"),
                   F.sqrt(F.avg((F.lit(mean) - F.col("r")) ** 2)).alias("mean"),
                   F.min("predicted_rating").alias("lo"), F.max("predicted_rating").alias("hi")).first()
    assert row["model"] <= 0.95 * row["mean"]
    assert 1.0 <= row["lo"] and row["hi"] <= 10.0
