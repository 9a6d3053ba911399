"""The collaboration graph: people linked by shared titles, and the actor-to-director graph.

People are linked when they share a credited title. Rather than emitting every pair of people on
a title, which grows with the square of a crowded title's cast, each title contributes a star: its
people each linked to one representative, the smallest nconst on the title. The stars connect the
same people, so components and reachability are unchanged, and the edge count stays linear in the
credits. Distances are found on the person-title graph itself, where a person-to-person step is
two hops.

The iterative algorithms checkpoint their state to the shared checkpoint folder every round, which
cuts the lineage and lets a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.relational import distinct_rows
from filmlake.plans.catalog import Catalog
from filmlake.session import work_dir

DAMPING = 0.85
RANK_TOLERANCE = 1e-10


def _ensure_checkpoints(spark: SparkSession) -> None:
    work_dir(spark)


@contextmanager
def _layout_kept(spark: SparkSession) -> Iterator[None]:
    """Checkpoints made inside remember how their rows are partitioned, so later joins on that key don't shuffle them again.

    Adaptive plans, which may still change their partitions, forget it.
    """
    setting = "spark.sql.adaptive.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def credit_pairs(c: Catalog) -> DataFrame:
    """Distinct (tconst, nconst) over all credits, unknown people included."""
    return distinct_rows(c.principals.where(F.col("nconst").isNotNull()), "tconst", "nconst")


def star_edges(pairs: DataFrame) -> DataFrame:
    """Undirected links as (src, dst) in both directions: each person to their title's smallest person."""
    reps = pairs.groupBy("tconst").agg(F.min("nconst").alias("rep"))
    links = (pairs.join(reps, "tconst").where(F.col("nconst") != F.col("rep"))
             .select(F.col("nconst").alias("a"), F.col("rep").alias("b")).distinct())
    return (links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst"))))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id of each node's connected component.

    Every round a node takes the smallest label among itself and its neighbours, then jumps to its
    label's label. Labels only fall and always name a node of the same component, so the rounds
    end when nothing changes; pointer jumping makes the number of rounds grow with the logarithm
    of the component's diameter rather than the diameter itself.
    """
    spark = nodes.sparkSession
    _ensure_checkpoints(spark)
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    edges = edges.select("src", "dst").checkpoint()
    while True:
        heard = (edges.join(labels.withColumnRenamed("node", "src"), "src")
                 .select(F.col("dst").alias("node"), "label", F.lit(None).cast("string").alias("own")))
        own = labels.select("node", "label", F.col("label").alias("own"))
        best = own.unionByName(heard).groupBy("node").agg(F.min("label").alias("label"),
                                                          F.max("own").alias("old"))
        previous = labels.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        new = (best.join(previous, "label", "left")
               .select("node", F.least("label", F.coalesce("jump", "label")).alias("label"), "old")
               .checkpoint())
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("node", "label")
        if changed == 0:
            return labels


def collaboration_components(c: Catalog) -> DataFrame:
    """nconst, component (smallest nconst of its cluster) and component_size for every credited person."""
    pairs = credit_pairs(c)
    nodes = pairs.select(F.col("nconst").alias("node")).distinct()
    labels = connected_components(nodes, star_edges(pairs))
    # Checkpointed, so that the join has two plain sides and the largest component can be split.
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
    return labels.join(sizes, "label").select(F.col("node").alias("nconst"), F.col("label").alias("component"),
                                              "component_size")


def collaboration_distance(c: Catalog, source: str) -> DataFrame:
    """nconst and distance: fewest shared-title steps from ``source`` to every reachable person.

    Breadth-first search on the person-title graph: each round finds the titles of the newest
    people not seen before, then the people on those titles not seen before. The credits are laid out
    once by person and once by title, so a round shuffles only what it has newly found. No rows when ``source`` has no credit.
    """
    spark = c.principals.sparkSession
    _ensure_checkpoints(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = credit_pairs(c).checkpoint()
    with _layout_kept(spark):
        by_title = pairs.repartition(parts, "tconst").checkpoint()
        by_person = pairs.repartition(parts, "nconst").checkpoint()
    people = by_person.where(F.col("nconst") == source).select("nconst").distinct().checkpoint()
    seen, seen_titles = people.select("nconst", F.lit(0).alias("distance")), by_title.limit(0).select("tconst")
    for step in count(1):
        titles = (by_person.join(people, "nconst", "left_semi").select("tconst").distinct()
                  .join(seen_titles, "tconst", "left_anti")).checkpoint()
        people = (by_title.join(titles, "tconst", "left_semi").select("nconst").distinct()
                  .join(seen.select("nconst"), "nconst", "left_anti")).checkpoint()
        if people.limit(1).count() == 0:
            return seen
        seen = seen.unionByName(people.select("nconst", F.lit(step).alias("distance")))
        seen_titles = seen_titles.unionByName(titles)


def actor_director_edges(c: Catalog) -> DataFrame:
    """Distinct directed edges (src, dst) from a performer to a director of a title they acted on."""
    acting = c.principals.where(F.col("category").isin("actor", "actress")).select("tconst", "nconst").distinct()
    edges = acting.join(c.directors, "tconst").where(F.col("nconst") != F.col("director"))
    return edges.select(F.col("nconst").alias("src"), F.col("director").alias("dst")).distinct()


def page_rank(edges: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """(node, rank): the random-surfer score over a directed edge list, dangling mass spread evenly.

    Edges are partitioned by source once and checkpointed; each round's ranks are partitioned the
    same way, so the edges are not shuffled again. The dangling mass and the change between rounds
    are two numbers gathered by one aggregate per round. Rounds stop when the total change is below
    ``tolerance``.
    """
    spark = edges.sparkSession
    _ensure_checkpoints(spark)
    edges = edges.select("src", "dst").checkpoint()
    with _layout_kept(spark):
        return _page_rank(edges, damping, tolerance)


def _page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    nodes = (nodes.join(out_degree.withColumnRenamed("src", "node"), "node", "left")
             .select("node", F.coalesce("out_degree", F.lit(0)).alias("out_degree"))
             .repartition(parts, "node").checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    linked = edges.repartition(parts, "src").checkpoint()
    ranks = nodes.select("node", "out_degree", F.lit(1.0 / n).alias("rank"))
    dangling = nodes.where(F.col("out_degree") == 0).count() / n
    while True:
        shares = ranks.where(F.col("out_degree") > 0).select(
            F.col("node").alias("src"), (F.col("rank") / F.col("out_degree")).alias("share"))
        received = (linked.join(shares, "src").groupBy("dst").agg(F.sum("share").alias("received"))
                    .withColumnRenamed("dst", "node"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(received, "node", "left")
               .select("node", "out_degree",
                       (F.lit(base) + F.lit(damping) * F.coalesce("received", F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("old"))
               .checkpoint())
        totals = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
                         F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))).alias("dangling")).first()
        ranks = new.drop("old")
        dangling = totals["dangling"] or 0.0
        if totals["change"] < tolerance:
            return ranks.select("node", "rank")


def person_rank(c: Catalog) -> DataFrame:
    """nconst and rank in the actor-to-director graph; the ranks sum to 1."""
    return page_rank(actor_director_edges(c)).select(F.col("node").alias("nconst"), "rank")
