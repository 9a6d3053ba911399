"""Connected components of document links, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.shared import stored


#: Ids that one task joins in memory before it passes their links on, and links that are worth a task.
_MOST_IDS, _TASK_LINKS = 250_000, 50_000


def _forest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's links as a spanning forest, every member linked to the smallest one."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    def links() -> pd.DataFrame:
        return pd.DataFrame([(x, r) for x in parent if (r := root(x)) != x], columns=["a", "b"], dtype="int64")

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        if len(parent) > _MOST_IDS:
            yield links()
            parent.clear()
    yield links()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component. ``links`` has the columns a and b (long).

    Every round, each id joins its smallest neighbour and the links are redrawn between what has been
    joined, until none is left. Tasks first reduce their own links to a forest, which shortens long chains.
    They do so again when they read the written links, in as few tasks as their number needs.
    """
    def forest(df: DataFrame) -> DataFrame:
        return df.where("a <> b").mapInPandas(_forest, "a long, b long")

    def moved(df: DataFrame, column: str, joined: DataFrame) -> DataFrame:
        to = joined.select(F.col("id").alias("_from"), F.col("component").alias("_to"))
        return (df.join(to, F.col(column) == F.col("_from"), "left")
                .withColumn(column, F.coalesce("_to", column)).drop("_from", "_to"))

    edges, labels = stored(forest(links)), None
    while (n := edges.count()) or labels is None:
        back = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        both = (forest(edges.coalesce(n // _TASK_LINKS + 1))
                .select(F.explode(F.array(F.struct("a", "b"), back)).alias("link")).select("link.*"))
        joined = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
        labels = joined if labels is None else stored(moved(labels, "component", joined))
        edges = stored(forest(moved(moved(edges, "a", joined), "b", joined)))
    return labels
