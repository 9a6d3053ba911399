"""The best documents for each search text, ranked by the terms they share.

Every task puts its documents, as sparse vectors over the search texts' terms, into ball trees. A ball's centroid and
radius limit the score of all documents in it, so a search opens balls from the most promising on and stops when no
ball can beat the results it has. Limits are rounded up; scores are exact whole numbers, so nothing is missed.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.shared import stored, whole_text

#: Search texts that are answered in one pass over the documents.
QUERY_BYTES = 128_000
#: Documents in one tree, matches with search terms that they have at most, and documents in a leaf.
TREE_DOCS, TREE_MATCHES, LEAF_DOCS = 8192, 2_000_000, 64
#: Each byte as the terms see it: letters in lower case, digits and all beyond ASCII stay, the rest is a space.
_AS_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order."""
    return (text or "").encode("utf-8", "replace").translate(_AS_TERMS).split()


@dataclass(frozen=True)
class Collection:
    """What scores need to know about all documents: how many have terms, their terms, and documents per search term."""

    documents: int
    terms: int
    found_in: np.ndarray

    def term_weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.found_in.tolist()],
                        np.int64)


def collection_statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> Collection:
    """Added up within each task first; a row for each search term reaches Spark's driver."""
    size = len(vocabulary)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = terms(text)
                total[size] += bool(words)
                total[size + 1] += len(words)
                total[[vocabulary[w] for w in vocabulary.keys() & set(words)]] += 1
        used = np.flatnonzero(total)
        yield pd.DataFrame({"what": used, "n": total[used]})

    total = np.zeros(size + 2, np.int64)
    rows = docs.select(whole_text("text").alias("text")).mapInPandas(count, "what long, n long")
    for what, n in rows.groupBy("what").agg(F.sum("n")).collect():
        total[what] = n
    return Collection(int(total[size]), int(total[size + 1]), total[:size])


class BallTree:
    """A complete binary tree over sparse vectors with whole-number values.

    ``rows``, ``columns`` and ``values`` list the vectors' entries by row. Each level halves every ball between two
    far-apart members. Node i of a level covers the same share of the documents in tree order.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n: int, width: int):
        levels = max(0, math.ceil(math.log2(max(n, 1) / LEAF_DOCS)))
        floats = values.astype(float)
        squares = np.bincount(rows, floats ** 2, n)
        order = np.arange(n)
        centroids, radii = [], []

        def distances(centres: np.ndarray, node: np.ndarray) -> np.ndarray:
            """Squared distance of each vector from the centre of its node."""
            dots = np.bincount(rows, floats * centres[node[rows], columns], n)
            return np.maximum(squares - 2 * dots + (centres ** 2).sum(1)[node], 0)

        for level in range(levels + 1):
            bounds = n * np.arange(2 ** level + 1) // 2 ** level
            node = np.empty(n, np.int64)
            node[order] = np.repeat(np.arange(2 ** level), np.diff(bounds))
            centre = np.bincount(node[rows] * width + columns, floats, 2 ** level * width).reshape(-1, width)
            centre /= np.diff(bounds)[:, None]
            away = distances(centre, node)
            centroids.append(centre)
            radii.append(np.sqrt(np.maximum.reduceat(away[order], bounds[:-1])))
            if level < levels:
                sides = []
                for _ in range(2):  # the member farthest from the centre, then the one farthest from that
                    far = np.lexsort((away, node))[bounds[1:] - 1]
                    place = np.full(n, -1)
                    place[far] = np.arange(len(far))
                    mine = place[rows] >= 0
                    pivots = np.zeros_like(centre)
                    pivots[place[rows[mine]], columns[mine]] = floats[mine]
                    away = distances(pivots, node)
                    sides.append(away)
                order = np.lexsort((sides[0] - sides[1], node))
        self.order, self.levels = order, levels
        self.centroids, self.radii = np.concatenate(centroids), np.concatenate(radii)
        position = np.empty(n, np.int64)
        position[order] = np.arange(n)
        entries = np.argsort(position[rows], kind="stable")
        self._columns, self._values = columns[entries], floats[entries]
        self._starts = np.concatenate([[0], np.cumsum(np.bincount(position[rows], minlength=n))])
        self._bounds = n * np.arange(2 ** levels + 1) // 2 ** levels

    def limits(self, queries: np.ndarray) -> np.ndarray:
        """No vector in node i has a larger product with query j than [i, j]. Rounding errors are allowed for."""
        lengths = np.sqrt((queries ** 2).sum(0))
        reach = self.radii[:, None] * lengths
        size = np.sqrt((self.centroids ** 2).sum(1))[:, None] * lengths
        return self.centroids @ queries + reach + 1e-6 * (reach + size) + 1

    def leaf_scores(self, leaf: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of a leaf and their exact products with the query. Sums stay below 2^53, so doubles hold them."""
        first, last = self._bounds[leaf], self._bounds[leaf + 1]
        starts = self._starts[first:last + 1]
        here = slice(starts[0], starts[-1])
        scores = np.add.reduceat(query[self._columns[here]] * self._values[here], starts[:-1] - starts[0])
        return self.order[first:last], scores

    def search(self, query: np.ndarray, limits: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Leaves from the most promising on. ``send`` the score that is still of use after each."""
        heap = [(-limits[0], 0)]
        while heap and -heap[0][0] >= least:
            node = heapq.heappop(heap)[1]
            if node >= 2 ** self.levels - 1:
                least = yield self.leaf_scores(node - 2 ** self.levels + 1, query)
            else:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(heap, (-limits[child], child))


def _best(found: list[tuple], new: list[tuple], k: int) -> list[tuple]:
    return heapq.nsmallest(k, found + new)


def _answer(docs: DataFrame, queries: list[Counter], vocabulary: dict[bytes, int], known: Collection, k: int) -> DataFrame:
    """Each task's ``k`` best documents per query: query (its place in the list), doc_id, score."""
    weights, width = known.term_weights(), len(vocabulary)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrix = np.zeros((width, len(queries)))
        for i, query in enumerate(queries):
            matrix[list(query), i] = list(query.values())
        by_query = np.ascontiguousarray(matrix.T)
        best: list[list[tuple]] = [[] for _ in queries]
        ids, sizes, columns, values, held = [], [], [], [], 0

        def settle() -> None:
            nonlocal ids, sizes, columns, values, held
            if ids:
                rows = np.repeat(np.arange(len(ids)), sizes)
                tree = BallTree(rows, np.concatenate(columns), np.concatenate(values), len(ids), width)
                limits = tree.limits(matrix)
                for i, query in enumerate(by_query):
                    def least() -> float:
                        return -best[i][-1][0] if len(best[i]) == k else 1.0
                    search = tree.search(query, limits[:, i], least())
                    leaf = next(search, None)
                    while leaf is not None:
                        members, scores = leaf
                        good = np.flatnonzero(scores >= least())
                        if len(good):
                            new = [(-int(scores[g]), ids[members[g]] is None, ids[members[g]] or 0) for g in good.tolist()]
                            best[i] = _best(best[i], new, k)
                        try:
                            leaf = search.send(least())
                        except StopIteration:
                            leaf = None
            ids, sizes, columns, values, held = [], [], [], [], 0

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                words = terms(text)
                counts = Counter(filter(vocabulary.__contains__, words))
                if counts:
                    column = np.fromiter((vocabulary[w] for w in counts), np.int64, len(counts))
                    tf = np.fromiter(counts.values(), np.int64, len(counts))
                    length = 75 + 25 * len(words) * known.documents // known.terms  # percent; a mean document has 100
                    ids.append(None if pd.isna(doc_id) else int(doc_id))
                    sizes.append(len(counts))
                    columns.append(column)
                    values.append(weights[column] * (1_000_000_000 * tf // (1000 * tf + 12 * length)))
                    held += len(counts)
                    if len(ids) == TREE_DOCS or held > TREE_MATCHES:
                        settle()
        settle()
        rows = [(i, None if null else doc_id, -score) for i, found in enumerate(best) for score, null, doc_id in found]
        yield pd.DataFrame(rows, columns=["query", "doc_id", "score"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text")).mapInPandas(
        run, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank, doc_id, score, where the score is above 0.

    Both tables have a column ``text``. Rare terms weigh more, repeats of a term count less and less, and long documents
    need more of them. Equal scores go by the smaller doc_id, a NULL one last; a document that occurs in several rows is
    ranked as often. NULL and empty texts find nothing and are not found. An item_id in several rows stands for all their
    texts joined. Further columns are not read. Items are answered in groups of bounded size, each in two passes.
    """
    spark = docs.sparkSession
    items = stored(items.select("item_id", whole_text("text").alias("text")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, answers = -(-size // QUERY_BYTES), None
    for group in range(groups):
        texts = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        vocabulary = {w: i for i, w in enumerate(sorted({w for r in texts for w in terms(r["text"])}))}
        if not vocabulary:
            continue
        queries: dict = {}
        for r in texts:
            queries.setdefault(r["item_id"], Counter()).update(vocabulary[w] for w in terms(r["text"]))
        known = collection_statistics(docs, vocabulary)
        found = _answer(docs, list(queries.values()), vocabulary, known, k)
        names = spark.createDataFrame(list(enumerate(queries)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = found.join(F.broadcast(names), "query").drop("query")
        answers = found if answers is None else answers.unionByName(found)
    if answers is None:
        answers = items.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return (answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
