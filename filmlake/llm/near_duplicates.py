"""Groups of documents whose sets of word shingles are similar.

Two documents link when the Jaccard similarity of their sets reaches a threshold. Shingles are put in
one order for all documents, the rarest first. Then two similar sets share a shingle in a short prefix
of both, so only documents that meet in such a prefix are compared:

1. Shingle frequencies are counted in slots of the hash space, as packed arrays. A shingle that one
   document alone has can't be shared; it takes a place in the prefix but is not looked up again.
2. Documents with equal sets form a class with one representative. Representatives with a shared
   shingle in their prefixes are candidates, subject to their sizes, the shingle's positions and the
   spread of both sets over the hash space.
3. Each candidate pair is verified once on the whole sets. A few partners per document are tried first.
   As members of one component need no further comparison, large groups of near copies don't take all
   of their pairs. All candidates that still lie in different components are then verified, so no link
   between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.llm.components import connected_components
from filmlake.llm.shared import stored, unused_names, whole_text
from filmlake.session import new_run_dir
from filmlake.sources.bucketed import write_bucketed

#: Words in a shingle, and the similarity from which documents link, in percent.
WORDS, PERCENT = 5, 80
#: Text whose shingles one task counts at a time, and documents that are packed together.
SLOT_BYTES, BATCH_DOCS, BATCH_CHARS = 16_000_000, 2000, 8_000_000
#: Bits of a shingle's hash that are kept besides its slot.
_LOW_BITS = 40
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: 64-bit words of the parity bits that sum up a set for the suffix filter.
_PARITY_WORDS = 6
_PARITIES = [f"parity{i}" for i in range(_PARITY_WORDS)]
_CARRIED = ["doc", "size", "place", "alone", *_PARITIES, "component"]
_POSTING = ", ".join(f"{c} long" for c in ("token", "doc", "size", "place", "alone", *_PARITIES))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``words`` words, A-Z read as a-z. Fewer words: the whole sequence."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))] if found else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    runs = hashes[:len(hashes) - words + 1].copy()
    for k in range(1, words):
        runs = runs * _FACTOR + hashes[k:len(hashes) - words + 1 + k]
    runs ^= runs >> np.uint64(32)
    runs *= _FACTOR
    return np.unique(runs ^ runs >> np.uint64(29))


_SLICE = "batch string, slot int, ids array<long>, sizes binary, docs binary, low binary, high binary"
_SHARED = _SLICE + ", frequencies binary"
_SETS = "doc_id long, n_shingles long, tokens binary, prefix int, digest string"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of at least 0, in a byte each if they fit."""
    return numbers.astype("u1" if numbers.max(initial=0) < 256 else "<u4").tobytes()


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`_packed` got."""
    return np.frombuffer(packed, f"<u{len(packed) // n}" if n else "u1").astype(np.int64)


def _hashes(low: bytes, high: bytes) -> np.ndarray:
    """The bits of shingles besides their slot."""
    return np.frombuffer(low, "<u4").astype(np.int64) | np.frombuffer(high, "u1").astype(np.int64) << 32


def _sliced(slots: int, words: int):
    """Packs the sets of some documents by slot. One slot's row also carries the documents' ids and sizes.

    The document of each shingle is given by its distance from the one before, so a row's size doesn't depend on the number of documents.
    """
    def pack(ids: list, texts: list) -> pd.DataFrame:
        sets = [shingles(t, words) for t in texts]
        sizes = np.array([len(s) for s in sets], "<u4")
        hashes, docs = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        slot = ((hashes >> np.uint64(_LOW_BITS)) * np.uint64(slots) >> np.uint64(64 - _LOW_BITS)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        ends = np.searchsorted(slot[order], np.arange(slots + 1))
        name = f"{xxhash.xxh3_64_hexdigest(repr(ids))}-{xxhash.xxh3_64_hexdigest(hashes.tobytes())}"
        home, rows = int(name[:8], 16) % slots, []
        for k in range(slots):
            mine = order[ends[k]:ends[k + 1]]
            if len(mine) or k == home:
                rows.append((name, k, ids if k == home else None, sizes.tobytes() if k == home else None, _packed(np.diff(docs[mine], prepend=0)),
                             hashes[mine].astype("<u4").tobytes(), (hashes[mine] >> np.uint64(32)).astype("u1").tobytes()))
        return pd.DataFrame(rows, columns=["batch", "slot", "ids", "sizes", "docs", "low", "high"])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, chars = [], [], 0
            for doc_id, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(text)
                chars += len(text)
                if len(ids) == BATCH_DOCS or chars > BATCH_CHARS:
                    yield pack(ids, texts)
                    ids, texts, chars = [], [], 0
            if ids:
                yield pack(ids, texts)
    return run


def _count_slot(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one slot: the shingles that several documents have, with the number of documents."""
    values = np.concatenate([_hashes(low, high) for low, high in zip(rows["low"], rows["high"], strict=True)])
    _, inverse, frequency = np.unique(values, return_inverse=True, return_counts=True)
    frequency = frequency[inverse]
    out, start = [], 0
    for batch, slot, ids, sizes, docs, low, high in rows[["batch", "slot", "ids", "sizes", "docs", "low", "high"]].itertuples(index=False):
        n = len(high)
        here = frequency[start:start + n]
        start += n
        shared = here > 1
        if shared.any() or ids is not None:
            docs = np.cumsum(_unpacked(docs, n))[shared]
            out.append((batch, slot, ids, sizes, _packed(np.diff(docs, prepend=0)), np.frombuffer(low, "<u4")[shared].tobytes(),
                        np.frombuffer(high, "u1")[shared].tobytes(), _packed(here[shared])))
    return pd.DataFrame(out, columns=["batch", "slot", "ids", "sizes", "docs", "low", "high", "frequencies"])


def _order_sets(percent: int):
    """Puts the shared shingles of a batch's documents in order and finds how many belong to the prefix."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        docs = np.concatenate([np.cumsum(_unpacked(d, len(high))) for d, high in zip(rows["docs"], rows["high"], strict=True)])
        frequencies = np.concatenate([_unpacked(f, len(high)) for f, high in zip(rows["frequencies"], rows["high"], strict=True)])
        tokens = np.concatenate([_hashes(low, high) | int(slot) << _LOW_BITS
                                 for slot, low, high in zip(rows["slot"], rows["low"], rows["high"], strict=True)])
        order = np.lexsort((tokens, frequencies, docs))
        tokens, home = tokens[order], rows[rows["sizes"].notna()]
        out = []
        # Batches with the same documents in the same order have the same name.
        copies = len(home)
        ids, sizes = home["ids"].iloc[0], np.frombuffer(home["sizes"].iloc[0], "<u4")
        ends = np.searchsorted(docs[order], np.arange(len(sizes) + 1))
        for i, (doc_id, size) in enumerate(zip(ids, sizes.tolist(), strict=True)):
            mine = tokens[ends[i]:ends[i + 1]]
            mine = mine[::copies] if copies > 1 else mine
            alone = size - len(mine)
            prefix = size - -(-percent * size // 100) + 1 - alone
            found = size > 0 and prefix > 0 and len(mine) > 0
            row = (doc_id, size, mine.tobytes() if found else None, min(prefix, len(mine)) if found else 0,
                   xxhash.xxh3_128_hexdigest(np.sort(mine).tobytes()) if found and not alone else None)
            out += [row] * copies
        frame = pd.DataFrame(out, columns=["doc_id", "n_shingles", "tokens", "prefix", "digest"])
        return frame.astype({"doc_id": "Int64"})
    return run


def shingle_sets(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: n_shingles, the shingles shared with others in order (NULL if none is in the prefix),
    how many of them the prefix has, and a digest of the set if it may equal another one."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text"))
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = max(4 * docs.sparkSession.sparkContext.defaultParallelism, -(-n_bytes // SLOT_BYTES))
    return (rows.mapInPandas(_sliced(slots, words), _SLICE)
            .groupBy("slot").applyInPandas(_count_slot, _SHARED)
            .groupBy("batch").applyInPandas(_order_sets(percent), _SETS))


def _postings(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each shared shingle in a document's prefix, with its position in the whole set.

    The set is summed up by whether each part of the hash space holds an even or odd number of its shared shingles.
    """
    parts = 64 * _PARITY_WORDS
    for batch in batches:
        counts = batch["prefix"].to_numpy()
        tokens = [np.frombuffer(t, "<i8") for t in batch["tokens"]]
        alone = batch["n_shingles"].to_numpy() - np.array([len(t) for t in tokens], np.int64)
        odd = np.stack([np.bincount(t % parts, minlength=parts) & 1 for t in tokens]).astype(np.uint8)
        of_doc = pd.DataFrame(np.packbits(odd, axis=1).view("<i8"), columns=_PARITIES)
        of_doc.insert(0, "doc", batch["doc_id"].to_numpy())
        of_doc.insert(1, "size", batch["n_shingles"].to_numpy())
        of_doc.insert(2, "alone", alone)
        rows = of_doc.loc[np.repeat(np.arange(len(batch)), counts)]
        rows["token"] = np.concatenate([t[:c] for t, c in zip(tokens, counts, strict=True)])
        rows["place"] = np.concatenate([np.arange(a, a + c) for a, c in zip(alone, counts, strict=True)])
        yield rows


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length, positional and suffix filters for two postings (structs) of one shingle.

    Sets differ by at least as many shingles as their parity bits do, besides those that one document alone has.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    rest = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    before = F.least(F.col(f"{a}.place"), F.col(f"{b}.place"))
    apart = F.col(f"{a}.alone") + F.col(f"{b}.alone")
    for parity in _PARITIES:
        apart += F.bit_count(F.col(f"{a}.{parity}").bitwiseXOR(F.col(f"{b}.{parity}")))
    return ((100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
            & ((rest + before) * (100 + percent) >= percent * (size_a + size_b))
            & ((size_a + size_b - apart) * (100 + percent) >= 2 * percent * (size_a + size_b)))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that link, by the intersection of their whole sets."""
    def link(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        out = []
        for x, y, n, m in zip(a, b, size_a, size_b, strict=True):
            common = np.intersect1d(np.frombuffer(x, "<i8"), np.frombuffer(y, "<i8"), assume_unique=True)
            out.append(100 * len(common) >= percent * (n + m - len(common)))
        return pd.Series(out, dtype=bool)

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("tokens").alias(f"t_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(F.pandas_udf(link, T.BooleanType())("t_a", "t_b", "n_a", "n_b")).select("a", "b")


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(F.col(f"{a}.doc"), F.col(f"{b}.doc")).alias("a"), F.greatest(F.col(f"{a}.doc"), F.col(f"{b}.doc")).alias("b")]


def _some_pairs(postings: DataFrame, percent: int, turn: int) -> DataFrame:
    """A few promising partners per document: neighbours in a random order of each shingle's documents.

    Shingles of very many documents are dealt over several such orders. Each turn tries more partners.
    """
    rows = postings.withColumn("p", F.struct(*_CARRIED))
    order = Window.partitionBy("token", F.pmod(F.xxhash64("doc"), F.ceil(F.col("members") / 5000))).orderBy(
        F.xxhash64(F.lit(turn), "token", "doc"))
    near = (rows.select("p", F.array(F.lead("p", 1).over(order), F.lead("p", 2).over(order)).alias("next"))
            .select("p", F.explode("next").alias("q")))
    pairs = (near.where(F.col("q").isNotNull() & (F.col("p.component") != F.col("q.component")) & _may_link("p", "q", percent))
             .groupBy(*_pair("p", "q")).count())
    best = Window.partitionBy("b").orderBy(F.col("count").desc(), "a")
    return pairs.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= 4 * 8 ** turn).select("a", "b")


def _placed(postings: DataFrame, components: DataFrame | None) -> DataFrame:
    """``postings`` with the component of each document, which is the document itself where it has no links yet."""
    if components is None:
        return postings.withColumn("component", F.col("doc"))
    return postings.join(components.withColumnRenamed("id", "doc"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc"))


def _open_pairs(postings: DataFrame, components: DataFrame | None, percent: int) -> DataFrame:
    """All candidate pairs in different components. Of each shingle, the largest component is not compared with itself.

    The shingles that lie in several components are found on narrow rows. Most shingles don't, so only the few
    whole rows that are left are dealt out again for their components.
    """
    parts = _placed(postings.select("token", "doc"), components).groupBy("token", "component").agg(F.count(F.lit(1)).alias("n"))
    split = stored(parts.groupBy("token").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                              F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts"))
    rows = stored(_placed(postings.join(split, "token"), components).select(
        "token", "main", F.struct(*_CARRIED).alias("p")))
    others = rows.where(F.col("p.component") != F.col("main")).select("token", F.col("p").alias("q"))
    once = (F.col("p.component") == F.col("main")) | (F.col("p.doc") < F.col("q.doc"))
    return (rows.join(others, "token").where((F.col("p.component") != F.col("q.component")) & once & _may_link("p", "q", percent))
            .select(*_pair("p", "q")).distinct())


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, turns: int = 1) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links).

    NULL and empty texts have no shingles and link with nothing. Rows with a NULL doc_id link with nothing either, and
    their component_id is NULL. Rows that repeat a doc_id count as one document with the links of each.
    Further columns are not read. ``turns`` only sets how much is tried before all open candidates are verified.
    """
    found = stored(shingle_sets(docs, words, percent))
    usable = found.where(F.col("tokens").isNotNull() & F.col("doc_id").isNotNull())
    key = ["digest", "n_shingles"]
    classes = stored(usable.where(F.col("digest").isNotNull()).groupBy(*key)
                     .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    links = stored(usable.select("doc_id", *key).join(classes, key).where(F.col("doc_id") != F.col("first"))
                   .select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    # Whole sets are the bulk of the data. Only those that may equal another one are dealt out to find representatives.
    # All are then laid out by document once, and every later join brings its narrow pairs to them.
    first = usable.where(F.col("digest").isNotNull()).join(classes, key, "left").where(
        F.coalesce("first", "doc_id") == F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "tokens", "prefix"]
    sets = write_bucketed(usable.where(F.col("digest").isNull()).select(*columns).unionByName(first.select(*columns)),
                          new_run_dir(docs.sparkSession, "tables"), "doc_id")
    postings = stored(sets.mapInPandas(_postings, _POSTING))
    several = postings.groupBy("token").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    postings = stored(postings.join(several, "token"))
    components = tried = None
    for turn in range(turns + 1):
        pairs = (_some_pairs(_placed(postings, components), percent, turn) if turn < turns
                 else _open_pairs(postings, components, percent))
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = links.unionByName(stored(_verified(pairs, sets, percent)))
        components = connected_components(links)
    return found.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of linked documents, columns unchanged."""
    groups = near_duplicate_groups(docs, words, percent)
    [gone] = unused_names(docs, "gone")
    dropped = stored(groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(gone)))
    return docs.join(dropped, F.col("doc_id") == F.col(gone), "left_anti")
