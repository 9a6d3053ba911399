"""Removal of passages that already occur earlier in the corpus, byte by byte.

A window of 100 bytes goes if the same bytes also start earlier: in a document with a smaller id, or before
it in the same document. Equal windows have equal smallest hashes among the short strings in them, so
windows are gathered by that hash, in runs of neighbours that share it:

1. Runs with the same hash and content are settled without their text: the first stays, later ones go.
2. The first runs of different contents with one hash may overlap in part, and a run may repeat its own
   windows. Their texts are joined and their suffixes put in order. There, the nearest smaller positions on
   both sides of a window give its longest previous factor: the longest match that starts earlier. A window
   goes when that match is as long as itself.
3. A hash with very many different contents is the edge of a passage that many documents share. Its windows
   are dealt out singly by their own content, so that no task gets all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.llm.shared import stored, whole_text

WINDOW = 100
_GRAM = 32
#: Text whose runs one task compares, different contents of a hash that are compared as text, and text sorted at once.
SLOT_BYTES, MOST_CONTENTS, SORTED_BYTES = 24_000_000, 3000, 2_000_000
_BATCH_BYTES, _BATCH_ROWS = 8_000_000, 50_000
#: Bytes of a run's two hashes that are sent along besides its slot.
_LOW_BYTES, _CONTENT_BYTES = 5, 6
_FACTORS = np.random.default_rng(71).integers(1, 2 ** 63, 300, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _FACTORS[:256]
_SETTLED, _COMPARE, _DEAL_OUT = 1, 2, 3
#: Added to the length of a run in which a window occurs twice.
_PERIODIC = 128


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _FACTORS[256]
    return (x ^ x >> np.uint64(29)) * _FACTORS[257]


def window_runs(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one smallest hash: starts, lengths, that hash, a hash of the run's bytes.
    The last array has a hash of every single window."""
    if len(raw) < WINDOW:
        none = np.zeros(0, np.uint64)
        return none.astype(np.int64), none.astype(np.int64), none, none, none
    grams, width = _BYTE[np.frombuffer(raw, np.uint8)], 1
    while width < _GRAM:
        grams = grams[:-width] * _FACTORS[258 + width] + grams[width:]
        width *= 2
    n = len(raw) - WINDOW + 1
    windows = _mixed(sum(grams[at:at + n] * _FACTORS[290 + i] for i, at in enumerate((0, 32, 64, WINDOW - _GRAM))))
    low, width = _mixed(grams), 1
    while width < 64:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[WINDOW - _GRAM + 1 - 64:][:n])
    edge = np.ones(n, bool)
    edge[1:] = low[1:] != low[:-1]
    starts = np.flatnonzero(edge)
    lengths = np.diff(starts, append=n)
    if lengths.max() > WINDOW:  # so that the first and the last window cover the whole run
        edge[np.concatenate([np.arange(s, s + k, WINDOW) for s, k in zip(starts, lengths, strict=True) if k > WINDOW])] = True
        starts = np.flatnonzero(edge)
        lengths = np.diff(starts, append=n)
    content = _mixed(windows[starts] * _FACTORS[295] + windows[starts + lengths - 1] * _FACTORS[296] + lengths.astype(np.uint64))
    return starts, lengths, _mixed(low[starts]), content, windows


def repeats_itself(starts: np.ndarray, lengths: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether a window occurs twice within each run, as in a short word repeated over and over."""
    run = np.repeat(np.arange(len(starts), dtype=np.uint64), lengths)
    hashes = np.sort(run << np.uint64(32) | windows >> np.uint64(32))
    out = np.zeros(len(starts), bool)
    out[(hashes[1:][hashes[1:] == hashes[:-1]] >> np.uint64(32)).astype(np.int64)] = True
    return out


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, the index of the nearest smaller one before it, -1 if there is none.

    Neighbouring blocks are joined, each twice as long as before. Only values without a smaller one before them in their
    block look further, and only those without one as small after them can be found.
    """
    out = np.full(len(values), -1)
    asking = lasting = np.arange(len(values))
    lowest, span, shift = values, int(values.max(initial=0)) + 1, 0
    while len(lowest) > 1:
        left = lasting[lasting >> shift & 1 == 0]
        second = np.flatnonzero(asking >> shift & 1)
        ask = asking[second]
        at = np.searchsorted((left >> shift) * span + values[left], ((ask >> shift) - 1) * span + values[ask]) - 1
        found = (at >= 0) & (left[at] >> shift == (ask >> shift) - 1)
        out[ask[found]] = left[at[found]]
        asking = np.delete(asking, second[found])
        lowest = np.append(lowest, [span] * (len(lowest) % 2))
        stays = (lasting >> shift & 1 == 1) | (values[lasting] < lowest[lasting >> shift | 1])
        lasting, lowest, shift = lasting[stays], lowest.reshape(-1, 2).min(axis=1), shift + 1
    return out


def longest_previous_factors(text: np.ndarray, starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For windows at ``starts`` of ``text``: how many of their bytes, up to all, also begin at a window of smaller position.

    In the order of suffixes, the longest such match is with the nearest smaller position before or after.
    """
    codes, width = np.pad(text, (0, 32)).astype(np.uint64), 1
    while width < 8:
        codes = codes[:-width] << np.uint64(8 * width) | codes[width:]
        width *= 2
    ranks = np.unique(codes, return_inverse=True)[1]
    equal = [(8, ranks)]
    for shift in (8, 16, 32, WINDOW - 64):  # order of suffixes by their first 16, 32, 64 and 100 bytes
        pairs = ranks[:-shift] * (int(ranks.max()) + 1) + ranks[shift:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        equal.append((2 * shift, ranks))
    order = np.argsort(ranks[starts], kind="stable")
    sorted_starts, sorted_positions = starts[order], positions[order]
    before = previous_smaller(sorted_positions)
    after = previous_smaller(sorted_positions[::-1])[::-1]
    after = np.where(after < 0, -1, len(order) - 1 - after)
    longest = np.zeros(len(order), np.int64)
    for other in (before, after):
        here = np.flatnonzero(other >= 0)
        a, b = sorted_starts[here], sorted_starts[other[here]]
        whole = ranks[a] == ranks[b]
        longest[here[whole]] = WINDOW
        here, a, b = here[~whole], a[~whole], b[~whole]
        length = np.zeros(len(here), np.int64)
        for width, same in equal[3::-1]:
            length += width * (same[a + length] == same[b + length])
        for width in (4, 2, 1):
            length += width * ((codes[a + length] ^ codes[b + length]) >> np.uint64(64 - 8 * width) == 0)
        longest[here] = np.maximum(longest[here], length)
    out = np.empty(len(order), np.int64)
    out[order] = longest
    return out


def _positions(codes: np.ndarray) -> np.ndarray:
    """The place of each code among the distinct ones. Quick if they are nearly in order."""
    order = np.argsort(codes, kind="stable")
    out = np.empty(len(codes), np.int64)
    out[order] = np.cumsum(np.diff(codes[order], prepend=codes[order[:1]]) != 0)
    return out


def _spread(values: np.ndarray, slots: int) -> np.ndarray:
    return ((values >> np.uint64(40)) * np.uint64(slots) >> np.uint64(24)).astype(np.int64)


def _code(start, length, kind=_SETTLED):
    """Start, number of windows and kind of a run in one long."""
    return start << 16 | length << 2 | kind


_RUNS = "slot int, " + ", ".join(f"{c} binary" for c in ("ids", "keys", "starts", "lengths", "lows", "contents"))
_FOUND = "key long, code long"


def _pack(slot: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    order = np.argsort(slot, kind="stable")
    cuts = np.flatnonzero(np.diff(slot[order], prepend=-1, append=-1))
    rows = [(int(slot[order[a]]), *[c[order[a:b]].tobytes() for c in columns.values()])
            for a, b in zip(cuts, cuts[1:], strict=False)]
    return pd.DataFrame(rows, columns=["slot", *columns])


def _send_runs(slots: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting, size = [], 0
            for i, (doc_id, key, text) in enumerate(zip(batch["doc_id"], batch["key"], batch["text"], strict=True)):
                raw = text.encode("utf-8", "replace")
                starts, lengths, lows, contents, windows = window_runs(raw)
                lengths = lengths + _PERIODIC * repeats_itself(starts, lengths, windows)
                waiting.append((np.full(len(starts), doc_id), np.full(len(starts), key), starts, lengths, lows, contents))
                size += len(raw)
                if size > _BATCH_BYTES or i == len(batch) - 1:
                    ids, keys, starts, lengths, lows, contents = map(np.concatenate, zip(*waiting, strict=True))
                    if len(ids):
                        yield _pack(_spread(lows, slots), {
                            "ids": ids, "keys": keys, "starts": starts.astype("<u4"), "lengths": lengths.astype("u1"),
                            "lows": _cut(lows, _LOW_BYTES), "contents": _cut(contents, _CONTENT_BYTES)})
                    waiting, size = [], 0
    return run


def _cut(hashes: np.ndarray, n_bytes: int) -> np.ndarray:
    """The low bytes of each hash, one row each."""
    return np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8)[:, :n_bytes]


def _column(rows: pd.DataFrame, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name]), kind)


def _hashes(rows: pd.DataFrame, name: str, n_bytes: int) -> np.ndarray:
    cut = _column(rows, name, "u1").reshape(-1, n_bytes)
    return np.pad(cut, ((0, 0), (0, 8 - n_bytes))).view("<u8")[:, 0]


def _settle_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one slot's runs: those that repeat an earlier one whole, and those whose texts have to be compared."""
    ids, keys = _column(rows, "ids", "<i8"), _column(rows, "keys", "<i8")
    lows, contents = _hashes(rows, "lows", _LOW_BYTES), _hashes(rows, "contents", _CONTENT_BYTES)
    starts, lengths = _column(rows, "starts", "<u4").astype(np.int64), _column(rows, "lengths", "u1").astype(np.int64)
    order = np.lexsort((starts, ids, contents, lows))
    ids, keys, lows, contents, starts, lengths = (x[order] for x in (ids, keys, lows, contents, starts, lengths))
    periodic, lengths = lengths >= _PERIODIC, lengths % _PERIODIC
    new_low = np.diff(lows, prepend=lows[:1] + np.uint64(1)) != 0
    new = new_low | (np.diff(contents, prepend=contents[:1]) != 0)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    again = (ids != ids[first]) | (starts != starts[first])  # a repeated row isn't earlier than itself
    group = np.cumsum(new_low) - 1
    different = np.bincount(group, new)[group]
    kind = np.where(again, _SETTLED, np.where((different < 2) & ~periodic, 0, np.where(different > MOST_CONTENTS, _DEAL_OUT, _COMPARE)))
    return pd.DataFrame({"key": keys, "code": _code(starts, lengths, kind)})[kind > 0]


_TEXTS = "slot int, doc_id long, key long, start long, length long, low long, text binary"


def _send_texts(slots: int):
    """Texts of the runs to compare, and single windows (length 0, by their hash) of those that are dealt out."""
    def of_document(doc_id: int, key: int, text: str, codes: np.ndarray) -> None:
        raw, codes = text.encode("utf-8", "replace"), np.unique(codes)
        starts, lengths, lows, _, windows = window_runs(raw)
        at = np.searchsorted(starts, codes >> 16)
        whole, dealt = at[codes & 3 == _COMPARE], at[codes & 3 == _DEAL_OUT]
        single = np.concatenate([np.arange(0), *[np.arange(starts[i], starts[i] + lengths[i]) for i in dealt]])
        hashes = np.concatenate([lows[whole], windows[single]])
        sent.append((np.full(len(hashes), doc_id), np.full(len(hashes), key), np.concatenate([starts[whole], single]),
                     np.concatenate([lengths[whole], np.zeros_like(single)]), hashes))
        texts.extend(raw[s:s + k - 1 + WINDOW] for s, k in zip(starts[whole].tolist(), lengths[whole].tolist(), strict=True))
        texts.extend([None] * len(single))

    def packed() -> pd.DataFrame:
        ids, keys, starts, lengths, hashes = map(np.concatenate, zip(*sent, strict=True))
        return pd.DataFrame({"slot": _spread(hashes, slots), "doc_id": ids, "key": keys, "start": starts,
                             "length": lengths, "low": hashes.view(np.int64), "text": texts})

    sent: list = []
    texts: list[bytes | None] = []

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in zip(batch["doc_id"], batch["key"], batch["text"], batch["codes"], strict=True):
                of_document(*row)
                if len(texts) > _BATCH_ROWS:
                    yield packed()
                    sent.clear()
                    texts.clear()
            if sent:
                yield packed()
                sent.clear()
                texts.clear()
    return run


def _compare_texts(rows: pd.DataFrame) -> pd.DataFrame:
    """Windows of one slot that occur earlier."""
    single = rows[rows["length"] == 0].sort_values(["low", "doc_id", "start"])
    first = single.groupby("low")[["doc_id", "start"]].transform("first")
    again = single[(single["doc_id"] != first["doc_id"]) | (single["start"] != first["start"])]
    out = [pd.DataFrame({"key": again["key"], "code": _code(again["start"].to_numpy(), 1)})]
    rows = rows[rows["length"] > 0].sort_values("low")
    sizes = rows.groupby("low", sort=True)["text"].agg(lambda texts: sum(map(len, texts))).cumsum()
    part = rows["low"].map(sizes // SORTED_BYTES) if len(rows) else []
    for _, some in rows.groupby(part, sort=False):
        some = some.sort_values(["doc_id", "start"])
        ids, keys, begins, lengths = (some[c].to_numpy() for c in ("doc_id", "key", "start", "length"))
        text = np.frombuffer(b"".join(some["text"]), np.uint8)
        ends = np.cumsum(lengths)
        within = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
        offsets = np.cumsum(lengths + WINDOW - 1) - (lengths + WINDOW - 1)
        places = np.repeat(offsets, lengths) + within
        keys, begins = np.repeat(keys, lengths), np.repeat(begins, lengths) + within
        documents = np.repeat(np.cumsum(np.diff(ids, prepend=ids[:1]) != 0), lengths)
        again = np.flatnonzero(longest_previous_factors(text, places, _positions(documents << 32 | begins)) == WINDOW)
        if len(again):  # neighbouring windows of a run in one row
            cut = np.flatnonzero((np.diff(again, prepend=-2) != 1) | (within[again] == 0))
            out.append(pd.DataFrame({"key": keys[again[cut]],
                                     "code": _code(begins[again[cut]], np.diff(cut, append=len(again)))}))
    return pd.concat(out)


def _remaining(raw: bytes, codes: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside all repeated windows, and the number of removed runs."""
    starts = codes >> 16
    order = np.argsort(starts)
    starts, ends = starts[order], (starts + (codes >> 2 & 0x3FFF) - 1 + WINDOW)[order]
    reach = np.maximum.accumulate(ends)
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    begins, ends = starts[new], np.append(reach[new[1:] - 1], reach[-1])
    kept = [raw[a:b] for a, b in zip([0, *ends], [*begins, len(raw)], strict=True)]
    return b"".join(kept), len(begins)


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Codes of all windows that occur earlier, in lists by the key of their document: key, codes."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = max(4 * docs.sparkSession.sparkContext.defaultParallelism, -(-n_bytes // SLOT_BYTES))
    docs = docs.withColumn("key", _key())
    runs = stored(docs.mapInPandas(_send_runs(slots), _RUNS).groupBy("slot").applyInPandas(_settle_runs, _FOUND))
    settled = F.col("code").bitwiseAND(3) == _SETTLED
    to_compare = runs.where(~settled).groupBy("key").agg(F.collect_set("code").alias("codes"))
    compared = (docs.join(to_compare, "key").mapInPandas(_send_texts(slots), _TEXTS)
                .groupBy("slot").applyInPandas(_compare_texts, _FOUND))
    return (runs.where(settled).unionByName(stored(compared))
            .groupBy("key").agg(F.collect_list("code").alias("codes")))


_RESULT = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


@F.pandas_udf(_RESULT)
def _removed(texts: pd.Series, codes: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, codes, strict=True):
        raw = text.encode("utf-8", "replace")
        left, spans = (raw, 0) if found is None or not len(found) else _remaining(raw, np.asarray(found, np.int64))
        rows.append((len(raw), len(raw) - len(left), spans, left))
    return pd.DataFrame(rows, columns=_RESULT.names)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (removed runs), kept (the remaining bytes).

    NULL texts are empty. Passages are cut by bytes, so what is left may begin or end inside a character. Rows with
    a NULL doc_id come first in the order. Repeated rows are one document, and each gets its result. Further columns are not read.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), whole_text("text").alias("text"))
    found = repeated_windows(rows)
    return (rows.withColumn("key", _key()).join(found, "key", "left")
            .select("doc_id", _removed("text", "codes").alias("r"))
            .select(F.nullif("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "r.*"))

