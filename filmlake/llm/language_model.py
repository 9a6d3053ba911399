"""Scores of whole texts by an n-gram model of the corpus.

The n-grams of all documents are dealt into slots by their last word. A slot builds the trie of its n-grams from the
training documents and looks up those of every document in it. Since a word's weight and the weight of what may
follow it are both known where its n-grams are, no slot needs another's counts, and a document's score is the sum of what
its slots find. Slots have a fixed size, so a larger corpus has more of them and keeps every n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.ngram_trie import STEPS, NgramTrie, Smoothing, quantised
from filmlake.llm.shared import stored, whole_text

#: Text whose n-grams one slot holds, and text and documents that are sent together.
SLOT_BYTES, BATCH_BYTES, BATCH_DOCS = 5_000_000, 4_000_000, 4000
#: How many of the most frequent words every task knows. Their number fits two bytes.
COMMON = 60_000
#: Words that a task holds before it adds them up.
COUNTED_WORDS = 2_000_000
#: N-grams of one word in a slot; those of a commoner word are dealt into several by the word before.
SPLIT_WORDS = 500_000
#: N-grams that are looked up at a time.
_LOOKED_UP = 200_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


# No word holds a space.
_START, _END = (np.array([_hash(mark)], np.uint64).view(np.int64)[0] for mark in (b" start", b" end"))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, A-Z read as a-z, and of the end that follows them."""
    words = text.encode("utf-8", "replace").lower().split()
    out = np.empty(len(words) + 1, np.int64)
    out[:-1] = np.fromiter(map(_hash, words), np.uint64, len(words)).view(np.int64)
    out[-1] = _END
    return out


@dataclass(frozen=True)
class Words:
    """The training text: its words with ends, the different ones, its documents, and the common words with their counts."""

    total: int
    distinct: int
    documents: int
    common: np.ndarray
    counts: np.ndarray

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
        return place, self.common[place] == hashes

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """How often common words occur, and 0 for the others."""
        place, found = self._find(hashes)
        return np.where(found, self.counts[place], 0)

    def pack(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two bytes for a common word, and the hashes of the others."""
        place, found = self._find(hashes)
        return np.where(found, place + 1, 0).astype("<u2"), hashes[~found]

    def unpack(self, codes: np.ndarray, others: np.ndarray) -> np.ndarray:
        out = self.common[np.maximum(codes, 1) - 1]
        out[codes == 0] = others
        return out


def _texts(docs: DataFrame, training: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
                       whole_text("text").alias("text"))


def count_words(texts: DataFrame) -> Words:
    """Count the words of the column ``text``. Tasks add up their own; only common words reach Spark's driver."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def added() -> pd.DataFrame:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"word": words, "n": n})

        for batch in batches:
            for text in batch["text"]:
                held.append(word_hashes(text))
                size += len(held[-1])
                if size > COUNTED_WORDS:
                    yield added()
                    held, size = [], 0
        if held:
            yield added()

    counts = stored(texts.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    often = dict(counts.orderBy(F.col("n").desc(), "word").limit(COMMON).collect())
    documents = (counts.where(F.col("word") == int(_END)).agg(F.sum("n")).first()[0]) or 0
    often = {int(_START): documents, int(_END): documents} | often
    common = np.array(sorted(often), np.int64)
    return Words(total, distinct, documents, common, np.array([often[w] for w in common.tolist()], np.int64))


# A row of packed n-grams or sums. One of a batch's rows also has what is known of its documents beforehand.
_PACKED = "batch string, ids array<long>, known binary, data binary, lengths array<int>"
_KNOWN = np.dtype([("training", "?"), ("tokens", "<u4"), ("known", "<u4"), ("base", "<f8")])


def _squeezed(arrays: list[np.ndarray]) -> tuple[bytes, list[int]]:
    """Arrays joined and compressed, and the number of bytes of each."""
    return pa.compress(b"".join(a.tobytes() for a in arrays), codec="zstd", asbytes=True), [a.nbytes for a in arrays]


def _spread(data: bytes, lengths: np.ndarray, kinds: list[str]) -> list[np.ndarray]:
    ends = np.cumsum(lengths)
    raw = pa.decompress(data, int(ends[-1]), codec="zstd", asbytes=True)
    return [np.frombuffer(raw[end - length:end], kind) for length, end, kind in zip(lengths, ends, kinds, strict=True)]


def _rises(values: np.ndarray) -> np.ndarray:
    """Steps between numbers below 2^16 that never fall. They compress better than the numbers."""
    return np.diff(values, prepend=0).astype("<u2")


def _deal(words: Words, slots: int, order: int):
    """Packs the n-grams of some documents by slot."""
    def pack(name: str, ids: list, training: list, hashes: list[np.ndarray]) -> pd.DataFrame:
        start = np.full(order - 1, _START)
        padded = [np.concatenate([start, h]) for h in hashes]
        ngrams = np.stack([np.concatenate([p[order - 1 - back:len(p) - back] for p in padded]) for back in range(order)])
        sizes = np.array([len(h) for h in hashes])
        owner = np.repeat(np.arange(len(ids)), sizes)
        count = words.count(ngrams[0])
        known = np.zeros(len(ids), _KNOWN)
        known["training"], known["tokens"] = training, sizes
        known["known"] = np.bincount(owner, count > 0)
        known["base"] = np.bincount(owner, np.log10(count + 1))
        parts = (count // SPLIT_WORDS + 1).astype(np.uint64)
        key = ngrams[0].view(np.uint64) + (ngrams[1].view(np.uint64) >> np.uint64(20)) % parts
        slot = ((key * _FACTOR >> np.uint64(32)) % np.uint64(slots)).astype(np.int32)
        arranged = np.argsort(slot, kind="stable")
        ends, home, rows = np.searchsorted(slot[arranged], np.arange(slots + 1)), _hash(name.encode()) % slots, []
        marked = 2 * owner + known["training"][owner]
        for k in range(slots):
            mine = arranged[ends[k]:ends[k + 1]]
            if len(mine) or k == home:
                packed = _squeezed([_rises(marked[mine]), *[a for row in ngrams for a in words.pack(row[mine])]])
                rows.append((k, name, ids if k == home else None, known.tobytes() if k == home else None, *packed))
        return pd.DataFrame(rows, columns=["slot", "batch", "ids", "known", "data", "lengths"])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number = TaskContext.get().partitionId(), 0
        ids, training, hashes, size = [], [], [], 0
        for batch in batches:
            for doc_id, trains, text in zip(batch["doc_id"].array, batch["training"], batch["text"], strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                training.append(trains)
                hashes.append(word_hashes(text))
                size += len(text)
                if len(ids) == BATCH_DOCS or size > BATCH_BYTES:
                    yield pack(f"{task}-{number}", ids, training, hashes)
                    ids, training, hashes, size, number = [], [], [], 0, number + 1
        if ids:
            yield pack(f"{task}-{number}", ids, training, hashes)
    return run


def _score_slot(words: Words, smoothing: Smoothing):
    """Builds a slot's trie and adds up, for each document, the logarithms of its n-grams there.

    The counts of words that aren't common are listed as well, in the order of their documents.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [_spread(data, lengths, ["<u2", *["<u2", "<i8"] * smoothing.order])
                 for data, lengths in zip(rows["data"], rows["lengths"], strict=True)]
        marked = [np.cumsum(p[0], dtype=np.int64) for p in parts]
        codes = [np.concatenate([p[i] for p in parts]) for i in range(1, 2 * smoothing.order + 1)]
        ngrams = np.stack([words.unpack(*codes[i:i + 2]) for i in range(0, len(codes), 2)])
        rare, training = codes[0] == 0, np.concatenate(marked) % 2 == 1
        del parts, codes, rows["data"]
        trie = NgramTrie(NgramTrie.to_bytes(ngrams[:, training], (words.common, words.counts), words.total, words.distinct,
                                            smoothing))
        steps = np.empty(ngrams.shape[1], np.int64)
        for i in range(0, len(steps), _LOOKED_UP):
            some = ngrams[:, i:i + _LOOKED_UP]
            weight, context = trie.look_up(some)
            steps[i:i + _LOOKED_UP] = weight - np.where(some[0] == _END, 0, context)
        counts = pd.Series(ngrams[0][training & rare]).value_counts(sort=False)
        seen = counts.reindex(ngrams[0][rare], fill_value=0).to_numpy().astype("<i8")
        out, start, start_rare = [], 0, 0
        for (batch, ids, known), mark in zip(rows[["batch", "ids", "known"]].itertuples(index=False), marked, strict=True):
            here, start = slice(start, start + len(mark)), start + len(mark)
            owner = mark // 2
            docs, first = np.unique(owner, return_index=True)
            sums = np.add.reduceat(steps[here], first) if len(first) else steps[:0]
            rare_docs = owner[rare[here]]
            listed, start_rare = seen[start_rare:start_rare + len(rare_docs)], start_rare + len(rare_docs)
            out.append((batch, ids, known, *_squeezed([_rises(docs), sums, _rises(rare_docs), listed])))
        return pd.DataFrame(out, columns=["batch", "ids", "known", "data", "lengths"])
    return run


_SCORES = ("doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _add_up(words: Words, smoothing: Smoothing):
    """The scores of a batch's documents from the sums of all slots."""
    first = int(quantised(sum(smoothing.weights) * words.documents + smoothing.share))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        home = rows[rows["known"].notna()].iloc[0]
        known = np.frombuffer(home["known"], _KNOWN)
        steps, seen, base = np.zeros(len(known)), known["known"].astype(np.int64), known["base"].copy()
        for data, lengths in zip(rows["data"], rows["lengths"], strict=True):
            docs, sums, rare_docs, counts = _spread(data, lengths, ["<u2", "<i8", "<u2", "<i8"])
            steps[np.cumsum(docs, dtype=np.int64)] += sums
            owner = np.cumsum(rare_docs, dtype=np.int64)
            seen += np.bincount(owner, counts > 0, len(known)).astype(np.int64)
            base += np.bincount(owner, np.log10(counts + 1), len(known))
        return pd.DataFrame({
            "doc_id": pd.array(list(home["ids"]), "Int64"), "training": known["training"], "n_tokens": known["tokens"],
            "n_known": seen, "train_tokens": words.total,
            "base_score": base - known["tokens"] * np.log10(words.total + words.distinct + 1),
            "score": (steps - first) / STEPS})
    return run


def score_texts(docs: DataFrame, training: Column, smoothing: Smoothing | None = None) -> DataFrame:
    """Score every whole text by a model of the texts for which ``training`` holds.

    One row per document: doc_id, training, n_tokens (words and one end), n_known (those that occur in training),
    train_tokens, base_score and score, both the log10 probability of the text. The base counts single words and adds one to
    each count; the score uses the words before, too. A-Z is read as a-z. NULL and empty texts are an end alone. Rows that
    repeat a document are scored and learned from each on its own, and a NULL ``training`` is false. Without
    training texts every word is unknown. Further columns are not read.
    """
    smoothing = smoothing or Smoothing()
    texts = _texts(docs, training)
    words = count_words(texts.where("training"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // SLOT_BYTES))
    return (texts.mapInPandas(_deal(words, slots, smoothing.order), "slot int, " + _PACKED)
            .groupBy("slot").applyInPandas(_score_slot(words, smoothing), _PACKED)
            .groupBy("batch").applyInPandas(_add_up(words, smoothing), _SCORES))
