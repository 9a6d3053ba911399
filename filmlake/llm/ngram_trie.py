"""A compact trie of n-grams with quantised probabilities, kept in flat levels that can be memory-mapped.

N-grams are stored from their last word backwards, so that one walk finds the longest context that was seen. Each level
is a sequence of word numbers, shifted by context so that it never falls, in Elias-Fano form; so are the pointers to
each node's followers. A follower is found by a successor search from its context's offset. Values are read in place;
the sequences are unpacked when a trie is opened, so a corpus takes many small tries rather than a large one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

#: Logarithms are stored as 16-bit numbers, this many steps to a power of ten, from 10^-18 on.
STEPS, _LOWEST = 1800, -18
#: Numbers whose bits are taken apart at a time, a multiple of 8.
_CHUNK = 1 << 16


def quantised(values: np.ndarray | float) -> np.ndarray:
    return np.rint((np.log10(values) - _LOWEST) * STEPS).astype("<u2")


def _low_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each number, side by side."""
    bits = np.unpackbits(values.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(bits[:, 64 - width:])


def _from_low_bits(packed: np.ndarray, width: int, size: int) -> np.ndarray:
    bits = np.zeros((size, 64), np.uint8)
    if width:
        bits[:, 64 - width:] = np.unpackbits(packed, count=size * width).reshape(size, width)
    return np.packbits(bits, axis=1).view(">i8").reshape(size)


def pack_rising(values: np.ndarray) -> list[np.ndarray]:
    """Whole numbers that never fall, in Elias-Fano form: their low bits side by side, their high bits in unary."""
    size = len(values)
    width = max(0, (int(values[-1]) // size).bit_length()) if size else 0
    high = values >> width
    unary = np.zeros(int(high[-1]) + size + 1 if size else 0, np.uint8)
    unary[high + np.arange(size)] = 1
    low = [_low_bits(values[i:i + _CHUNK], width) for i in range(0, size, _CHUNK)]
    return [np.array([size, width], "<i8"), np.concatenate(low or [unary]), np.packbits(unary)]


def unpack_rising(head: np.ndarray, low: np.ndarray, unary: np.ndarray) -> np.ndarray:
    """The numbers that :func:`pack_rising` was given."""
    size, width = head.view("<i8").tolist()
    out = (np.flatnonzero(np.unpackbits(unary))[:size] - np.arange(size)) << width
    for i in range(0, size, _CHUNK):
        out[i:i + _CHUNK] |= _from_low_bits(low[i * width // 8:], width, min(_CHUNK, size - i))
    return out


@dataclass(frozen=True)
class Smoothing:
    """A word's probability after a context is its count there, mixed with its counts after all shorter ones.

    ``weights`` are those of the counts after one word, two words and so on; ``share`` is the weight of the word's share of
    all words. ``discount`` is taken off each word's count for words that were never seen, which count as one.
    """

    weights: tuple[float, ...] = (1.0, 100.0)
    share: float = 300.0
    discount: float = 0.6

    @property
    def order(self) -> int:
        return len(self.weights) + 1


class NgramTrie:
    """Levels 1 to n: the words, each with what came before it, and with what came before that.

    A node has the smoothed weight of its word after its context. Nodes that can be a context have the weight of all
    words after it, too. The probability is the quotient of the longest ones found.
    """

    def __init__(self, buffer):
        """``buffer`` holds what :meth:`to_bytes` returned: a byte string, or a file mapped into memory."""
        raw, at = np.frombuffer(buffer, np.uint8), 0

        def section(kind) -> np.ndarray:
            nonlocal at
            size = int(raw[at:at + 8].view("<i8")[0])
            at += 8 + -(-size // 8) * 8
            return raw[at - -(-size // 8) * 8:][:size].view(kind)

        def rising() -> np.ndarray:
            return unpack_rising(section(np.uint8), section(np.uint8), section(np.uint8))

        order, self._unseen_word, self._unseen_context = section("<i8").tolist()
        self._vocabulary = pd.Index(section("<i8"))
        self._levels = [(rising(), rising(), section("<u2"), section("<u2")) for _ in range(order)]

    @staticmethod
    def to_bytes(ngrams: np.ndarray, counts: tuple[np.ndarray, np.ndarray], words: int, distinct: int, smoothing: Smoothing) -> bytes:
        """The trie of some n-grams. Row 0 of ``ngrams`` has their last words' hashes, row 1 those of the words before, and so on.

        ``counts`` are hashes of words in order and their number in the whole training text, for words whose n-grams aren't
        all here; ``words`` and ``distinct`` count all its words and all its different ones.
        """
        vocabulary = np.sort(pd.unique(ngrams.ravel()))
        numbers = pd.Index(vocabulary).get_indexer(ngrams.ravel()).reshape(ngrams.shape).astype(np.int64)
        unseen = smoothing.share * smoothing.discount * max(distinct, 1) / max(words, 1)
        out = [np.array([len(ngrams), quantised(unseen), quantised(smoothing.share)], "<i8"), vocabulary.astype("<i8")]
        node, parents = np.zeros(ngrams.shape[1], np.int64), 1
        weight, context = np.zeros(1), np.full(1, smoothing.share)
        for level, number in enumerate(numbers):
            keys, node, n = np.unique(node * len(vocabulary) + number, return_inverse=True, return_counts=True)
            parent, number = np.divmod(keys, max(len(vocabulary), 1))
            pointers = np.searchsorted(parent, np.arange(parents + 1))
            spans = np.zeros(parents, np.int64)
            spans[parent] = number + 1  # a context's last follower has the largest number
            if level == 0:
                known = vocabulary[number]
                place = np.minimum(np.searchsorted(counts[0], known), max(len(counts[0]) - 1, 0))
                if len(counts[0]):
                    n = np.where(counts[0][place] == known, counts[1][place], n)
                weight = smoothing.share * (n - smoothing.discount) / max(words, 1)
            else:
                weight = weight[parent] + smoothing.weights[level - 1] * n
            out += pack_rising((np.cumsum(spans) - spans)[parent] + number) + pack_rising(pointers)
            out.append(quantised(weight))
            if level < len(smoothing.weights):
                context = context[parent] + smoothing.weights[level] * n
                out.append(quantised(context))
            else:
                out.append(np.zeros(0, "<u2"))
            parents = len(keys)
        parts = []
        for array in out:
            raw = array.tobytes()
            parts += [len(raw).to_bytes(8, "little"), raw, bytes(-len(raw) % 8)]
        return b"".join(parts)

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per n-gram: the quantised weight of its last word after the longest known context, and that of all words that
        may follow the n-gram without its first word."""
        weight = np.full(ngrams.shape[1], self._unseen_word, np.int64)
        context = np.full(ngrams.shape[1], self._unseen_context, np.int64)
        numbers = self._vocabulary.get_indexer(ngrams.ravel()).reshape(ngrams.shape)
        here, node = np.arange(ngrams.shape[1]), np.zeros(ngrams.shape[1], np.int64)
        for number, (followers, pointers, weights, contexts) in zip(numbers, self._levels, strict=True):
            if not len(followers):
                break
            there = number[here] >= 0
            here, node = here[there], node[there]
            first, end = pointers[node], pointers[node + 1]
            target = np.where(first > 0, followers[np.maximum(first, 1) - 1] + 1, 0) + number[here]
            place = np.searchsorted(followers, target)  # the successor belongs to this context if it lies before the next one's
            found = place < end
            found[found] = followers[place[found]] == target[found]
            here, node = here[found], place[found]
            weight[here] = weights[node]
            if len(contexts):
                context[here] = contexts[node]
        return weight, context
