"""Token ids of whole texts, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
#: A special token of that vocabulary. It separates the words that are encoded together.
SEPARATOR, SEPARATOR_ID = "<|startoftext|>", 49406
ID_BYTES = 4
_SLICE_CHARS = 1 << 20
_LONGEST_CACHED_WORD = 64
_MOST_CACHED_WORDS = 300_000
# Words of printable ASCII and Latin-1 letters, and the parts that the vocabulary encodes each on its own: a few English
# endings, runs of letters, single digits, and runs of anything else. Case makes no difference to it.
_SIMPLE = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")


class _Recent:
    """A cache that forgets entries unused for long: of two halves, the older one goes when the newer one is full."""

    def __init__(self, size: int):
        self._size, self._older = size, {}
        self.entries: dict[str, bytes] = {}

    def missing(self, keys: set[str]) -> set[str]:
        """The unknown ones of ``keys``. All others are in ``entries`` until this is called again."""
        if len(self.entries) > self._size:
            self._older, self.entries = self.entries, {}
        keys = keys.difference(self.entries)
        found = {key: self._older[key] for key in keys if key in self._older}
        self.entries.update(found)
        return keys.difference(found)


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit token ids.

    The vocabulary drops white space and never merges across it, so a text's ids are those of its
    words one after the other. Words are looked up in a cache of bounded size, and most new words are put
    together from parts that other words have, too. What is still missing of a group of texts is encoded in one call.
    """

    def __init__(self, path: str | None = None):
        """``path``: the tokenizer's file; by default the one in the folder TOKENIZER_DIR names."""
        self._tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE))
        self._model = self._tokenizer.model
        self._known, self._parts = _Recent(_MOST_CACHED_WORDS), _Recent(_MOST_CACHED_WORDS)

    def _encode_plain(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _encode_each(self, words: list[str], into: dict[str, bytes]) -> None:
        if words:
            ids = self._encode_plain(SEPARATOR.join(words))
            ends = [*np.flatnonzero(ids == SEPARATOR_ID).tolist(), len(ids)]
            packed, start = ids.tobytes(), 0
            for word, end in zip(words, ends, strict=True):
                into[word] = packed[ID_BYTES * start:ID_BYTES * end]
                start = end + 1

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that are too odd to be encoded together or too long to keep."""
        odd = {w for w in words if "<|" in w or len(w) > _LONGEST_CACHED_WORD}
        words = words - odd
        simple = {w: _PARTS.findall(w.lower()) for w in words if _SIMPLE.fullmatch(w)}
        new = self._parts.missing({part for found in simple.values() for part in found})
        known, parts = self._known.entries, self._parts.entries
        for part in filter(str.isascii, new):
            parts[part] = np.array([t.id for t in self._model.tokenize(part)], "<u4").tobytes()
        self._encode_each([part for part in new if not part.isascii()], parts)
        known.update({w: b"".join([parts[part] for part in found]) for w, found in simple.items()})
        self._encode_each(list(words.difference(simple)), known)
        return {w: self._encode_plain(w).tobytes() for w in odd}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        for text in texts:
            parts = []
            for piece in _slices(text):
                words = piece.replace("\n", " ").split(" ")
                missing = self._known.missing(set(words))
                known = self._known.entries
                if missing and (odd := self._learn(missing)):
                    parts.append(b"".join([odd[w] if w in odd else known[w] for w in words]))
                else:
                    parts.append(b"".join(map(known.__getitem__, words)))
            yield b"".join(parts)


def _slices(text: str) -> Iterator[str]:
    """Pieces of bounded size cut at spaces; a longer run without a space stays whole."""
    start = 0
    while len(text) - start > _SLICE_CHARS:
        cut = text.find(" ", start + _SLICE_CHARS)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:] if start else text


_encoders: dict[str | None, WordEncoder] = {}


def encoder(path: str | None = None) -> WordEncoder:
    """This process's encoder for a tokenizer file, built on first use."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
