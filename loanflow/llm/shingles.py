"""Hashed word shingles of whole texts, computed for many texts at once.

Words are runs of characters other than space and the control characters 9 to
13; A-Z count as a-z.  A text's shingles are its distinct runs of five words;
a text of one to four words has its whole word sequence as its only shingle and
a text without words has none.  Every shingle is named by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20  # texts hashed together; bounds the working arrays to a few dozen MB

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)  # any odd number has an inverse modulo 2^64
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LETTER = np.arange(256, dtype=np.uint64)
_LETTER[65:91] += _U(32)
_LETTER = mix(_LETTER + _U(1))
_LETTER[_IS_SPACE] = 0
_PLACE = mix(np.arange(100, 100 + SHINGLE_WORDS, dtype=np.uint64)) | _U(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_BASE_INVERSE, 1 << 16)


def _block_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the words that start at ``starts``; ``values`` has 0 between them."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    n = len(values)
    up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))
    return mix(np.add.reduceat(values * up[:n], starts) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = _LETTER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the UTF-8 texts ``data[offsets[i]:offsets[i + 1]]``, and each text's first word's index.

    ``letters`` has a number for every byte; bytes at 0 separate words and bytes of one number count as equal.
    Working arrays cover a block of bytes at a time, and at least one word.
    """
    solid = letters[data] != 0
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = solid[edges]
    at = np.flatnonzero(starts)
    found, word = [np.zeros(0, np.uint64)], 0
    while word < len(at):
        end = max(word + 1, int(np.searchsorted(at, at[word] + len(_UP), "right")) - 1)
        stop = at[end] if end < len(at) else len(data)
        found.append(_block_hashes(letters[data[at[word] : stop]], at[word:end] - at[word]))
        word = end
    return np.concatenate(found), np.searchsorted(at, offsets)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of a string array as ``(index of the first, UTF-8 bytes, offsets)``; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, "right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in order."""
    for _, data, offsets in text_chunks(texts):
        words, first = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            runs += words[k : k + len(runs)] * _PLACE[k]
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(runs[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + _U(b - a))
            else:
                yield runs[:0]
