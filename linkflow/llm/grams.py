"""Hashed word n-grams of many texts at once, in numpy on Arrow's own buffers.

Words are runs of bytes between separators.  An alphabet says which bytes
separate and which letters count as the same; unless another is given, ASCII
white space separates and A-Z count as lower case.
Nothing here builds a Python object per word, and work buffers are bounded by
``CHUNK``, not by the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time.
CHUNK = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the usual xor-shift finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Alphabet(NamedTuple):
    """For every byte whether it separates words, and its code within a word."""

    gap: np.ndarray
    code: np.ndarray


def alphabet(separators: Iterable[int], fold_case: bool = True) -> Alphabet:
    """An alphabet with the given separator bytes; ``fold_case`` reads A-Z as a-z."""
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    code = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    if fold_case:
        code[65:91] = code[97:123]
    return Alphabet(gap, code)


WHITE_SPACE = (9, 10, 11, 12, 13, 32)
FOLDED = alphabet(WHITE_SPACE)
EXACT = alphabet(WHITE_SPACE, fold_case=False)


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _MULTIPLIER)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_POWERS = _powers(256)


def _word_end(data: np.ndarray, gap: np.ndarray, bounds: np.ndarray, at: int) -> int:
    """The first end of a word or text from byte ``at`` on."""
    limit = int(bounds[np.searchsorted(bounds, at)])
    while at < limit:
        spaces = np.flatnonzero(gap[data[at:min(at + 4096, limit)]])
        if len(spaces):
            return at + int(spaces[0])
        at = min(at + 4096, limit)
    return limit


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that hold all texts, and where each text begins (one more at the end)."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def word_hashes(texts: pa.Array, letters: Alphabet = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one more at the end)."""
    hashes, _, first = words_of(*text_bytes(texts), letters)
    return hashes, first


def words_of(data: np.ndarray, bounds: np.ndarray,
             letters: Alphabet = FOLDED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, and the index of each text's first word.

    ``data`` and ``bounds`` are those of :func:`text_bytes`.
    """
    if bounds[-1] == bounds[0]:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    hashes, first_bytes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    at, last = int(bounds[0]), int(bounds[-1])
    while at < last:
        end = _word_end(data, letters.gap, bounds, min(at + CHUNK, last))
        in_word = ~letters.gap[data[at:end]]
        begins = in_word.copy()
        begins[1:] &= ~in_word[:-1]
        new_texts = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)] - at
        begins[new_texts] = in_word[new_texts]
        starts = np.flatnonzero(begins)
        if len(starts):
            part = data[at + starts[0]:end]
            lengths = np.diff(np.append(starts, end - at))
            place = np.arange(len(part)) - np.repeat(starts - starts[0], lengths)
            longest = int(lengths.max())
            powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
            value = letters.code[part] * powers[place]
            value[~in_word[starts[0]:]] = 0
            hashes.append(mix(np.add.reduceat(value, starts - starts[0])))
            first_bytes.append(starts + at)
        at = end
    starts = np.concatenate(first_bytes)
    return np.concatenate(hashes), starts, np.searchsorted(starts, bounds)


def gram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word n-gram, and the index of each text's first one.

    A text of fewer than ``n`` words has one gram made of all its words; a text
    without words has none.
    """
    words, first = word_hashes(texts)
    counts = np.diff(first)
    grams = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    index = np.concatenate([[0], np.cumsum(grams)])
    start = np.repeat(first[:-1] - index[:-1], grams) + np.arange(index[-1])
    end = np.repeat(first[1:], grams)
    total = np.zeros(len(start), np.uint64)
    for k in range(n):
        at = start + k
        inside = at < end
        total = total * _MULTIPLIER + np.where(inside, words[np.minimum(at, len(words) - 1)], 0) \
            if len(words) else total
    return mix(total), index


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of every text, sorted, and the index of each text's first one."""
    grams, index = gram_hashes(texts, n)
    sets = [np.unique(grams[a:b]) for a, b in zip(index[:-1], index[1:])]
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate([np.empty(0, np.uint64), *sets]),
            np.concatenate([[0], np.cumsum(lengths)]))
