"""Hashes of words and word windows, computed with numpy over the bytes of one text.

A word is a run of characters other than the space and the ASCII controls 9 to 13.  Hashes
have 64 bits, so two different words or windows of a corpus practically never share one.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 20  # bytes hashed at a time, which bounds memory for very long texts
_random = np.random.Generator(np.random.PCG64(20240229))
_BYTES = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BYTES[[32, *range(9, 14)]] = 0
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
IS_SPACE = _BYTES == 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes, fold_case: bool = False) -> np.ndarray:
    """One hash per word of UTF-8 ``data``, in order; ``fold_case`` reads A-Z as a-z."""
    table, found, at = _FOLDED if fold_case else _BYTES, [], 0
    raw = np.frombuffer(data, np.uint8)
    while at < len(raw):
        end = min(at + BLOCK, len(raw))
        while end < len(raw) and not IS_SPACE[raw[end]]:  # a block ends where a word ends
            end += 1
        block = raw[at:end]
        space = IS_SPACE[block]
        starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
        if len(starts):
            block = block[starts[0]:]
            lengths = np.diff(starts, append=end - at)
            position = np.arange(len(block)) - np.repeat(starts - starts[0], lengths)
            weight = _POWERS[position % len(_POWERS)] + (position // len(_POWERS)).astype(np.uint64)
            found.append(mixed(np.add.reduceat(table[block] * weight, starts - starts[0])))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` neighbouring words; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = mixed(total + words[k:k + count])
    return total


def shingles(data: bytes, size: int, fold_case: bool = False) -> np.ndarray:
    """Sorted distinct window hashes; a text with fewer words counts as one window, without words as none."""
    words = word_hashes(data, fold_case)
    return np.unique(windows(words, min(size, len(words)))) if len(words) else words
