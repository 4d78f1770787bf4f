"""Hashes of all words of a text at once."""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15 | 1
_STEP = 1 << 20


# Scripts written without blanks between words: Thai and Lao, Myanmar, Khmer, Tai scripts, Javanese and Balinese, and
# Chinese and Japanese characters with their signs of sound.
_UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
    (0x2E80, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA980, 0xA9FF), (0xAA60, 0xAADF),
    (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
)


@functools.cache
def _kinds() -> np.ndarray:
    """What each code point is: 1 part of a word (letters, the marks on them, digits), 2 a word by itself, 0 neither."""
    kinds = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(sys.maxunicode + 1)], dtype=np.uint8)
    for first, last in _UNSPACED:
        kinds[first:last + 1] *= 2
    return kinds


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(factor: int, count: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(count, factor, dtype=np.uint64))))


_UP, _DOWN = _powers(_FACTOR, _STEP), _powers(pow(_FACTOR, -1, 1 << 64), _STEP)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, computed for all words at once.

    Letter case doesn't count in any script, nor does it where capitals are
    written with other letters, as SS for ß. In scripts without blanks between
    words, each character is a word.
    """
    points = np.frombuffer((text or "").casefold().encode("utf-32-le"), dtype=np.uint32)
    kinds = np.concatenate(([0], _kinds()[points], [0]))
    before, after = kinds[:-1], kinds[1:]
    edge = (before != 1) | (after != 1)
    starts, ends = np.flatnonzero(edge & (after > 0)), np.flatnonzero(edge & (before > 0))
    hashes = np.zeros(len(starts), np.uint64)
    for at in range(0, len(points), _STEP):
        part = points[at:at + _STEP].astype(np.uint64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * _UP[:len(part)])))
        # The words that lie in this step, or a part of them.
        own = slice(int(np.searchsorted(ends, at, side="right")), int(np.searchsorted(starts, at + len(part))))
        a, b = np.maximum(starts[own] - at, 0), np.minimum(ends[own] - at, len(part))
        factors = _DOWN[a]
        if len(a) and starts[own.start] < at:
            factors[0] = pow(_FACTOR, at - int(starts[own.start]), 1 << 64)
        hashes[own] += (sums[b] - sums[a]) * factors
    return mixed(hashes)
