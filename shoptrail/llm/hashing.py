"""Vectorised 64-bit hashes of the words of a text."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
#: Texts are hashed in pieces of about so many bytes, each cut at a blank.
_PIECE = 1 << 18


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each run of bytes between blanks (0x20 and 0x09 to 0x0D) in order, and where the runs start and end.

    A word's hash is a polynomial in its bytes: the difference of two running
    sums, shifted back to the word's start.
    """
    parts, start = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while start < len(data):
        blank = _BLANK.search(data, start + _PIECE)
        end = blank.start() if blank else len(data)
        raw = np.frombuffer(data, np.uint8, end - start, start)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums, shifts = prefix_sums(raw)
        parts.append((mix((sums[ends] - sums[starts]) * shifts[starts]), starts + start, ends + start))
        start = end
    hashes, starts, ends = (np.concatenate(c) for c in zip(*parts))
    return hashes, starts, ends


def word_hashes(data: bytes) -> np.ndarray:
    return word_spans(data)[0]


def prefix_sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and shifts: ``(sums[j] - sums[i]) * shifts[i]`` depends only on the bytes from i to j."""
    bits = max(12, int(len(raw)).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * _powers(_FACTOR, bits)[:len(raw)], dtype=np.uint64, out=sums[1:])
    return sums, _powers(pow(_FACTOR, -1, 1 << 64), bits)
