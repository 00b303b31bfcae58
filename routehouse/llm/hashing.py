"""Vectorised 64-bit hashes of bytes, words and word sequences, over many texts at once.

Equal content gives equal hashes on every machine and in every run.
"""

from __future__ import annotations

import numpy as np

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_UNBASE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        grown = np.full(max(n, 1 << 16), base, np.uint64)
        grown[0] = 1
        _powers[base] = have = np.cumprod(grown)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end]; they depend on the bytes alone, not on where they stand."""
    return mix((sums[ends] - sums[starts]) * _power(_UNBASE, len(sums))[starts])


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` bytes, by its first byte."""
    sums = prefix_sums(data)
    return mix((sums[width:] - sums[:-width]) * _power(_UNBASE, max(1, len(sums) - width))[:max(0, len(sums) - width)])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of each text, and where each text's words begin.

    Words are runs of anything but ASCII white space and never cross texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    edge = inside[1:] & (~inside[:-1] | first)
    starts = np.flatnonzero(edge[:len(data)])
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and where each text's words begin."""
    starts, ends, bounds = word_spans(data, offsets)
    sums = prefix_sums(_LOWER[data] if lower else data)
    return span_hashes(sums, starts, ends), bounds


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, by its first word; runs may cross texts."""
    n = max(0, len(words) - width + 1)
    h = np.full(n, width, np.uint64)
    for k in range(width):
        h = h * _STEP + words[k:k + n]
    return mix(h)
