"""Polynomial prefix hashes: the hash of any stretch of bytes from two array entries.

With ``P[i]`` the sum of ``byte[j] * B**j`` over ``j < i``, the stretch from
``s`` to ``e`` hashes to ``(P[e] - P[s]) * B**-s``. Arithmetic is modulo 2**64,
where the odd base has an inverse. Equal stretches always have equal hashes;
callers that need certainty compare the bytes of stretches that collide.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each, kept for later calls."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for at, factor in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[at] = np.cumprod(steps)
    return _powers


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``P`` for an array of bytes; one entry more than ``data``."""
    terms = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data.astype(np.uint64) + np.uint64(1), _grown(len(data) + 1)[0][:len(data)], out=terms[1:])
    return np.cumsum(terms, out=terms)


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``[start, end)``."""
    return (prefix[ends] - prefix[starts]) * _grown(len(prefix))[1][starts]


def mixed_bits(hashes: np.ndarray) -> np.ndarray:
    """The same hashes with every bit depending on all bits, for ordering and bucketing."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))
