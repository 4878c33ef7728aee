"""Vectorised hashing of spans of a text.

Hashes are 64-bit, depend only on the characters of the span, and are the same
in every process and on every machine.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def code_points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@cache
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _table(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers; tables are kept for texts of up to a million characters."""
    size = 1 << max(12, (count - 1).bit_length())
    return (_powers if size <= 1 << 20 else _powers.__wrapped__)(base, size)[:count]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``codes[start:end]`` for every pair of ``starts`` and ``ends``.

    The polynomial sums of all prefixes give any span's sum by one subtraction;
    arithmetic is modulo 2**64.
    """
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _table(_BASE, len(codes)), out=sums[1:])
    back = _table(_INVERSE, len(codes) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
