"""Static binary-fuse filters: set membership in about nine bits a key.

Each key has one cell in three neighbouring segments of a table of bytes, and the
exclusive-or of its three cells is a fingerprint of the key. A key of the set is always
found; another one is found once in 256 times.
"""

from __future__ import annotations

import struct

import numpy as np

from cartlens.llm.spans import mixed

_HEADER = struct.Struct("<QII")


def _cells(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells of every key, and its fingerprint."""
    hashes = mixed(keys + np.uint64(seed))
    first = (hashes >> np.uint64(32)) * np.uint64(segments - 2) >> np.uint64(32)
    parts = mixed(hashes)
    mask = np.uint64(segment - 1)
    cells = np.stack([(first + np.uint64(i)) * np.uint64(segment) + (parts >> np.uint64(20 * i) & mask) for i in range(3)])
    return cells.astype(np.int64), (hashes & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A filter of 64-bit keys; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    segment = 1 << min(18, max(2, int(np.log2(max(len(keys), 4)) / np.log2(3.33) + 2.25)))
    spare = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(len(keys), 4)))
    segments = int(np.ceil(len(keys) * spare / segment)) + 3
    for seed in range(1, 200):
        cells, marks = _cells(keys, seed * 0x9E3779B97F4A7C15 % (1 << 64), segment, segments)
        size = segment * segments
        count = np.bincount(cells.ravel(), minlength=size)
        # Each cell's exclusive-or of its keys' numbers names the key once a single one is left.
        named = np.zeros(size, dtype=np.int64)
        for row in cells:
            np.bitwise_xor.at(named, row, np.arange(len(keys)))
        rounds, left = [], len(keys)
        single = np.flatnonzero(count == 1)
        while len(single):
            owners, at = np.unique(named[single], return_index=True)
            rounds.append((owners, single[at]))
            left -= len(owners)
            for row in cells[:, owners]:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(named, row, owners)
            touched = np.unique(cells[:, owners])
            single = touched[count[touched] == 1]
        if not left:
            table = np.zeros(size, dtype=np.uint8)
            for owners, at in reversed(rounds):
                a, b, c = table[cells[:, owners]]
                table[at] ^= a ^ b ^ c ^ marks[owners]
            return _HEADER.pack(seed * 0x9E3779B97F4A7C15 % (1 << 64), segment, segments) + table.tobytes()
    raise RuntimeError("no filter could be built for these keys")


def may_contain(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter's set."""
    seed, segment, segments = _HEADER.unpack_from(data)
    table = np.frombuffer(data, dtype=np.uint8, offset=_HEADER.size)
    cells, marks = _cells(keys.astype(np.uint64), seed, segment, segments)
    return table[cells[0]] ^ table[cells[1]] ^ table[cells[2]] == marks
