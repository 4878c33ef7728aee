"""Links within a group of near copies, against plain Python, and the memory they take."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from cartlens.llm.near_duplicates import _group_links


def plain_links(sets: list[np.ndarray], copies: np.ndarray, sides: np.ndarray) -> tuple[list[int], list[int]]:
    """Every two sets compared, and the least row that links connect with each."""
    members = [set(each.tolist()) for each in sets]
    linked = [
        [
            b
            for b in range(len(sets))
            if a != b and (sides[a] < 0 or sides[a] != sides[b]) and len(members[a] & members[b]) >= 0.8 * len(members[a] | members[b])
        ]
        for a in range(len(sets))
    ]
    root = list(range(len(sets)))
    for _ in sets:
        root = [min([root[a], *(root[b] for b in linked[a])]) for a in range(len(sets))]
    return [sum(int(copies[b]) for b in each) for each in linked], root


@pytest.mark.parametrize("blocks", [1, 2])
@pytest.mark.parametrize("count", [1, 2, 25, 300])
def test_links_equal_plain_comparison(blocks, count):
    random = np.random.default_rng(count)
    bases = [random.choice(200, 20, replace=False) for _ in range(3)]
    sets = []
    for _ in range(count):
        members = bases[random.integers(3)].copy()
        changed = int(random.integers(0, 4))
        members[:changed] = random.integers(200, 260, changed)
        sets.append(np.unique(members).astype(np.uint64))
    copies = random.integers(1, 4, count)
    sides = np.full(count, -1) if blocks == 1 else np.sort(random.integers(0, 2, count))
    links, root = _group_links(sets, copies, sides, 0.8)
    assert (links.tolist(), root.tolist()) == plain_links(sets, copies, sides)


def test_two_full_blocks_take_little_memory():
    random = np.random.default_rng(7)
    base = random.integers(0, 1 << 60, 300).astype(np.uint64)
    sets = []
    for _ in range(4000):
        members = base.copy()
        members[random.integers(0, 300, 8)] = random.integers(0, 1 << 60, 8).astype(np.uint64)
        sets.append(np.unique(members))
    tracemalloc.start()
    links, root = _group_links(sets, np.ones(4000, dtype=np.int64), np.repeat([0, 1], 2000), 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert (links == 2000).all() and (root == 0).all()
