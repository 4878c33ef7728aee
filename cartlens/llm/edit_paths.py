"""The cheapest edits that turn a list of chat turns into alternating user and assistant turns.

Turns come as one character each (see :data:`KEPT`). The state of a repaired conversation is
what its last turn is: nothing yet, system, user or assistant. A node is a place between two
turns together with a state, and an edit leads from one node to another:

- ``D`` deletes the next turn,
- ``I`` inserts an empty turn of the role that is due,
- ``K`` keeps the next turn, if its role is due,
- ``R`` gives the next turn the role that is due.

A first pass from the end finds the least cost from every node. Edits on cheapest ways form
a graph, in which the way with the least letters is wanted. Nodes are ranked by their next 1, 2, 4, ... letters,
each time from the ranks before and a pointer twice as long; an edit is chosen by its letter
and the rank of what follows. The pointers then give the edits at all places of all ways at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

#: Characters of turns by the initial of the role (system, user, assistant, other): sound turns, those that
#: break off, and those that must be deleted.
KEPT, TRUNCATED, DELETED = "suax", "SUAX", "0123"
#: Costs of edits; a turn that breaks off costs more unless it is deleted.
DELETE, INSERT, REROLE, BREAK = 2, 5, 1, 5

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of the role that is due: user, but assistant after user.
_DUE = np.array([USER, USER, ASSISTANT, USER])
#: Cost of each state at the end of a conversation, and the inserted turns that complete it.
ENDING = (0, 2 * INSERT, INSERT, 0)
ENDING_EDITS = ("", "ua", "a", "")
_FAR = 1 << 40


def _edit_costs() -> tuple[np.ndarray, np.ndarray]:
    """By character and state: the costs of ``K`` and ``R``."""
    keep, rerole = np.full((128, 4), _FAR), np.full((128, 4), _FAR)
    for characters, extra in ((KEPT, 0), (TRUNCATED, BREAK)):
        system, user, assistant, _ = map(ord, characters)
        keep[system, NOTHING] = keep[assistant, USER] = extra
        keep[user, [NOTHING, SYSTEM, ASSISTANT]] = extra
        rerole[[ord(c) for c in characters]] = REROLE + extra
    return keep, rerole


_KEEP, _REROLE = _edit_costs()
_AFTER_KEEP = np.array([[SYSTEM if chr(c) in "sS" else _DUE[q] for q in range(4)] for c in range(128)])


def _costs(turns: np.ndarray, ends: np.ndarray, lengths: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """Least cost from each place and state to the end; ``ends`` has the last place of each list."""
    costs = np.full((len(turns), 4), _FAR)
    costs[ends] = ending
    by_length = np.argsort(-lengths, kind="stable")
    falling = -lengths[by_length]
    for back in range(1, int(lengths.max(initial=0)) + 1):
        places = ends[by_length[: np.searchsorted(falling, -back, "right")]] - back
        turn, following = turns[places], costs[places + 1]
        kept = np.take_along_axis(following, _AFTER_KEEP[turn], 1) + _KEEP[turn]
        here = np.minimum(np.minimum(following + DELETE, kept), following[:, _DUE] + _REROLE[turn])
        for _ in range(2):
            here = np.minimum(here, here[:, _DUE] + INSERT)
        costs[places] = here
    return costs


def _least_ways(turns: np.ndarray, ends: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The chosen edit of every node (0 at an end), and pointers 1, 2, 4, ... edits ahead."""
    places = np.arange(len(turns))[:, None]
    states = np.arange(4)[None, :]
    following = np.minimum(places + 1, len(turns) - 1)
    node = lambda place, state: (place * 4 + state).ravel()
    flat = costs.ravel()
    targets = np.stack([
        node(following, states),
        node(places, _DUE[None, :]),
        node(following, _AFTER_KEEP[turns]),
        node(following, _DUE[None, :]),
    ])
    prices = np.stack([np.full(flat.shape, DELETE), np.full(flat.shape, INSERT), _KEEP[turns].ravel(), _REROLE[turns].ravel()])
    cheapest = (flat[targets] + prices == flat) & (flat < _FAR)
    at_end = (ends[:, None] * 4 + states).ravel()
    cheapest[:, at_end] = False
    # Letters in their order (D, I, K, R) are 1 to 4. No two edits of a node have the same letter.
    letters = np.where(cheapest, np.arange(1, 5)[:, None], 9)

    def choose(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = (letters * (int(ranks.max(initial=0)) + 1) + ranks[targets]).argmin(axis=0)[None, :]
        letter = np.take_along_axis(letters, best, 0)[0]
        stays = letter == 9
        return np.where(stays, 0, letter), np.where(stays, np.arange(len(flat)), np.take_along_axis(targets, best, 0)[0])

    edits, pointer = choose(np.zeros(len(flat), np.int64))
    ranks, pointers = edits.astype(np.int64), [pointer]
    while (ranks[pointer] > 0).any():
        pairs = ranks * (int(ranks.max()) + 1) + ranks[pointer]
        ranks = np.unique(pairs, return_inverse=True)[1]
        edits, _ = choose(ranks)
        pointer = pointer[pointer]
        pointers.append(pointer)
    return edits, pointers


def cheapest_edits(turns: pd.Series, ending: np.ndarray, entry: np.ndarray) -> pd.DataFrame:
    """The least of the cheapest edits for each list of turns, given as a string.

    ``ending`` has the cost of each state after the last turn, ``entry`` the state before the
    first. Returns the ``edits``, their ``cost`` with that of the ending, and the state they
    lead to (``leaves``). Edits are ``D`` and ``K``, ``U`` and ``A`` for a turn that becomes one of the user or
    the assistant, ``u`` and ``a`` for an inserted one. All lists are worked on together.
    """
    lengths = turns.str.len().to_numpy(np.int64)
    ends = np.cumsum(lengths + 1) - 1
    characters = np.frombuffer(("x".join(turns) + "x").encode("ascii"), np.uint8)
    costs = _costs(characters, ends, lengths, ending)
    edits, pointers = _least_ways(characters, ends, costs)
    start = (ends - lengths) * 4 + entry
    steps = (edits > 0).astype(np.int64)
    for pointer in pointers:
        steps = steps + steps[pointer]
    counts = steps[start]
    first = np.cumsum(counts) - counts
    nodes, ahead = np.repeat(start, counts), np.arange(counts.sum()) - np.repeat(first, counts)
    for power, pointer in enumerate(pointers):
        nodes = np.where(ahead >> power & 1, pointer[nodes], nodes)
    to_user = _DUE[nodes % 4] == USER
    names = np.frombuffer(b"-DaKADuKU", np.uint8)
    script = names[edits[nodes] + 4 * to_user].tobytes().decode()
    found = [script[a : a + n] for a, n in zip(first, counts, strict=True)]
    return pd.DataFrame({"edits": found, "cost": costs.ravel()[start], "leaves": pointers[-1][start] % 4})
