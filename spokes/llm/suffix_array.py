"""Suffix arrays in linear time by grouping suffixes.

Suffixes are grouped by their longest Lyndon prefix.  Groups are worked off
from the highest to the lowest: each member points to the nearest position
before it whose group is still to come, and those positions move to a new,
higher group, because a larger text follows their prefix than that of the
members they leave.  Once no group is left, the order inside each group
follows from suffixes that are already placed.
"""

from __future__ import annotations

import numpy as np


def _grouped(text: bytes) -> tuple[list[list[int]], list[int]]:
    """The groups from highest to lowest, and each position's previous smaller one."""
    n = len(text)
    members: list[list[int]] = [[] for _ in range(256)]
    for i, c in enumerate(text):
        members[c].append(i)
    group = list(text)
    below, above = [i - 1 for i in range(256)], [i + 1 for i in range(256)]
    above[255] = -1
    previous, finished = [-1] * n, bytearray(n)
    current, ordered = 255, []
    while current >= 0:
        held = [i for i in members[current] if group[i] == current]
        members[current] = []
        if held:
            ordered.append(held)
            for i in held:
                finished[i] = 1
            moved: dict[tuple[int, int], list[int]] = {}
            last, times = -1, 0
            for i in held:
                p = i - 1
                while p >= 0 and finished[p]:
                    p = previous[p]
                previous[i] = p
                if p == last:
                    times += 1
                    continue
                if last >= 0:
                    moved.setdefault((group[last], -times), []).append(last)
                last, times = p, 1
            if last >= 0:
                moved.setdefault((group[last], -times), []).append(last)
            for old, times in sorted(moved):
                # More repeats come first, so each new group ends up below them.
                new, over = len(members), above[old]
                positions = moved[old, times]
                members.append(positions)
                below.append(old)
                above.append(over)
                above[old] = new
                below[over] = new
                for p in positions:
                    group[p] = new
        current = below[current]
    return ordered, previous


def suffix_array(text: bytes) -> np.ndarray:
    """The starts of all suffixes of ``text`` in the order of the suffixes."""
    n = len(text)
    ordered, previous = _grouped(text)
    free, end = [0] * n, n
    place = [0] * n
    for k, held in enumerate(ordered):
        end -= len(held)
        free[k] = end
        for i in held:
            place[i] = k
    result, placed = [0] * n, bytearray(n)
    following = n
    for rank in range(n + 1):
        i = following - 1
        while i >= 0 and not placed[i]:
            placed[i] = 1
            k = place[i]
            result[free[k]] = i
            free[k] += 1
            i = previous[i]
        if rank < n:
            following = result[rank]
    return np.array(result, np.int64)
