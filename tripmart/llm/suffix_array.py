"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order.

    ``text`` ends with a symbol smaller than all others.

    First, suffixes that begin with the same symbol form a group. Groups are
    taken in descending order; each suffix of a group extends the prefix by
    which its previous smaller suffix is known, so those move to a new group
    right behind their old one. In the end every group shares its longest
    Lyndon prefix. Then suffixes are put in order from the smallest on: each
    one placed brings the suffixes to its left to the front of their groups.
    Nothing is renamed or sorted again on the way.
    """
    n = len(text)
    members: dict[int, list[int]] = defaultdict(list)
    for i, symbol in enumerate(text):
        members[symbol].append(i)
    groups = [members[symbol] for symbol in sorted(members)]  # by number; suffixes may have moved on since
    home = [0] * n
    for g, group in enumerate(groups):
        for i in group:
            home[i] = g
    size = [len(group) for group in groups]
    after = list(range(1, len(groups))) + [-1]
    before = [-1, *range(len(groups) - 1)]

    smaller = [-1] * n  # the nearest suffix to the left in a smaller group
    done = bytearray(n)
    current = len(groups) - 1
    while current >= 0:
        group = groups[current]
        if size[current] < len(group):
            group = groups[current] = [i for i in group if home[i] == current]
        if len(group) == 1:
            i = group[0]
            j = i - 1
            while j >= 0 and done[j]:
                j = smaller[j]
            smaller[i] = j
            done[i] = 1
            if j < 0 or size[home[j]] == 1:  # alone in its group already
                current = before[current]
                continue
            times = {j: 1}
            group = ()
        else:
            times = {}
        for i in group:
            j = i - 1
            while j >= 0 and done[j]:
                j = smaller[j]
            smaller[i] = j
            done[i] = 1
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        by_times: dict[int, list[int]] = defaultdict(list)
        for j, count in times.items():
            by_times[count].append(j)
        for count in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for j in by_times[count]:
                old = home[j]
                if size[old] == 1 and old not in moved:
                    continue
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(groups)
                    groups.append([])
                    size.append(0)
                    right = after[old]
                    after.append(right)
                    before.append(old)
                    after[old] = new
                    before[right] = new
                groups[new].append(j)
                size[new] += 1
                size[old] -= 1
                home[j] = new
        current = before[current]

    front = [0] * len(groups)
    g, filled = 0, 0
    while g >= 0:
        front[g] = filled
        filled += len(groups[g])
        g = after[g]
    order = [-1] * n
    order[0] = n - 1
    placed = bytearray(n)
    placed[n - 1] = 1
    for k in range(n):
        j = order[k] - 1
        while j >= 0 and not placed[j]:
            order[front[home[j]]] = j
            front[home[j]] += 1
            placed[j] = 1
            j = smaller[j]
    return order
