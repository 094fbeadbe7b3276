"""Suffix arrays by grouping: every suffix joins the group of its Lyndon prefix.

Groups start as suffixes with equal first symbols and are taken in descending
order. A suffix of the current group points to the previous suffix that is in a
lower group. That one continues with the current group's prefix, so it belongs
behind the rest of its own group, further the more often the prefix follows.
When all groups are done, one ascending pass over the array puts each suffix at
the front of its group along the same pointers, so nothing is sorted or renamed
recursively.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in order; the end of the text sorts before any symbol."""
    count = len(text) + 1
    symbols = sorted(set(text))
    members = {-1: [count - 1], **{s: [] for s in symbols}}
    for suffix, symbol in enumerate(text):
        members[symbol].append(suffix)
    starts = [0, *accumulate(map(len, members.values()))]
    members = dict(zip(starts, members.values()))
    group, tail, size = [0] * count, [0] * count, {}
    for start, found in members.items():
        size[start] = len(found)
        tail[start + len(found) - 1] = start
        for suffix in found:
            group[suffix] = start

    previous = [-1] * count
    last = count - 1
    while last > 0:
        start = tail[last]
        follows: dict[int, int] = {}
        for suffix in members.pop(start):
            if group[suffix] != start:
                continue
            before = suffix - 1
            while before >= 0 and group[before] >= start:
                before = previous[before]
            previous[suffix] = before
            if before >= 0:
                follows[before] = follows.get(before, 0) + 1
        by_times: dict[int, dict[int, list[int]]] = {}
        for suffix, times in follows.items():
            by_times.setdefault(times, {}).setdefault(group[suffix], []).append(suffix)
        for times in sorted(by_times, reverse=True):
            for lower, moved in by_times[times].items():
                left = size[lower] - len(moved)
                if not left:
                    continue
                new = lower + left
                size[lower], size[new], members[new] = left, len(moved), moved
                tail[new - 1], tail[new + len(moved) - 1] = lower, new
                for suffix in moved:
                    group[suffix] = new
        last = start - 1

    order = [-1] * count
    order[0] = count - 1
    front = {}
    done = [False] * count
    done[count - 1] = True
    for place in range(count):
        suffix = order[place] - 1
        while suffix >= 0 and not done[suffix]:
            start = group[suffix]
            at = front.get(start, start)
            order[at] = suffix
            front[start] = at + 1
            done[suffix] = True
            suffix = previous[suffix]
    return order[1:]
