"""Bin packing of very many items of few different lengths.

The plan works on how many items have each length, so its cost depends on the
capacity and not on the number of items. It follows the linear grouping
scheme: large lengths, in falling order, are cut into groups of equal
cardinality and rounded up to the largest of their group; of all configurations
of these few sizes the one that fills a bin best is taken; actual items take the
places of their group; small items then go where they fit best."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from dataclasses import dataclass


@dataclass
class Placement:
    """Items ``first .. first + count - 1`` of one length lie at ``offset`` in
    the bins ``bin .. bin + count - 1``."""

    length: int
    first: int
    count: int
    bin: int
    offset: int


class _Rest:
    """Bins with room, by free space: runs (first bin, count)."""

    def __init__(self):
        self.spaces: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def put(self, free: int, run: tuple[int, int]) -> None:
        if free and run[1]:
            if free not in self.runs:
                self.runs[free] = []
                insort(self.spaces, free)
            self.runs[free].append(run)

    def tightest(self, length: int) -> tuple[int, tuple[int, int]] | None:
        at = bisect_left(self.spaces, length)
        if at == len(self.spaces):
            return None
        free = self.spaces[at]
        run = self.runs[free].pop()
        if not self.runs[free]:
            del self.runs[free]
            self.spaces.pop(at)
        return free, run


def _configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """The groups, with repeats, that fill one bin best: the largest size and,
    of all sums of the others, the one that leaves least room. ``sizes`` fall and
    each has ``left`` items, one at least. Sets of reachable sums are the bits of
    whole numbers, so all of them are tried at once."""
    free = capacity - sizes[0]
    spare = [left[0] - 1, *left[1:]]
    within = (1 << (free + 1)) - 1
    reached = [1]  # by group, the smallest size first
    for size, n in zip(reversed(sizes), reversed(spare)):
        sums = reached[-1]
        for _ in range(min(n, free // size)):
            sums |= (sums << size) & within
        reached.append(sums)
    chosen = [0]
    rest = reached.pop().bit_length() - 1
    for group, (size, n) in enumerate(zip(sizes, spare)):
        # Larger sizes first: small ones are more useful later.
        others = reached.pop()
        times = next(k for k in range(min(n, rest // size), -1, -1) if others >> (rest - k * size) & 1)
        chosen += [group] * times
        rest -= times * size
    return chosen


def plan(lengths: dict[int, int], capacity: int, groups: int = 64, small: int = 64) -> tuple[list[Placement], int]:
    """``lengths``: items by length (1 to ``capacity``) -> placements and the
    number of bins. Items up to ``capacity // small`` long are small."""
    placed: list[Placement] = []
    rest = _Rest()
    bins = 0
    next_item = dict.fromkeys(lengths, 0)

    def place(length: int, count: int, at: int, offset: int) -> None:
        placed.append(Placement(length, next_item[length], count, at, offset))
        next_item[length] += count

    left = {n: lengths[n] for n in sorted(lengths, reverse=True) if n > capacity // small and lengths[n]}
    each = -(-sum(left.values()) // groups)
    members: list[list[int]] = []  # lengths of each group, falling
    room = 0
    for n, count in left.items():
        if room <= 0:
            members.append([])
            room = each
        members[-1].append(n)
        room -= count
    rising = sorted(left)
    while left:
        # A group is as long as the longest item that it still has.
        chosen = _configuration([g[0] for g in members], [sum(left[n] for n in g) for g in members], capacity)
        picks: Counter[int] = Counter()
        free = capacity
        for group in chosen[:-1]:
            length = next(n for n in members[group] if left[n] > picks[n])
            picks[length] += 1
            free -= length
        # Actual items are shorter than their group: the last places go to the
        # longest ones that fit.
        at = bisect_right(rising, free)
        while at:
            length = rising[at - 1]
            if left[length] > picks[length]:
                picks[length] += 1
                free -= length
                at = bisect_right(rising, free, hi=at)
            else:
                at -= 1
        run = min(left[n] // times for n, times in picks.items())
        offset = 0
        for length in picks.elements():
            place(length, run, bins, offset)
            offset += length
        rest.put(free, (bins, run))
        bins += run
        for length, times in picks.items():
            left[length] -= run * times
            if not left[length]:
                del left[length]
                rising.remove(length)
        members = [kept for g in members if (kept := [n for n in g if n in left])]
    little = sorted((n for n in lengths if n <= capacity // small and lengths[n]), reverse=True)
    ahead = sum(n * lengths[n] for n in little)
    for n in little:
        count = lengths[n]
        while count:
            found = rest.tightest(n)
            if found is None:
                opened = -(-ahead // capacity)
                rest.put(capacity, (bins, opened))
                bins += opened
                continue
            free, (first, run) = found
            part = min(run, count)
            place(n, part, first, capacity - free)
            rest.put(free - n, (first, part))
            rest.put(free, (first + part, run - part))
            count -= part
            ahead -= n * part
    return placed, bins
