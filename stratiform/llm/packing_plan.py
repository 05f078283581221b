"""Which lengths share a sequence: a packing of a length histogram by linear grouping.

The plan depends only on how many pieces have each length, so its cost and size don't grow with the
number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

GROUPINGS = ((10, 5), (20, 3), (20, 2))
"""Groupings to try, as (groups, share): lengths over capacity / share are packed by configurations, others
by best fit. Fewer groups leave more room to small pieces, more groups lose less where those are scarce."""


@dataclass
class Plan:
    """Runs of equal sequences: how many there are, and the lengths that each of them holds in turn."""

    capacity: int
    counts: list[int] = field(default_factory=list)
    contents: list[tuple[int, ...]] = field(default_factory=list)

    def add(self, count: int, lengths: tuple[int, ...]) -> int:
        self.counts.append(count)
        self.contents.append(lengths)
        return len(self.counts) - 1

    def slots(self) -> np.ndarray:
        """Rows (length, first rank, first sequence, offset), sorted: pieces of a length, by rank, take
        its slots in turn and go to successive sequences."""
        taken = dict.fromkeys({s for c in self.contents for s in c}, 0)
        rows, sequence = [], 0
        for count, lengths in zip(self.counts, self.contents, strict=True):
            offset = 0
            for length in lengths:
                rows.append((length, taken[length], sequence, offset))
                taken[length] += count
                offset += length
            sequence += count
        return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _equal_groups(lengths: np.ndarray, counts: np.ndarray, groups: int) -> list[list[list[int]]]:
    """Cut pieces in descending length into groups of equal cardinality, as runs [length, count]."""
    total = int(counts.sum())
    edges = [total * g // groups for g in range(1, groups + 1)]
    out, current, done = [], [], 0
    for length, count in zip(lengths[::-1].tolist(), counts[::-1].tolist(), strict=True):
        while count:
            part = min(count, edges[len(out)] - done)
            if part:
                current.append([length, part])
                done += part
                count -= part
            if done == edges[len(out)]:
                if current:
                    out.append(current)
                    current = []
                else:
                    edges.pop(len(out))
    return out


def _best_configuration(sizes: list[int], values: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put in one sequence for the highest total value."""
    best = [np.zeros(capacity + 1)]
    for size, value in zip(sizes, values, strict=True):
        now = best[-1].copy()
        for _ in range(capacity // size):
            now[size:] = np.maximum(now[size:], now[:-size] + value)
        best.append(now)
    room, chosen = capacity, np.zeros(len(sizes))
    for g in range(len(sizes) - 1, -1, -1):
        while room >= sizes[g] and best[g + 1][room] > best[g][room] + 1e-12:
            chosen[g] += 1
            room -= sizes[g]
    return chosen


def optimal_configurations(sizes: list[int], demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Configurations of few sizes, with whole numbers of uses that don't exceed the demand.

    The fractional optimum is found by column generation and rounded down.
    """
    basis = np.diag([float(capacity // s) for s in sizes])
    uses = np.linalg.solve(basis, demand)
    for _ in range(100 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _best_configuration(sizes, np.maximum(prices, 0), capacity)
        if column @ prices <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        uses = uses - ratio[leaving] * change
        uses[leaving] = ratio[leaving]
        basis[:, leaving] = column
    whole = np.floor(np.maximum(uses, 0) + 1e-6).astype(np.int64)
    return [(int(n), basis[:, i]) for i, n in enumerate(whole) if n]


def _take(runs: list[list[int]], count: int) -> list[tuple[int, int]]:
    """Remove the next ``count`` pieces from a group's runs, as runs (length, count)."""
    out = []
    while count and runs:
        length, there = runs[0]
        part = min(there, count)
        out.append((length, part))
        count -= part
        if part == there:
            runs.pop(0)
        else:
            runs[0][1] -= part
    return out


def _substitute(plan: Plan, groups: list[list[list[int]]], configurations: list[tuple[int, np.ndarray]]) -> None:
    """Fill the configurations' places with actual lengths; what is left stays in ``groups``."""
    supply = [sum(n for _, n in runs) for runs in groups]
    for uses, column in configurations:
        places = [g for g, n in enumerate(column) for _ in range(round(n))]
        uses = min([uses, *(supply[g] // places.count(g) for g in set(places))])
        filled = [_take(groups[g], uses) for g in places]
        for g in places:
            supply[g] -= uses
        while uses:
            step = min(runs[0][1] for runs in filled)
            plan.add(step, tuple(runs[0][0] for runs in filled))
            uses -= step
            for runs in filled:
                length, there = runs.pop(0)
                if there > step:
                    runs.insert(0, (length, there - step))


def _best_fit(plan: Plan, lengths: dict[int, int]) -> None:
    """Put pieces, longest first, each where the least room is left that holds it."""
    free: list[list[int]] = [[] for _ in range(plan.capacity + 1)]
    mask = 0
    for place, inside in enumerate(plan.contents):
        room = plan.capacity - sum(inside)
        free[room].append(place)
        mask |= 1 << room

    def put(place: int, room: int) -> None:
        nonlocal mask
        free[room].append(place)
        mask |= 1 << room

    for length in sorted(lengths, reverse=True):
        count = lengths[length]
        while count:
            above = mask >> length
            if not above:
                each = plan.capacity // length
                for sequences, inside in ((count // each, each), (1, count % each)):
                    if sequences and inside:
                        put(plan.add(sequences, (length,) * inside), plan.capacity - length * inside)
                break
            room = length + (above & -above).bit_length() - 1
            place = free[room].pop()
            if not free[room]:
                mask &= ~(1 << room)
            used = min(count, plan.counts[place])
            if used < plan.counts[place]:
                put(plan.add(plan.counts[place] - used, plan.contents[place]), room)
                plan.counts[place] = used
            plan.contents[place] += (length,)
            put(place, room - length)
            count -= used


def plan_sequences(histogram: dict[int, int], capacity: int) -> Plan:
    """The plan with the fewest sequences among those of all groupings."""
    plans = [plan_grouped(histogram, capacity, *grouping) for grouping in GROUPINGS]
    return min(plans, key=lambda plan: sum(plan.counts))


def plan_grouped(histogram: dict[int, int], capacity: int, groups: int, share: int) -> Plan:
    """Pack pieces, given as {length: count} with lengths from 1 to ``capacity``, into few sequences.

    Large lengths are rounded up to the largest of their group (groups hold equally many pieces), the
    best mix of configurations of these few sizes is computed, and actual lengths take the places. What
    rounding left over, and all small lengths, go where they fit best.
    """
    plan = Plan(capacity)
    rest = {length: count for length, count in histogram.items() if count}
    if capacity in rest:
        plan.add(rest.pop(capacity), (capacity,))
    large = np.array(sorted(s for s in rest if s * share > capacity), np.int64)
    if len(large):
        counts = np.array([rest.pop(s) for s in large.tolist()], np.int64)
        equal = _equal_groups(large, counts, min(groups, int(counts.sum())))
        sizes = [runs[0][0] for runs in equal]
        demand = np.array([sum(n for _, n in runs) for runs in equal], float)
        _substitute(plan, equal, optimal_configurations(sizes, demand, capacity))
        for runs in equal:
            for length, count in runs:
                rest[length] = rest.get(length, 0) + count
    _best_fit(plan, rest)
    return plan
