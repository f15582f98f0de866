"""Patterns that cut full sequences into pieces of wanted lengths, by column generation."""

from __future__ import annotations

import numpy as np

#: Column generation ends this near to the lower bound: a share of it, and sequences.
GAP = 5e-4
SLACK = 1.0
_NONE = 1e-9


def filled(first: int, copies: np.ndarray, capacity: int) -> dict[int, int]:
    """A pattern with a piece of length ``first`` and others that fill the rest, if they can.

    ``copies[n]`` pieces of length n may be used."""
    left = copies[: capacity + 1].copy()
    pattern = {first: 1}
    left[first] -= 1
    room = capacity - first
    while room > 0:
        if left[room] > 0:
            take = [room]
        elif pair := _pair(left, room):
            take = pair
        else:
            usable = np.flatnonzero(left[1 : room + 1] > 0)[::-1] + 1
            if not len(usable):
                break
            take = next(([int(n)] for n in usable[:40] if n < room and _pair(left, room - int(n))), [int(usable[0])])
        for n in take:
            pattern[n] = pattern.get(n, 0) + 1
            left[n] -= 1
            room -= n
    return pattern


def _pair(left: np.ndarray, room: int) -> list[int] | None:
    """Two lengths that fill ``room`` exactly."""
    small = np.arange(1, room // 2 + 1)
    fits = small[(left[small] > 0) & (left[room - small] > (small * 2 == room))]
    return [room - int(fits[0]), int(fits[0])] if len(fits) else None


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The pattern of the highest price: a knapsack that takes any number of each length."""
    value, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(lengths)
    sizes, worth = lengths[order], prices[order]
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        usable = np.searchsorted(sizes, room, "right")
        if usable:
            total = worth[:usable] + value[room - sizes[:usable]]
            k = int(total.argmax())
            if total[k] > value[room] + _NONE:
                value[room], chosen[room] = total[k], order[k]
    pattern, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= lengths[chosen[room]]
    return pattern


def relaxed_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = GAP, slack: float = SLACK) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a column each) and how often to use them, in fractions, to cut ``demand``
    pieces of each length from the fewest sequences.

    The first basis fills sequences greedily; each of its patterns uses up one length, which
    makes it triangular. Then the knapsack prices new patterns and the simplex method takes
    them in, until none helps or the number of sequences is within ``gap`` and ``slack`` of
    what the pieces need at least."""
    number = {int(n): k for k, n in enumerate(lengths)}
    rest, open_ = demand.astype(float), np.ones(len(lengths), bool)
    basis = np.zeros((len(lengths), len(lengths)))
    amount = np.zeros(len(lengths))
    copies = np.zeros(capacity + 1, np.int64)
    for k in range(len(lengths)):
        copies[:] = 0
        copies[lengths[open_]] = capacity // lengths[open_]
        pattern = filled(int(lengths[open_].max()), copies, capacity)
        rows = np.array([number[n] for n in pattern])
        basis[rows, k] = list(pattern.values())
        most = rest[rows] / basis[rows, k]
        amount[k] = max(0.0, most.min())
        rest[rows] -= amount[k] * basis[rows, k]
        open_[rows[most.argmin()]] = False
    least = max(float(lengths @ demand) / capacity, _NONE)
    if amount.sum() <= least * (1 + gap) + slack:
        return basis, amount
    inverse = np.linalg.inv(basis)
    while amount.sum() > least * (1 + gap) + slack:
        prices = inverse.sum(axis=0)
        pattern = best_pattern(lengths, prices, capacity)
        worth = prices @ pattern
        if worth <= 1 + 1e-7:
            break
        least = max(least, prices @ demand / worth)
        change = inverse @ pattern
        ratio = np.where(change > _NONE, np.maximum(amount, 0) / np.where(change > _NONE, change, 1), np.inf)
        leaving = int(ratio.argmin())
        amount -= ratio[leaving] * change
        amount[leaving] = ratio[leaving]
        inverse[leaving] /= change[leaving]
        others = np.arange(len(lengths)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
        basis[:, leaving] = pattern
    return basis, np.maximum(amount, 0)


def cutting_plan(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns and how often each is used, which together cut exactly ``counts[n]`` pieces of
    every length n. The relaxed solution is rounded down, and what is left fills more patterns."""
    lengths = np.array(sorted(n for n, c in counts.items() if c and n < capacity), np.int64)
    plan = [({capacity: 1}, counts[capacity])] if counts.get(capacity) else []
    if not len(lengths):
        return plan
    demand = np.array([counts[int(n)] for n in lengths], np.int64)
    left = np.zeros(capacity + 1, np.int64)
    left[lengths] = demand
    for column, amount in zip(*(lambda b, a: (b.T, a))(*relaxed_patterns(lengths, demand, capacity)), strict=True):
        pattern = {int(lengths[k]): int(column[k]) for k in np.flatnonzero(column)}
        times = min([int(amount + 1e-6), *(int(left[n]) // c for n, c in pattern.items())])
        if times:
            plan.append((pattern, times))
            for n, c in pattern.items():
                left[n] -= times * c
    while left.any():
        pattern = filled(int(np.flatnonzero(left)[-1]), left, capacity)
        times = min(int(left[n]) // c for n, c in pattern.items())
        plan.append((pattern, times))
        for n, c in pattern.items():
            left[n] -= times * c
    return plan
