"""Cutting stock by column generation: which lengths to put together in a sequence.

Works on a histogram of lengths only, so its size is bounded by the sequence
length, never by the number of documents.
"""

from __future__ import annotations

import numpy as np


def best_pattern(value: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths 1..capacity within ``capacity`` (unbounded knapsack).

    ``value[i]`` belongs to length i + 1.  Returns the value and the count of each length.
    """
    best, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
    for room in range(1, capacity + 1):
        total = value[:room] + best[room - 1 :: -1]
        k = int(np.argmax(total))
        if total[k] > best[room - 1] + 1e-12:
            best[room], pick[room] = total[k], k + 1
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(capacity, dtype=int), capacity
    while room > 0:
        if pick[room]:
            counts[pick[room] - 1] += 1
            room -= pick[room]
        else:
            room -= 1
    return float(best[capacity]), counts


def solve_relaxation(demand: np.ndarray, capacity: int, gap: float = 0.001, rounds: int = 3000) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use them (fractions) so that every length is covered.

    The revised simplex method over patterns that are never listed: dual prices
    of the lengths go into a knapsack, whose best pattern enters the basis.  It
    stops when no pattern pays, or when the number of sequences is within
    ``gap`` of total length / capacity, which no packing can beat.
    """
    lengths = np.nonzero(demand)[0] + 1
    m = len(lengths)
    if not m:
        return []
    fit = capacity // lengths
    patterns = np.diag(fit)
    inverse = np.diag(1.0 / fit)
    use = demand[lengths - 1] / fit
    bound = float(demand @ np.arange(1, capacity + 1)) / capacity
    for _ in range(rounds):
        if use.sum() <= bound * (1 + gap):
            break
        price = inverse.sum(axis=0)
        value = np.full(capacity, -1.0)
        value[lengths - 1] = price
        worth, counts = best_pattern(value, capacity)
        if worth <= 1 + 1e-7:
            break
        new = counts[lengths - 1]
        direction = inverse @ new
        able = direction > 1e-9
        if not able.any():
            break
        ratio = np.where(able, use / np.where(able, direction, 1), np.inf)
        out = int(np.argmin(ratio))
        step = ratio[out]
        use = np.maximum(use - step * direction, 0)
        use[out] = step
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
        patterns[:, out] = new
    out = []
    for k in range(m):
        if use[k] > 0:
            full = np.zeros(capacity, dtype=int)
            full[lengths - 1] = patterns[:, k]
            out.append((full, float(use[k])))
    return out


def longest_first(left: np.ndarray, capacity: int) -> np.ndarray:
    """A pattern from the stock ``left``: always the longest length that still fits."""
    counts, room = np.zeros(capacity, dtype=int), capacity
    while room and len(fits := np.nonzero(left[:room] > counts[:room])[0]):
        counts[fits[-1]] += 1
        room -= fits[-1] + 1
    return counts


def plan_patterns(demand: np.ndarray, capacity: int, waste: float = 0.01) -> tuple[list[tuple[np.ndarray, int]], np.ndarray]:
    """Whole patterns with how often each is used, and the lengths left over.

    ``demand[i]`` pieces have length i + 1.  Fractions are rounded down, then
    what remains is put together longest first.  Patterns that leave more than
    ``waste`` of a sequence empty are not used; their pieces are left over.
    """
    left, out = demand.astype(np.int64).copy(), []
    sizes = np.arange(1, capacity + 1)

    def take(pattern: np.ndarray, times: int) -> None:
        some = pattern > 0
        times = int(min(times, (left[some] // pattern[some]).min()))
        if times > 0:
            left[some] -= times * pattern[some]
            out.append((pattern, times))

    for pattern, times in solve_relaxation(demand, capacity):
        if pattern @ sizes >= (1 - waste) * capacity:
            take(pattern, int(times + 1e-6))
    rest = left.copy()  # what the greedy patterns have not seen yet
    while rest.any():
        pattern = longest_first(rest, capacity)
        some = pattern > 0
        times = int((rest[some] // pattern[some]).min())
        rest[some] -= times * pattern[some]
        if pattern @ sizes >= (1 - waste) * capacity:
            take(pattern, times)
    return out, left
