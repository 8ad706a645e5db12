"""Fill bins of one size with pieces of many sizes: a linear program over patterns, solved by column generation."""

import numpy as np

#: Improvements below this share end the search for patterns.
TOLERANCE = 1e-9


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of a bin, where ``values[s - 1]`` is the worth of a piece of size s."""
    worth, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = values[:room] + worth[room - 1::-1][:room]
        size = int(options.argmax())
        worth[room], last[room] = (options[size], size + 1) if options[size] > worth[room - 1] else (worth[room - 1], 0)
    pattern, room = np.zeros(capacity, np.int64), capacity
    while room:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= last[room] or 1
    return float(worth[capacity]), pattern


def fractional_patterns(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one row each) and how often to use each one, in fractions, for the fewest bins."""
    capacity = len(demand)
    sizes = np.flatnonzero(demand)
    basis = np.zeros((len(sizes), len(sizes)))
    basis[np.arange(len(sizes)), np.arange(len(sizes))] = capacity // (sizes + 1)
    inverse, used = np.diag(1 / np.diag(basis)), demand[sizes] / np.diag(basis)
    for _ in range(60 * len(sizes)):
        values = np.full(capacity, -1.0)
        values[sizes] = inverse.sum(axis=0)
        worth, pattern = best_pattern(values, capacity)
        if worth <= 1 + TOLERANCE:
            break
        column = inverse @ pattern[sizes]
        ratios = np.where(column > 1e-10, used / np.where(column > 1e-10, column, 1), np.inf)
        out = int(ratios.argmin())
        used = np.maximum(used - ratios[out] * column, 0)
        used[out] = ratios[out]
        row = inverse[out] / column[out]
        inverse -= np.outer(column, row)
        inverse[out] = row
        basis[:, out] = pattern[sizes]
    patterns = np.zeros((len(sizes), capacity), np.int64)
    patterns[:, sizes] = np.rint(basis.T)
    return patterns, used


def fill_bins(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole numbers of bins that hold ``demand[s - 1]`` pieces of each size s, for bins of len(demand).

    Fractions are rounded down; the few pieces left over go, largest first, to the first bin with room.
    """
    if not demand.any():
        return []
    patterns, used = fractional_patterns(demand.astype(float))
    times = np.floor(used + 1e-6).astype(np.int64)
    plan, left = [], demand.astype(np.int64).copy()
    for pattern, count in sorted(zip(patterns, times), key=lambda x: -int(x[0] @ np.arange(1, len(demand) + 1))):
        some = pattern > 0
        count = min(int(count), int((left[some] // pattern[some]).min()))
        if count > 0:
            plan.append((pattern, count))
            left -= pattern * count
    rooms: list[int] = []
    bins: list[np.ndarray] = []
    for size in range(len(demand), 0, -1):
        for _ in range(left[size - 1]):
            k = next((k for k, room in enumerate(rooms) if room >= size), len(rooms))
            if k == len(rooms):
                rooms.append(len(demand))
                bins.append(np.zeros(len(demand), np.int64))
            rooms[k] -= size
            bins[k][size - 1] += 1
    return plan + [(pattern, 1) for pattern in bins]
