"""Best-fit-decreasing bin packing with a segment tree over remaining capacities (Ding et al., 2024)."""

import numpy as np


class FreeSpaceTree:
    """A segment tree that indexes open windows by remaining capacity.

    Leaf ``r`` is set when some window has exactly ``r`` free slots, and an internal node is set when
    any leaf below it is. The cost per item depends only on the window length.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._first_leaf)
        self._windows: list[list[int]] = [[] for _ in range(capacity)]

    def add(self, window: int, free_space: int) -> None:
        """Insert a window with ``free_space`` slots remaining."""
        self._windows[free_space].append(window)
        node = self._first_leaf + free_space
        while node and not self._occupied[node]:
            self._occupied[node] = True
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return it with its free space, or None if none fits."""
        occupied = self._occupied
        node = self._first_leaf + length
        while not occupied[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if occupied[2 * node] else 2 * node + 1

        free_space = node - self._first_leaf
        window = self._windows[free_space].pop()
        if not self._windows[free_space]:
            occupied[node] = False
            while node > 1 and not occupied[node ^ 1]:
                node >>= 1
                occupied[node] = False
        return window, free_space


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item a window and an offset in it. Lengths must be 1 to ``capacity``; ties keep input order."""
    windows, offsets = np.zeros((2, len(lengths)), np.int64)
    open_windows = FreeSpaceTree(capacity)
    n_windows = 0
    longest_first = np.argsort(-lengths, kind="stable")
    for item, length in zip(
        longest_first.tolist(), lengths[longest_first].tolist(), strict=True
    ):
        window, free_space = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        windows[item], offsets[item] = window, capacity - free_space
        if free_space > length:
            open_windows.add(window, free_space - length)
    return windows, offsets
