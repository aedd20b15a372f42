"""Non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, 2016).

The *Lyndon prefix* of a suffix extends up to the next smaller suffix. Suffixes are ordered by their
Lyndon prefixes, and ties are broken by the text that follows the prefix.

Phase one groups suffixes by Lyndon prefix. It starts by grouping on the first byte and processes groups in
descending order. When a group is processed its prefixes are complete, and each extends the prefix of its
previous smaller suffix, which moves to a new, higher group. Phase two visits the same groups in ascending
order and sorts each one using ranks that are already final. Every suffix is processed once per phase and
moves one other suffix.

Construction is vectorized across texts: each step processes the highest remaining group of every text.
"""

from typing import NamedTuple

import numpy as np

from genofeat.llm.arrays import offsets_to_row_indices, concat_ranges, run_offsets
from genofeat.llm.batches import Texts


class _SuffixGroup(NamedTuple):
    """One group of suffixes per text. Each is one or more copies of its Lyndon prefix, then a suffix in ``rests``."""

    members: np.ndarray
    slots: np.ndarray
    by_group_and_repeats: np.ndarray
    rests: np.ndarray


def build_suffix_arrays(texts: Texts) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``texts.data``."""
    n = len(texts.data)
    # The end sentinel of text i has position n + i and ranks before every suffix.
    ranks = np.full(n + len(texts.offsets), -1)
    for step in reversed(_SuffixGrouper(texts).take_all()):
        order = np.argsort(
            step.by_group_and_repeats * (n + 1) + ranks[step.rests], kind="stable"
        )
        ranks[step.members[order]] = step.slots
    positions = np.empty(n, np.int64)
    positions[ranks[:n]] = np.arange(n)
    return positions


class _SuffixGrouper:
    """Phase one: group suffixes by Lyndon prefix. A group occupies consecutive suffix array slots; the first is its id."""

    def __init__(self, texts: Texts):
        n = len(texts.data)
        sentinels = len(texts.data) + np.flatnonzero(texts.lengths)
        self._floors = texts.offsets[sentinels - n]
        self._tops = texts.offsets[sentinels - n + 1]
        size = n + len(texts.offsets)

        # Unprocessed suffixes form a circular linked list with their text's sentinel. Only greater suffixes
        # have been removed, so the nearest one to the left in another group is the previous smaller suffix.
        self._previous = np.arange(-1, size - 1)
        self._next = np.arange(1, size + 1)
        self._previous[self._floors] = self._next[self._tops - 1] = sentinels

        keys = offsets_to_row_indices(texts.offsets) << 8 | texts.data
        by_first_byte = np.sort(keys << 32 | np.arange(n)) & 0xFFFFFFFF
        bounds = run_offsets(keys[by_first_byte])
        group_starts, sizes = bounds[:-1], np.diff(bounds)

        # Each list holds a group's initial members in position order; members that have since moved are skipped on read.
        self._lists = np.empty(2 * n, np.int64)
        self._n_listed = 0
        self._group = np.arange(size)
        self._size = np.ones(size, np.int64)
        self._list_start, self._list_length, self._group_below = np.zeros(
            (3, size + 1), np.int64
        )
        self._found(group_starts, sizes, by_first_byte)

    def take_all(self) -> list[_SuffixGroup]:
        """Process and return all groups, in descending order within each text."""
        steps = []
        lower_bounds = self._floors
        cursors = self._tops
        while len(cursors):
            cursors = self._group_below[cursors]
            steps.append(self._take(cursors))
            is_active = cursors > lower_bounds
            lower_bounds = lower_bounds[is_active]
            cursors = cursors[is_active]
        return steps

    def _take(self, groups: np.ndarray) -> _SuffixGroup:
        lengths = self._list_length[groups]
        members = self._lists[concat_ranges(self._list_start[groups], lengths)]
        group_ids = self._group[members]
        is_current_member = group_ids == groups.repeat(lengths)
        members = members[is_current_member]
        group_ids = group_ids[is_current_member]

        # Adjacent members repeat the same prefix and share the same previous smaller suffix.
        previous = self._previous[members]
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(previous[1:], members[:-1], out=is_boundary[1:-1])
        bounds = is_boundary.nonzero()[0]
        ends = bounds[1:]
        repeats = ends - bounds[:-1]
        prev_smaller = previous[bounds[:-1]]
        tails = self._next[members[ends - 1]]
        self._next[prev_smaller], self._previous[tails] = tails, prev_smaller
        self._move_up(prev_smaller, repeats)

        repeats_left = ends.repeat(repeats) - np.arange(len(members))
        return _SuffixGroup(
            members,
            concat_ranges(groups, self._size[groups]),
            group_ids + repeats_left,
            tails.repeat(repeats),
        )

    def _move_up(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move the suffixes to the highest slots of their groups, creating a new group per repeat count."""
        keys = self._group[suffixes] << 32 | repeats
        order = keys.argsort(kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        old_bounds = run_offsets(keys >> 32)
        new_bounds = run_offsets(keys)
        old_groups = keys[old_bounds[:-1]] >> 32
        n_moved = old_bounds[1:] - old_bounds[:-1]
        self._size[old_groups] = n_remaining = self._size[old_groups] - n_moved
        self._group_below[(old_groups + n_remaining)[n_remaining > 0]] = old_groups[
            n_remaining > 0
        ]
        slots = concat_ranges(old_groups + n_remaining, n_moved)
        self._found(slots[new_bounds[:-1]], new_bounds[1:] - new_bounds[:-1], suffixes)

    def _found(
        self, groups: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> None:
        self._group[members] = groups.repeat(sizes)
        self._size[groups] = self._list_length[groups] = sizes
        self._group_below[groups + sizes] = groups
        self._list_start[groups] = self._n_listed + sizes.cumsum() - sizes
        self._lists[self._n_listed : self._n_listed + len(members)] = members
        self._n_listed += len(members)
