"""A compact hash table with vectorized lookups."""

import numpy as np

MISSING = -1


class FingerprintTable:
    """Maps 64-bit fingerprints to non-negative integers using linear probing over two flat arrays.

    The load factor stays at or below 0.5 as long as at most ``capacity`` keys are inserted.
    """

    def __init__(self, capacity: int, dtype=np.int32):
        n_slots = 2 << max(capacity - 1, 0).bit_length()
        self._keys = np.zeros(n_slots, np.int64)
        self._values = np.full(n_slots, MISSING, dtype)
        self._mask = n_slots - 1

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "FingerprintTable":
        """Build the smallest table that holds the given entries. Keys must be distinct."""
        table = cls(len(keys), values.dtype)
        table.put(keys, values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or :data:`MISSING` if the key is absent."""
        keys = keys.view(np.int64)
        slots = keys & self._mask
        result = self._values[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (result != MISSING))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & self._mask
            result[pending] = values = self._values[slots]
            is_collision = (self._keys[slots] != keys[pending]) & (values != MISSING)
            pending = pending[is_collision]
            slots = slots[is_collision]
        return result

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. Keys must be distinct and not already in the table."""
        keys = keys.view(np.int64)
        slots = keys & self._mask
        while len(keys):
            is_free = self._values[slots] == MISSING
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask
