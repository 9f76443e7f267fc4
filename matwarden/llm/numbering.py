"""Vectorized mapping of sparse integer keys to dense ids."""

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
NOT_FOUND = -1


class KeyIndexer:
    """Linear-probing hash table that assigns dense, zero-based ids to distinct 64-bit keys.

    Takes about a tenth of the memory and time of a dict.

    Attributes:
        keys: the key for each id; the array may have spare capacity beyond the last id.
    """

    def __init__(self, keys: np.ndarray | list[int] = ()):
        self.keys, self._size = np.zeros(1, np.int64), 0
        self._slots = np.full(2, NOT_FOUND, np.int32)
        self._append(np.asarray(keys, np.int64))

    def __len__(self) -> int:
        return self._size

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or `NOT_FOUND` for unknown keys."""
        slots = self._first_slots(keys)
        ids = self._slots[slots].astype(np.int64)
        unresolved = np.flatnonzero((ids != NOT_FOUND) & (self.keys[ids] != keys))
        slots = slots[unresolved]
        while len(unresolved):
            slots = (slots + 1) % len(self._slots)
            ids[unresolved] = probed_ids = self._slots[slots]
            is_collision = (probed_ids != NOT_FOUND) & (
                self.keys[probed_ids] != keys[unresolved]
            )
            unresolved = unresolved[is_collision]
            slots = slots[is_collision]
        return ids

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, assigning the next available ids to unknown keys."""
        ids = self.find(keys)
        if len(missing := np.flatnonzero(ids == NOT_FOUND)):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            ids[missing] = self._size + inverse
            self._append(new_keys)
        return ids

    def _append(self, keys: np.ndarray) -> None:
        start, self._size = self._size, self._size + len(keys)
        pending = np.arange(start, self._size)
        if self._size > len(self.keys):
            self.keys = np.resize(self.keys, 1 << self._size.bit_length())
            self._slots = np.full(2 * len(self.keys), NOT_FOUND, np.int32)
            pending = np.arange(self._size)
        self.keys[start : self._size] = keys
        slots = self._first_slots(self.keys[pending])
        while len(pending):
            is_free = self._slots[slots] == NOT_FOUND
            self._slots[slots[is_free]] = pending[is_free]
            is_collision = self._slots[slots] != pending
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        shift = np.uint64(65 - len(self._slots).bit_length())
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> shift).view(np.int64)
