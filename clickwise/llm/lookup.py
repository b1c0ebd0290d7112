"""Look up many integer keys at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Lookup:
    """Values by key, found by a hash slot and, where keys clash, by binary search."""

    keys: np.ndarray
    values: np.ndarray
    slots: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, values: np.ndarray) -> Lookup:
        order = np.argsort(keys)
        slots = np.zeros(1 << max(8, int(len(keys) * 4).bit_length()), "i4")
        slots[Lookup.slot(keys[order], slots)] = np.arange(len(keys))
        return Lookup(keys[order], values[order], slots)

    @staticmethod
    def slot(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return (keys.astype("u8") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - len(slots).bit_length())).astype("i8")

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN if there is none."""
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = self.slots[self.slot(keys, self.slots)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        found = self.values[at]
        other = other[self.keys[at[other]] != keys[other]]
        found[other] = np.nan
        return found
