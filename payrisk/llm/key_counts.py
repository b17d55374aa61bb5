"""Counts of 64-bit keys that a task adds up before it passes them on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Distinct keys held in a task.
HELD_KEYS = 1 << 21


class KeyCounts:
    """Keys in ascending order with their counts, and with other columns that depend on the key."""

    def __init__(self, limit: int = HELD_KEYS):
        self.limit, self.held, self.size = limit, [], 0

    def add(self, keys: np.ndarray, *columns: np.ndarray, counts: np.ndarray | None = None) -> None:
        """Add keys that may repeat, or distinct ones with their counts."""
        if not len(keys):
            return
        if counts is None:
            keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
            columns = tuple(column[first] for column in columns)
        self.held.append((keys, counts, *columns))
        self.size += len(keys)

    def merged(self) -> tuple[np.ndarray, ...]:
        """Keys, the sums of their counts, and the other columns."""
        keys, counts, *columns = (np.concatenate(x) for x in zip(*self.held, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[first], np.add.reduceat(counts[order], first), *(column[order[first]] for column in columns)

    def overflow(self) -> Iterator[tuple[np.ndarray, ...]]:
        """All that is held, once too many distinct keys are."""
        if self.size > self.limit:
            self.held = [self.merged()]
            self.size = len(self.held[0][0])
            if self.size > self.limit // 2:
                yield from self.rest()

    def rest(self) -> Iterator[tuple[np.ndarray, ...]]:
        """All that is held, if anything."""
        if self.held:
            yield self.merged()
        self.held, self.size = [], 0
