"""Minimal perfect hashing of 64-bit keys that are dealt into segments.

Every level of a segment is a run of bits about twice as long as the keys left. A key that no other key
shares its bit with is placed there; the rest go on to the next level. The rank of a key's bit among all
set bits is its position, so n keys get the positions 0 to n - 1 at about four bits a key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from payrisk.llm.text import mix

_LEVEL = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def _bit(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    salted = keys.astype(np.uint64) * _LEVEL + np.uint64(level + 1)
    return (mix(salted) % np.asarray(size, np.uint64)).astype(np.int64)


def build_segment(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes in bits (multiples of 64) and the levels' bits as 64-bit words. The keys must be distinct."""
    sizes: list[int] = []
    words: list[np.ndarray] = []
    while len(keys):
        size = -(-2 * len(keys) // 64) * 64
        bit = _bit(keys, len(sizes), size)
        alone = np.bincount(bit, minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        keys = keys[~alone[bit]]
    return sizes, np.concatenate(words) if words else np.empty(0, np.uint64)


class PerfectHash:
    """Positions of the keys of several segments, those of the first segment first."""

    def __init__(self, segments: Sequence[tuple[list[int], np.ndarray]]):
        depth = max((len(sizes) for sizes, _ in segments), default=0)
        self.size = np.zeros((depth, len(segments)), np.int64)
        for number, (sizes, _) in enumerate(segments):
            self.size[: len(sizes), number] = sizes
        ends = np.cumsum(self.size.T.ravel()).reshape(len(segments), depth).T
        self.start = ends - self.size
        self.words = np.concatenate([words for _, words in segments]) if segments else np.empty(0, np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def find(self, keys: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """Position of each key; -1 or any position for a key that wasn't among those hashed."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level in range(len(self.size)):
            size = self.size[level, segment[left]]
            left, size = left[size > 0], size[size > 0]
            at = self.start[level, segment[left]] + _bit(keys[left], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & _ONE == _ONE
            rank = self.before[at >> 6] + np.bitwise_count(word & ((_ONE << bit) - _ONE))
            found[left[hit]] = rank[hit]
            left = left[~hit]
        return found
