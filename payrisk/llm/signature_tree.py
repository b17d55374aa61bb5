"""Exact set-similarity join of one group of sets with a signature tree.

Each leaf holds a set's tokens hashed to a bitmap. Inner nodes hold the bitwise OR of their children
and the range of their set sizes. Pairs of nodes are visited from the top, and a pair is dropped when no
two sets below it can overlap enough or when all of them are linked already. The surviving pairs of sets
are compared exactly. Only links that join two components are kept, so a group of n near copies costs
about n comparisons and not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
BITS = 4096
#: Pairs of nodes looked at together, and tokens compared together.
PAIRS, TOKENS = 1 << 12, 1 << 20


class Links:
    """Disjoint sets of rows with the smallest row as the root."""

    def __init__(self, rows: int) -> None:
        self.root = np.arange(rows)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while (root[root] != root).any():
            root[:] = root[root]


class SetGroup:
    """Sets of 52-bit tokens, ascending, one after another."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self.tokens, self.offsets, self.size = tokens, offsets, np.diff(offsets)

    def _tagged(self, rows: np.ndarray) -> np.ndarray:
        size = self.size[rows]
        pair = np.repeat(np.arange(len(rows), dtype=np.uint64), size)
        at = np.arange(size.sum()) + np.repeat(self.offsets[rows] - np.r_[0, np.cumsum(size)[:-1]], size)
        return (pair << np.uint64(52)) | self.tokens[at]

    def overlap(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Exact number of common tokens of each pair; at most 4096 pairs."""
        both = np.sort(np.concatenate([self._tagged(a), self._tagged(b)]))
        common = both[1:][both[1:] == both[:-1]] >> np.uint64(52)
        return np.bincount(common.astype(np.int64), minlength=len(a))

    def link(self, a: np.ndarray, b: np.ndarray, links: Links, percent: int) -> None:
        """Compare pairs that aren't connected yet and join those that are similar enough."""
        at = 0
        while at < len(a):
            new = links.root[a[at:]] != links.root[b[at:]]
            a, b, at = a[at:][new], b[at:][new], 0
            if not len(a):
                return
            work = np.cumsum(self.size[a] + self.size[b])
            at = min(4096, max(1, int(np.searchsorted(work, TOKENS))))
            x, y = a[:at], b[:at]
            common = self.overlap(x, y)
            near = 100 * common >= percent * (self.size[x] + self.size[y] - common)
            links.join(x[near], y[near])


class Level:
    """Nodes of one level: bitmap, size range, tokens lost to shared bits, and component if it is one."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, lost: np.ndarray, root: np.ndarray) -> None:
        self.bits, self.low, self.high, self.lost, self.root = bits, low, high, lost, root

    def above(self) -> Level:
        at = np.arange(0, len(self.low), FANOUT)
        least, most = np.minimum.reduceat(self.root, at), np.maximum.reduceat(self.root, at)
        return Level(
            np.bitwise_or.reduceat(self.bits, at),
            np.minimum.reduceat(self.low, at),
            np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.lost, at),
            np.where(least == most, least, -1),
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether two sets below each pair of nodes can be linked and aren't connected."""
        keep = (self.root[a] != self.root[b]) | (self.root[a] < 0)
        keep &= (100 * self.high[a] >= percent * self.low[b]) & (100 * self.high[b] >= percent * self.low[a])
        at = np.flatnonzero(keep)
        a, b = a[at], b[at]
        most = np.bitwise_count(self.bits[a] & self.bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(self.lost[a], self.lost[b])
        keep[at] = (100 + percent) * most >= percent * (self.low[a] + self.low[b])
        return keep


def _leaves(group: SetGroup, order: np.ndarray, root: np.ndarray) -> Level:
    bits = np.zeros((len(order), BITS // 8), np.uint8)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    row = np.repeat(place, group.size)
    bit = (group.tokens % np.uint64(BITS)).astype(np.int64)
    np.bitwise_or.at(bits, (row, bit >> 3), (1 << (bit & 7)).astype(np.uint8))
    bits = bits.view(np.uint64)
    size = group.size[order]
    return Level(bits, size, size, size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64), root[order])


def candidate_pairs(leaves: Level, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Visit the tree's node pairs from the top and return pairs of leaves that may be linked."""
    levels = [leaves]
    while len(levels[-1].low) > FANOUT:
        levels.append(levels[-1].above())
    top = np.triu_indices(len(levels[-1].low))
    stack = [(len(levels) - 1, top[0], top[1])]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > PAIRS:
            stack.append((depth, a[PAIRS:], b[PAIRS:]))
            a, b = a[:PAIRS], b[:PAIRS]
        keep = levels[depth].may_link(a, b, percent)
        a, b = a[keep], b[keep]
        if not depth:
            yield a[a < b], b[a < b]
        elif len(a):
            child = np.arange(FANOUT)
            x = np.repeat(a * FANOUT, FANOUT * FANOUT) + np.tile(np.repeat(child, FANOUT), len(a))
            y = np.repeat(b * FANOUT, FANOUT * FANOUT) + np.tile(child, FANOUT * len(a))
            real = (x <= y) & (y < len(levels[depth - 1].low))
            stack.append((depth - 1, x[real], y[real]))


def join_group(tokens: np.ndarray, offsets: np.ndarray, percent: int = 75) -> np.ndarray:
    """For each non-empty set, the first row that it is connected with by links of enough similarity."""
    group = SetGroup(tokens, offsets)
    links = Links(len(group.size))
    for key in (tokens[offsets[:-1]], group.size):
        near = np.argsort(key, kind="stable")
        group.link(near[:-1], near[1:], links, percent)
    if len(group.size) > 2 and links.root.any():
        order = np.lexsort((group.size, links.root))
        for a, b in candidate_pairs(_leaves(group, order, links.root.copy()), percent):
            group.link(order[a], order[b], links, percent)
    return links.root
