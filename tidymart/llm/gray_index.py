"""A hierarchical index over 64-bit fingerprints for search within a Hamming distance.

Codes are sorted by Gray rank (their position in the reflected binary code), so neighbours
share many bits. Each upper node holds the bits that all codes below it share; a child
keeps only those that its parent has not checked yet. A search goes down from the top, adds
up differing bits and leaves out every group whose sum exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
_QUERIES_AT_ONCE = 2048


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected binary (Gray) order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """``codes`` are distinct and in Gray order. Each level is kept as the bits of its nodes and a mask of their own ones."""

    def __init__(self, codes: np.ndarray):
        levels = [(codes, codes)]  # the bitwise AND and OR of all codes below each node
        while len(levels[0][0]) > FANOUT:
            low, high = levels[0]
            starts = np.arange(0, len(low), FANOUT)
            levels.insert(0, (np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)))
        self.levels, above = [], np.zeros(1, np.uint64)
        for low, high in levels:
            shared = ~(low ^ high)
            parents = np.arange(len(low)) // FANOUT if len(above) > 1 or self.levels else np.zeros(len(low), int)
            self.levels.append((low, shared & ~above[parents]))
            above = shared

    def search(self, codes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``codes``, position in the index) whose shared bits differ in at most
        ``distance`` places, in bounded portions."""
        for start in range(0, len(codes), _QUERIES_AT_ONCE):
            part = codes[start : start + _QUERIES_AT_ONCE]
            size = len(self.levels[0][0])
            query, node = np.repeat(np.arange(len(part)), size), np.tile(np.arange(size), len(part))
            differing = np.zeros(len(query), np.uint8)
            for depth, (bits, own) in enumerate(self.levels):
                if depth:
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    query, differing = np.repeat(query, FANOUT), np.repeat(differing, FANOUT)
                    there = node < len(bits)
                    query, node, differing = query[there], node[there], differing[there]
                differing = differing + np.bitwise_count((part[query] ^ bits[node]) & own[node])
                near = differing <= distance
                query, node, differing = query[near], node[near], differing[near]
            yield query + start, node
