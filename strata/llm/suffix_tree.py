"""Common prefixes of the suffixes of a sequence, from its suffix tree.

The tree is built from left to right in linear time (Ukkonen).  A walk around
it (an Euler tour) visits the leaves in the order of their suffixes; the lowest
node passed between two leaves is their last common ancestor, and its depth is
the length that the two suffixes have in common.  Minima over spans of powers
of two answer any pair in constant time.
"""

from __future__ import annotations

from array import array

import numpy as np


def build(symbols: list[int]) -> tuple[array, array, dict[int, int], int]:
    """``begin`` and ``end`` of the label of the edge into each node, the
    children by ``node * width + symbol``, and ``width``.

    Symbols are numbered from 1; 0 is appended as an end that occurs nowhere
    else, so every suffix ends in a leaf.
    """
    text = [*symbols, 0]
    n, width = len(text), max(symbols, default=0) + 1
    begin, end, link = array("i", [0]), array("i", [0]), array("i", [0])
    child: dict[int, int] = {}
    node, edge, length, left = 0, 0, 0, 0
    for i, symbol in enumerate(text):
        left += 1
        inner = 0
        while left:
            if not length:
                edge = i
            key = node * width + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(begin)
                begin.append(i)
                end.append(n)
                link.append(0)
                if inner:
                    link[inner] = node
                    inner = 0
            else:
                first = begin[below]
                size = end[below] - first
                if length >= size:
                    edge += size
                    length -= size
                    node = below
                    continue
                if text[first + length] == symbol:
                    length += 1
                    if inner:
                        link[inner] = node
                    break
                split = len(begin)
                begin.append(first)
                end.append(first + length)
                link.append(0)
                begin.append(i)
                end.append(n)
                link.append(0)
                begin[below] = first + length
                child[key] = split
                child[split * width + symbol] = split + 1
                child[split * width + text[first + length]] = below
                if inner:
                    link[inner] = split
                inner = split
            left -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - left + 1
    return begin, end, child, width


class CommonPrefixes:
    """Suffix ranks of a sequence and the common prefix of any two suffixes."""

    def __init__(self, symbols: list[int]):
        n = len(symbols) + 1
        begin, end, child, width = build(symbols)
        keys = np.fromiter(child.keys(), np.int64, len(child))
        nodes = np.fromiter(child.values(), np.int32, len(child))
        del child
        order = np.argsort(keys)
        parent, nodes = keys[order] // width, nodes[order].tolist()
        first = np.searchsorted(parent, np.arange(len(begin) + 1)).tolist()
        # The tour: leaves in order, with the depth of the lowest node since the last one.
        leaves, lows = array("i"), array("i")
        stack, depths, low = [0], [0], 0
        while stack:
            node, depth = stack.pop(), depths.pop()
            if node < 0:
                low = min(low, depth)
                continue
            a, b = first[node], first[node + 1]
            depth += end[node] - begin[node]
            if a == b:
                leaves.append(n - depth)
                lows.append(low)
                low = n
                continue
            for k in range(b - 1, a - 1, -1):
                stack += (nodes[k], -1)
                depths += (depth, depth)
            low = min(low, depth)
        self.order = np.frombuffer(leaves, np.int32)
        self.rank = np.empty(n, np.int32)
        self.rank[self.order] = np.arange(n, dtype=np.int32)
        self.minima = [np.frombuffer(lows, np.int32)]
        while 2 << (len(self.minima) - 1) <= n:
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))
        self.level = np.frexp(np.arange(n + 1))[1] - 1

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common prefix of suffixes ``i`` and ``j``, pairwise;
        the two differ."""
        a, b = self.rank[i], self.rank[j]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = self.level[b - a]
        found = np.empty(len(a), np.int32)
        for k in np.unique(level):
            at = level == k
            row = self.minima[k]
            found[at] = np.minimum(row[a[at]], row[b[at] - (1 << int(k))])
        return found
