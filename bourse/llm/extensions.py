"""Longest common extensions of a sequence, answered in constant time from its suffix tree.

Ukkonen's algorithm builds the tree from left to right. A tour of the tree notes how close to the root it comes between
neighbouring leaves. The lowest such depth between two leaves is the depth of their lowest common ancestor, which is how
far the two suffixes agree.
"""

from __future__ import annotations

import numpy as np


def suffix_tree(codes: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
    """The tree of ``codes``, whose last code must occur only there.

    Returns the edges, keyed by node * width + first code with width = largest code + 1, and for each node its depth and
    the suffix that ends there (-1 inside the tree).
    """
    length, width = len(codes), max(codes) + 1
    edges: dict[int, int] = {}
    first, last, link, depth, suffix = [0], [0], [0], [0], [-1]
    node = at = matched = waiting = 0
    for place, code in enumerate(codes):
        waiting += 1
        unlinked = 0
        while waiting:
            if not matched:
                at = place
            key = node * width + codes[at]
            child = edges.get(key)
            if child is None:
                edges[key] = len(first)
                if unlinked:
                    link[unlinked] = node
                unlinked = 0
            else:
                span = last[child] - first[child]
                if matched >= span:
                    node, at, matched = child, at + span, matched - span
                    continue
                middle = first[child] + matched
                if codes[middle] == code:
                    matched += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(first)
                first.append(first[child])
                last.append(middle)
                link.append(0)
                depth.append(waiting - 1)
                suffix.append(-1)
                edges[key] = inner
                edges[inner * width + codes[middle]] = child
                edges[inner * width + code] = inner + 1
                first[child] = middle
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            first.append(place)
            last.append(length)
            link.append(0)
            depth.append(0)
            suffix.append(place - waiting + 1)
            waiting -= 1
            if node:
                node = link[node]
            elif matched:
                matched -= 1
                at = place - waiting + 1
    return edges, depth, suffix


class Extensions:
    """How far the suffixes of a sequence agree, and their order.

    ``codes`` are whole numbers above 0; an end that is smaller than all of them is added.
    """

    def __init__(self, codes: np.ndarray):
        codes = [*codes.tolist(), 0]
        edges, depth, suffix = suffix_tree(codes)
        leaves, lows = _tour(edges, max(codes) + 1, depth, suffix)
        self.rank = np.empty(len(codes), np.int64)
        self.rank[leaves] = np.arange(len(codes))
        rows = [np.array(lows, np.int32)]
        while 2 << len(rows) - 1 <= len(codes):
            half = 1 << len(rows) - 1
            below = rows[-1].copy()
            np.minimum(below[:-half], below[half:], out=below[:-half])
            rows.append(below)
        self._lowest = np.stack(rows)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes agree from ``a`` and from ``b`` on, for pairs of different places."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        row = np.frexp(high - low + 1)[1] - 1
        return np.minimum(self._lowest[row, low], self._lowest[row, high - (1 << row) + 1]).astype(np.int64)


def _tour(edges: dict[int, int], width: int, depth: list[int], suffix: list[int]) -> tuple[list[int], list[int]]:
    """Suffixes in order, and the lowest depth that the tour passes on its way to each from the one before."""
    keys = np.fromiter(edges.keys(), np.int64, len(edges))
    order = np.argsort(-keys)
    parents, children = keys[order] // width, np.fromiter(edges.values(), np.int64, len(edges))[order]
    above = np.zeros(len(depth), np.int64)
    above[children] = np.array(depth)[parents]
    # the edges run from the last node to the first, each node's children from the last to the first
    begin = np.searchsorted(-parents, -np.arange(len(depth))).tolist()
    end = np.searchsorted(-parents, -np.arange(len(depth)), side="right").tolist()
    above, children = above.tolist(), children.tolist()
    waiting, leaves, lows, lowest = [0], [], [], 0
    while waiting:
        node = waiting.pop()
        if above[node] < lowest:
            lowest = above[node]
        if suffix[node] >= 0:
            leaves.append(suffix[node])
            lows.append(lowest)
            lowest = len(suffix)
        else:
            waiting.extend(children[begin[node]:end[node]])
    return leaves, lows
