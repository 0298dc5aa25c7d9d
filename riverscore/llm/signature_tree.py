"""Find similar sets among many with a tree of signatures.

A set's signature is a bitmap with a bit for each token's hash. Sets that have
their smallest token in common lie next to each other, and each node above holds
the OR of the bitmaps below and the range of set sizes. The tree is compared
with itself from the top: a pair of nodes is left as soon as the largest overlap
that their bitmaps and sizes allow is too small for any two sets below them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_WORDS = 64
_FAN = 8
_CHUNK = 1 << 16


@dataclass
class _Level:
    """Nodes of one level of the tree, in order; the lowest level has the sets themselves."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    #: Tokens of a set beyond its set bits, at most.
    extra: np.ndarray

    def above(self) -> _Level:
        starts = np.arange(0, len(self.bits), _FAN)
        return _Level(
            np.bitwise_or.reduceat(self.bits, starts),
            np.minimum.reduceat(self.least, starts),
            np.maximum.reduceat(self.most, starts),
            np.maximum.reduceat(self.extra, starts),
        )

    def possible(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether sets below the nodes ``a`` and ``b`` may be similar enough."""
        # Sets of n and m tokens with a similarity of p % share p * (n + m) / (100 + p) of them or more.
        small = np.maximum(self.least[a], self.least[b])
        fits = 100 * np.minimum(self.most[a], self.most[b]) >= percent * small
        fits[fits] = (
            (100 + percent)
            * (
                np.bitwise_count(self.bits[a[fits]] & self.bits[b[fits]]).sum(axis=1, dtype=np.int64)
                + np.minimum(self.extra[a[fits]], self.extra[b[fits]])
            )
            >= percent * (self.least[a[fits]] + self.least[b[fits]])
        )
        return fits


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sorted arrays of distinct tokens have a Jaccard similarity of ``percent`` or more."""
    both = len(one) + len(two)
    if 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
        return False
    at = np.searchsorted(one, two)
    shared = int((one[np.minimum(at, len(one) - 1)] == two).sum())
    return 100 * shared >= percent * (both - shared)


class SimilarSets:
    """Groups ``sets`` (sorted arrays of distinct 64-bit tokens, none empty) by similarity.

    ``sides``, if given, deals the sets to two sides; only pairs across count.
    ``known``, if given, has equal labels for sets that are connected already.
    ``group`` then has, for each set, the place of the first set that it can
    reach by links. Pairs that are already connected aren't compared.
    """

    def __init__(
        self, sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None, known: np.ndarray | None = None
    ) -> None:
        self.sets, self.percent = sets, percent
        self.sides = np.zeros(len(sets), dtype=np.int64) if sides is None else np.asarray(sides)
        self.apart = sides is not None
        self.parent = list(range(len(sets)))
        if known is not None:
            _, first, label = np.unique(known, return_index=True, return_inverse=True)
            self.parent = first[label].tolist()
        self.order = np.array(sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i]))), dtype=np.int64)
        for near in range(1, _FAN):
            for a, b in zip(self.order[:-near].tolist(), self.order[near:].tolist()):
                self._compare(a, b)
        self._traverse()
        self.group = np.array([self._root(i) for i in range(len(sets))])

    def _root(self, at: int) -> int:
        while self.parent[at] != at:
            self.parent[at] = at = self.parent[self.parent[at]]
        return at

    def _compare(self, a: int, b: int) -> None:
        if self.apart and self.sides[a] == self.sides[b]:
            return
        one, two = self._root(a), self._root(b)
        if one != two and similar(self.sets[a], self.sets[b], self.percent):
            self.parent[max(one, two)] = min(one, two)

    def _leaves(self) -> _Level:
        bits = np.zeros((len(self.sets), _WORDS * 64), dtype=bool)
        sizes = np.array([len(self.sets[i]) for i in self.order], dtype=np.int64)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        tokens = np.concatenate([self.sets[i] for i in self.order])
        bits[rows, (tokens >> np.uint64(20)).astype(np.int64) % (_WORDS * 64)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        return _Level(packed, sizes, sizes, sizes - bits.sum(axis=1))

    def _traverse(self) -> None:
        levels = [self._leaves()]
        while len(levels[-1].bits) > _FAN:
            levels.append(levels[-1].above())
        top = np.arange(len(levels[-1].bits))
        a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
        work = [(len(levels) - 1, a[a <= b], b[a <= b])]
        while work:
            depth, a, b = work.pop()
            if len(a) > _CHUNK:
                work += [(depth, a[i : i + _CHUNK], b[i : i + _CHUNK]) for i in range(0, len(a), _CHUNK)]
                continue
            if depth == 0:
                groups = np.array([self._root(i) for i in self.order])
                open_ = (a < b) & (groups[a] != groups[b])
                if self.apart:
                    open_ &= self.sides[self.order[a]] != self.sides[self.order[b]]
                a, b = a[open_], b[open_]
            fits = levels[depth].possible(a, b, self.percent)
            a, b = a[fits], b[fits]
            if depth == 0:
                for one, two in zip(self.order[a].tolist(), self.order[b].tolist()):
                    self._compare(one, two)
            elif len(a):
                below, step = len(levels[depth - 1].bits), np.arange(_FAN)
                one = np.repeat(a * _FAN, _FAN * _FAN) + np.tile(np.repeat(step, _FAN), len(a))
                two = np.repeat(b * _FAN, _FAN * _FAN) + np.tile(np.tile(step, _FAN), len(b))
                inside = (one < below) & (two < below) & (one <= two)
                work.append((depth - 1, one[inside], two[inside]))
