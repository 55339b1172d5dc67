"""A signature tree over a bounded number of token sets, and its dual traversal. It is built inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallyshelf.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

FANOUT = 4
MAX_BITMAP_BITS = 1 << 14
_PAIRS_PER_STEP = 512


def meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Whether two sets with this overlap and sum of sizes are similar enough. Takes numbers, arrays or columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _popcount_rows(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


@dataclass(frozen=True)
class Level:
    """The nodes at one height. Each covers ``span`` neighbouring sets and holds, for them all:

    - ``bitmaps``: the OR of their token bitmaps;
    - ``hidden``: the most tokens that any of them lost by sharing a bit with another of its own;
    - ``smallest`` and ``largest``: their size range, from the least size to the most tokens that can be shared.
    """

    span: int
    bitmaps: np.ndarray
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> "Level":
        starts = np.arange(0, len(self), FANOUT)
        return Level(
            self.span * FANOUT,
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.maximum.reduceat(self.hidden, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """For pairs of nodes: whether the most that two of their sets can share would do for their smallest sets."""
        shared = _popcount_rows(self.bitmaps[left] & self.bitmaps[right])
        shared += np.minimum(self.hidden[left], self.hidden[right])
        most = np.minimum(shared, np.minimum(self.largest[left], self.largest[right]))
        return meets_jaccard_threshold(
            most, self.smallest[left] + self.smallest[right], threshold
        )

    def united(
        self, left: np.ndarray, right: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """For pairs of nodes: whether all their sets are of one class."""
        starts = np.arange(0, len(classes), self.span)
        low = np.minimum.reduceat(classes, starts)
        high = np.maximum.reduceat(classes, starts)
        return np.minimum(low[left], low[right]) == np.maximum(high[left], high[right])


class SignatureTree:
    """Set ``i`` has ``sizes[i]`` tokens, of which another set may hold ``tokens[bounds[i]:bounds[i + 1]]``.

    ``reaches[i]`` is the largest overlap worth looking for. Leaves are ordered by their least token, which is a
    min-hash, so that similar sets share ancestors and keep those bitmaps sparse.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        sizes: np.ndarray,
        reaches: np.ndarray,
    ):
        self._order = np.lexsort((sizes, np.minimum.reduceat(tokens, bounds[:-1])))
        _, codes, holders = np.unique(tokens, return_inverse=True, return_counts=True)
        is_shared = (holders > 1)[codes]
        numbers = np.cumsum(holders > 1) - 1
        self._tokens = numbers[codes[is_shared]]
        self._bounds = lengths_to_offsets(is_shared)[bounds]
        self._sizes = sizes

        width = min(MAX_BITMAP_BITS, 64 * (max(numbers[-1], 0) // 64 + 1))
        bits = (self._tokens % width).astype(np.uint64)
        bitmaps = np.zeros((len(sizes), width // 64), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (offsets_to_segment_ids(self._bounds), bits // 64),
            np.uint64(1) << bits % 64,
        )
        hidden = np.diff(self._bounds) - _popcount_rows(bitmaps)
        self._levels = [
            Level(
                1,
                *(values[self._order] for values in (bitmaps, hidden, sizes, reaches))
            )
        ]
        while len(self._levels[-1]) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidates(
        self, threshold: Fraction, classes: np.ndarray | None = None
    ) -> Iterator[tuple[int, int]]:
        """Walk the tree against itself, depth first, and yield the pairs of sets that no node pair ruled out.

        With ``classes``, which may change between steps, node pairs within one class are skipped as well.
        """
        left_child, right_child = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
        stack = [(len(self._levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            height, left, right = stack.pop()
            level = self._levels[height]
            if classes is not None:
                apart = ~level.united(left, right, classes[self._order])
                left, right = left[apart], right[apart]
            possible = level.may_link(left, right, threshold)
            left, right = left[possible], right[possible]
            if height == 0:
                yield from zip(
                    self._order[left[left < right]].tolist(),
                    self._order[right[left < right]].tolist(),
                )
                continue
            left = (FANOUT * left[:, None] + left_child).ravel()
            right = (FANOUT * right[:, None] + right_child).ravel()
            children = np.flatnonzero(
                (left <= right) & (right < len(self._levels[height - 1]))
            )
            for first in range(0, len(children), _PAIRS_PER_STEP):
                step = children[first : first + _PAIRS_PER_STEP]
                stack.append((height - 1, left[step], right[step]))

    def _overlap(self, *pair: int) -> int:
        tokens = [
            self._tokens[self._bounds[member] : self._bounds[member + 1]]
            for member in pair
        ]
        return len(np.intersect1d(*tokens, assume_unique=True))

    def links(
        self, threshold: Fraction, classes: np.ndarray | None = None
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(i, j, overlap)`` for each pair of sets whose Jaccard similarity reaches ``threshold``.

        Given the ``classes`` that the sets are known to be in, yield only links that unite two classes. The
        components are the same, but a crowd of near copies then takes one comparison per member, not per pair.
        """
        classes = None if classes is None else classes.copy()
        for left, right in self.candidates(threshold, classes):
            if classes is not None and classes[left] == classes[right]:
                continue
            overlap = self._overlap(left, right)
            if meets_jaccard_threshold(
                overlap, self._sizes[left] + self._sizes[right], threshold
            ):
                if classes is not None:
                    classes[classes == classes[right]] = classes[left]
                yield left, right, overlap
