"""Plan the bin packing of pieces into sequences using only a histogram of piece lengths.

Each packing decision is applied to as many sequences as the counts allow, so time and memory depend
on the sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMBINATION_SIZE = 3


class PackingPattern(NamedTuple):
    """A layout repeated `sequences` times: `runs` of `(length, count)`, then `gap` unused tokens."""

    gap: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


class SumIndex:
    """Subset-sum index over combinations of up to three available pieces.

    `_ways[k, total]` counts the combinations of k pieces that sum to `total`, considering at most
    three pieces of each length. The table is indexed directly by total, so checking for an exact
    complement takes constant time.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.available = Counter()
        self._ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add `count` pieces of the given length, or remove pieces if `count` is negative."""
        old_count = min(self.available[length], _MAX_COMBINATION_SIZE)
        self.available[length] += count
        new_count = min(self.available[length], _MAX_COMBINATION_SIZE)
        for _ in range(new_count - old_count):
            for size in range(_MAX_COMBINATION_SIZE, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(old_count - new_count):
            for size in range(1, _MAX_COMBINATION_SIZE + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def take_complement(self, gap: int) -> list[int]:
        """Remove the fewest pieces that fill `gap` exactly and return their lengths, or return an
        empty list if no combination of up to three does."""
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._take(int(sizes[0]), gap) if len(sizes) else []

    def _take(self, size: int, total: int) -> list[int]:
        """Remove `size` pieces that sum to `total`, preferring the most even split so that short
        pieces remain available for small gaps."""
        if size == 0:
            return []
        candidates = np.flatnonzero(
            self._ways[1, : total + 1] * self._ways[size - 1, total::-1]
        )
        for length in candidates[candidates * size >= total].tolist():
            self.add(length, -1)
            if self._ways[size - 1, total - length]:
                return [length, *self._take(size - 1, total - length)]
            self.add(length, 1)
        raise AssertionError(f"the index promised {size} pieces with a sum of {total}")


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use `counts[length]` pieces of each length.

    Uses best-fit decreasing: the longest remaining piece goes into the fullest sequence it fits in,
    or into a new one. If the index has an exact complement for the remaining gap, that closes the
    sequence. Otherwise the sequence stays open for shorter pieces.
    """
    index = SumIndex(counts, capacity)
    closed_patterns = []
    open_patterns = []
    for length in sorted(counts, reverse=True):
        while index.available[length]:
            best_fit = bisect_left(open_patterns, (length,))
            is_new = best_fit == len(open_patterns)
            pattern = (
                PackingPattern(capacity, (), index.available[length])
                if is_new
                else open_patterns.pop(best_fit)
            )
            extended = _extend_pattern(pattern, length, index)
            if not is_new and extended.sequences < pattern.sequences:
                insort(
                    open_patterns,
                    pattern._replace(sequences=pattern.sequences - extended.sequences),
                )
            if extended.gap:
                insort(open_patterns, extended)
            else:
                closed_patterns.append(extended)
    return closed_patterns + open_patterns


def _extend_pattern(
    pattern: PackingPattern, length: int, index: SumIndex
) -> PackingPattern:
    """Add pieces of `length` to as many sequences as possible, stopping at an exact complement."""
    gap, used_counts = pattern.gap, Counter()
    while gap >= length and index.available[length]:
        index.add(length, -1)
        added_lengths = [length, *index.take_complement(gap - length)]
        used_counts.update(added_lengths)
        gap -= sum(added_lengths)
    max_repeats = min(
        index.available[piece_length] // count
        for piece_length, count in used_counts.items()
    )
    extra_sequences = min(pattern.sequences - 1, max_repeats)
    for piece_length, count in used_counts.items():
        index.add(piece_length, -count * extra_sequences)
    return PackingPattern(
        gap, (*pattern.runs, *used_counts.items()), extra_sequences + 1
    )
