"""Plan which chunk lengths to pack into each sequence, given a histogram of chunk lengths.

There are at most ``capacity`` distinct lengths, and each pattern is repeated as often as the counts allow, so runtime
and plan size scale with the capacity rather than the corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from math import comb

import numpy as np

# The chunk lengths in one sequence, in order.
Pattern = tuple[int, ...]
MAX_COMBINED = 3


def plan_patterns(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return packing patterns that cover ``counts`` exactly, each with the number of sequences that use it.

    Each sequence starts with the longest remaining chunk and is completed by up to three chunks that fill its gap
    exactly. If there are none, the longest chunk that fits is added and the search repeats on the smaller gap.
    Chunks from sequences that can't be filled exactly are set aside and packed by best fit at the end.
    """
    inventory = ChunkInventory(counts, capacity)
    exact_patterns = []
    leftover_counts = Counter()
    while longest := inventory.longest(capacity, Counter()):
        selected, gap = Counter([longest]), capacity - longest
        while gap and (longest_fit := inventory.longest(gap, selected)):
            fill_lengths = inventory.complement(gap, selected) or (longest_fit,)
            selected.update(fill_lengths)
            gap -= sum(fill_lengths)
        repeats = inventory.take(selected)
        if gap:
            leftover_counts.update(
                {length: repeats * count for length, count in selected.items()}
            )
        else:
            exact_patterns.append(
                (tuple(sorted(selected.elements(), reverse=True)), repeats)
            )
    return exact_patterns + best_fit(leftover_counts, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Pack chunks using best-fit decreasing. Sequences with the same pattern are updated in bulk."""
    by_gap: dict[int, list[tuple[Pattern, int]]] = defaultdict(
        list, {capacity: [((), sum(counts.values()))]}
    )
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = next(gap for gap in range(length, capacity + 1) if by_gap.get(gap))
            pattern, repeats = by_gap[gap].pop()
            chunks_per_sequence = min(gap // length, remaining)
            sequences_used = min(repeats, remaining // chunks_per_sequence)
            by_gap[gap - chunks_per_sequence * length].append(
                (pattern + (length,) * chunks_per_sequence, sequences_used)
            )
            if sequences_used < repeats:
                by_gap[gap].append((pattern, repeats - sequences_used))
            remaining -= sequences_used * chunks_per_sequence
    return [
        (pattern, repeats)
        for entries in by_gap.values()
        for pattern, repeats in entries
        if pattern
    ]


class ChunkInventory:
    """Counts of unpacked chunks by length, with an index of the sums those lengths can form.

    ``_ways[n, total]`` counts the ordered selections of ``n`` available lengths that sum to ``total``. A single
    lookup shows whether a gap can be filled, and lets the search skip combinations that cannot reach the sum.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(counts)] = list(counts.values())
        self._ways = np.zeros((MAX_COMBINED + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(self._counts):
            self._reindex(int(length), 1)

    def longest(self, max_length: int, selected: Counter) -> int:
        """Return the longest available length up to ``max_length``, excluding ``selected`` chunks, or 0 if none."""
        lengths = np.flatnonzero(self._counts[: max_length + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self._counts[length] > selected[length]
            ),
            0,
        )

    def complement(self, gap: int, selected: Counter) -> Pattern | None:
        """Return the fewest available lengths that sum to ``gap``, excluding ``selected`` chunks, or ``None``."""
        for size in range(1, MAX_COMBINED + 1):
            for lengths in self._combinations(size, gap, gap):
                if all(
                    self._counts[length] >= selected[length] + lengths.count(length)
                    for length in lengths
                ):
                    return lengths
        return None

    def take(self, selected: Counter) -> int:
        """Remove the ``selected`` chunks as many times as the inventory allows, and return the number of repeats."""
        repeats = min(
            int(self._counts[length]) // count for length, count in selected.items()
        )
        for length, count in selected.items():
            self._counts[length] -= repeats * count
            if not self._counts[length]:
                self._reindex(length, -1)
        return repeats

    def _combinations(
        self, size: int, total: int, max_length: int
    ) -> Iterator[Pattern]:
        """Yield descending tuples of ``size`` lengths, each at most ``max_length``, that sum to ``total``.

        Balanced combinations come first, which saves short chunks for small gaps.
        """
        if not size:
            yield ()
        elif self._ways[size, total]:
            candidates = np.arange(-(-total // size), min(total, max_length) + 1)
            for first in candidates[
                self._ways[1, candidates] * self._ways[size - 1, total - candidates] > 0
            ].tolist():
                yield from (
                    (first, *rest)
                    for rest in self._combinations(size - 1, total - first, first)
                )

    def _reindex(self, length: int, sign: int) -> None:
        """Add or remove a length in the index. Rows are powers of one polynomial, so the binomial theorem applies."""
        for size in range(MAX_COMBINED, 0, -1):
            for k in range(1, size + 1):
                shifted = self._ways[size, k * length :]
                shifted += (
                    comb(size, k) * sign**k * self._ways[size - k, : len(shifted)]
                )
