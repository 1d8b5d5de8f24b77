"""Best-fit decreasing bin packing, computed from a histogram of chunk lengths.

Chunks of the same length are interchangeable, as are sequences that were filled identically. Placing chunks in runs
gives exactly the same packing as placing them individually, in a number of steps that depends only on the capacity.
The segment tree over remaining capacity follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections import defaultdict
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """The placement of the chunks of a given ``length`` with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences from ``first_sequence`` each receive ``per_sequence`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_placement_runs(
    counts_by_length: dict[int, int], capacity: int
) -> list[PlacementRun]:
    """Assign each chunk, longest first, to the fullest sequence that can still hold it.

    Each length splits at most two sequence ranges, and every other run more than halves its range's free space. There
    are therefore fewer than ``2 * capacity * (log2(capacity) + 2)`` runs, regardless of the number of chunks.
    """
    sequences = _OpenSequences(capacity)
    sequences.add(capacity, range(sum(counts_by_length.values())))
    runs = []
    for length, count in sorted(counts_by_length.items(), reverse=True):
        placed = 0
        while placed < count:
            free, candidates = sequences.take_tightest(length)
            # The best-fit sequence remains the best fit as long as it can hold another chunk of this length.
            per_seq = min(free // length, count - placed)
            filled = candidates[: (count - placed) // per_seq]
            runs.append(
                PlacementRun(
                    length,
                    placed,
                    placed + per_seq * len(filled),
                    filled.start,
                    per_seq,
                    capacity - free,
                )
            )
            sequences.add(free - per_seq * length, filled)
            sequences.add(free, candidates[len(filled) :])
            placed = runs[-1].end_rank
    return runs


class _OpenSequences:
    """Ranges of sequence ids grouped by free space, indexed by a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._by_room[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequences = self._by_room[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )
