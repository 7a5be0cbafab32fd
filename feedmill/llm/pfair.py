"""Proportionate-fair scheduling (Baruah et al., 1996), computed in independent slot ranges.

A schedule is a sequence of slots, each holding one block from one queue. Block j (zero-based) of a
queue with weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w).
Scheduling released blocks earliest-deadline-first meets all deadlines, so after any t slots each
queue has been served more than w * t - 1 and fewer than w * t + 1 blocks. The scheduler uses only
integer arithmetic.

A range can be computed without simulating earlier ranges. The backlog size at a slot follows from
the surplus (releases minus slots), regardless of which blocks were chosen. The backlog holds the
blocks with the latest deadlines, provided it has been large enough for them since their release.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import accumulate
from math import gcd, lcm
from typing import NamedTuple


class ScheduledBlock(NamedTuple):
    """The release time, deadline and assigned slot of one block in a queue."""

    queue: int
    block: int
    release: int
    deadline: int
    slot: int


class RangeSummary(NamedTuple):
    """A queue's state at the end of a range.

    `released` is its cumulative count of released blocks. `since_release` is the minimum surplus in
    the range since its latest release, and `lowest` is the minimum over the whole range.
    """

    released: int
    since_release: int
    lowest: int


def slot_quotas(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers proportional to `weights`. The float nearest to a simple
    fraction, such as 1/3, is treated as exactly that fraction."""

    def to_fraction(weight: float) -> Fraction:
        approximation = Fraction(weight).limit_denominator()
        return approximation if float(approximation) == weight else Fraction(weight)

    ratios = list(map(to_fraction, weights))
    scale = lcm(*(ratio.denominator for ratio in ratios))
    quotas = [int(ratio * scale) for ratio in ratios]
    divisor = gcd(*quotas) or 1
    return [quota // divisor for quota in quotas]


class Schedule:
    """A schedule of `supply[queue]` blocks per queue, in `parts` ranges of similar block count.

    Queues with a zero quota are skipped. Deadline ties go to the lowest queue index. A slot is idle
    if no block is ready.
    """

    def __init__(self, quotas: Sequence[int], supply: Sequence[int], parts: int = 1):
        self._supply = [count if quota else 0 for count, quota in zip(supply, quotas)]
        self._quotas = quotas
        self._total = sum(quotas) or 1
        self._parts = parts

    def marks(self, range_index: int) -> list[RangeSummary]:
        """Return each queue's `RangeSummary` for the range preceding `range_index`."""
        start = self._start(max(range_index - 1, 0))
        end = self._start(range_index)
        released_at_start = self._released(start)
        released_at_end = self._released(end)
        block_ranges = enumerate(map(range, released_at_start, released_at_end))
        releases = sorted(
            self._release(queue, block)
            for queue, blocks in block_ranges
            for block in blocks
        )
        surplus = [
            count - slot
            for count, slot in enumerate([*releases, end], sum(released_at_start))
        ]
        suffix_min = list(accumulate(reversed(surplus), min))[::-1]
        return [
            RangeSummary(
                count,
                suffix_min[bisect_right(releases, self._release(queue, count - 1))],
                suffix_min[0],
            )
            for queue, count in enumerate(released_at_end)
        ]

    def turns(
        self, range_index: int = 0, backlog_limits: Sequence[int] = ()
    ) -> Iterator[ScheduledBlock]:
        """Yield the blocks scheduled in range `range_index`, in slot order.

        A queue's backlog limit comes from its summaries so far: the minimum `since_release` among
        those with the latest `released` count, minus the minimum `lowest` among all of them.
        """
        slot, end, ready = self._start(range_index), self._start(range_index + 1), []
        pending = [
            (self._release(queue, block), queue, block)
            for queue, block in enumerate(self._served(slot, backlog_limits))
            if block < self._supply[queue]
        ]
        heapify(pending)
        while (pending or ready) and (
            slot := slot if ready else max(slot, pending[0][0])
        ) < end:
            while pending and pending[0][0] <= slot:
                release, queue, block = heappop(pending)
                heappush(ready, (self._deadline(queue, block), queue, block, release))
            deadline, queue, block, release = heappop(ready)
            yield ScheduledBlock(queue, block, release, deadline, slot)
            if block + 1 < self._supply[queue]:
                heappush(pending, (self._release(queue, block + 1), queue, block + 1))
            slot += 1

    def _served(self, slot: int, backlog_limits: Sequence[int]) -> list[int]:
        """Count the blocks served per queue before `slot`. Only a queue's most recently released
        block can still be in the backlog."""
        served, backlog = self._released(slot), []
        latest_blocks = (
            (queue, count - 1) for queue, count in enumerate(served) if count
        )
        for queue, block in sorted(
            latest_blocks, key=lambda pair: self._release(*pair)
        ):
            heappush(backlog, (self._deadline(queue, block), queue))
            if len(backlog) > backlog_limits[queue]:
                heappop(backlog)
        for _, queue in backlog:
            served[queue] -= 1
        return served

    def _start(self, range_index: int) -> int:
        """Binary-search for the first slot by which the blocks of all earlier ranges are due."""
        target_count = sum(self._supply) * range_index // self._parts
        queues = [*zip(self._supply, self._quotas)]
        final_deadlines = (
            self._deadline(queue, count - 1)
            for queue, count in enumerate(self._supply)
            if count
        )
        low, high = 0, max(final_deadlines, default=0)
        while low < high:
            mid = (low + high) // 2
            due_count = sum(
                min(count, quota * mid // self._total) for count, quota in queues
            )
            low, high = (low, mid) if due_count >= target_count else (mid + 1, high)
        return low

    def _released(self, slot: int) -> list[int]:
        uncapped_counts = (-(-quota * slot // self._total) for quota in self._quotas)
        return list(map(min, self._supply, uncapped_counts))

    def _release(self, queue: int, block: int) -> int:
        return block * self._total // (self._quotas[queue] or 1)

    def _deadline(self, queue: int, block: int) -> int:
        return -(-(block + 1) * self._total // self._quotas[queue])
