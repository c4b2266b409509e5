"""Bin packing of one shard's lengths using bin completion, a branch-and-bound search (Korf, 2002).

Best-fit decreasing gives the initial solution. The search then fills one bin at a time, starting with the
largest remaining item and branching over its undominated completions, fullest first. A branch is pruned once it
wastes more capacity than a better solution could. Best fit then completes it as a candidate for the incumbent.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

Bins = list[list[int]]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Assign each length, in descending order, to the fullest bin with enough remaining capacity."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(open_bins, (length, 0))
        free_space, bin_index = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from the total length plus unavoidable waste in bins with large items."""
    sorted_lengths = sorted(lengths)
    waste = carryover = used_count = 0
    for length in reversed(
        sorted_lengths[bisect_right(sorted_lengths, capacity // 2) :]
    ):
        free_space = capacity - length
        fit_count = bisect_right(sorted_lengths, free_space)
        carryover = carryover + sum(sorted_lengths[used_count:fit_count])
        used_count = fit_count
        waste = waste + max(0, free_space - carryover)
        carryover = max(0, carryover - free_space)
    return -(-(sum(sorted_lengths) + waste) // capacity)


def solve_bin_packing(lengths: Sequence[int], capacity: int, steps: int) -> Bins:
    """Pack positive lengths into the fewest bins, or return the best solution found within the `steps` budget."""
    best, lower_bound, total_length = (
        best_fit_decreasing(lengths, capacity),
        bin_count_lower_bound(lengths, capacity),
        sum(lengths),
    )
    state = _SearchState(lengths, steps)
    current_bins: Bins = []
    waste, max_depth = 0, 0

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_length - waste

    def generate_branches() -> Iterator[list[int]]:
        largest = state.sizes[-1]
        free_space = capacity - largest
        slack = max(0, capacity - state.total)
        state.add(largest, -1)
        while slack <= min(free_space, get_waste_budget()) and state.steps > 0:
            for completion in state.fillings(free_space - slack, largest):
                if not state.dominates(completion, slack):
                    yield [largest, *completion]
            slack += 1
        state.add(largest, 1)

    branch_stack = [generate_branches()] if len(best) > lower_bound else []
    while branch_stack and len(best) > lower_bound:
        next_bin = next(branch_stack[-1], None)
        if next_bin:
            current_bins.append(next_bin)
            waste += capacity - sum(next_bin)
            branch_stack.append(generate_branches() if state.total else iter(()))
            continue
        if len(current_bins) > max_depth or not state.total:
            max_depth = max(max_depth, len(current_bins))
            remaining_lengths = list(state.counts.elements())
            state.steps -= len(remaining_lengths)
            best = min(
                best,
                current_bins + best_fit_decreasing(remaining_lengths, capacity),
                key=len,
            )
        branch_stack.pop()
        if current_bins:
            waste -= capacity - sum(current_bins.pop())
    return best


class _SearchState:
    """The unassigned lengths and the remaining search step budget."""

    def __init__(self, lengths: Sequence[int], steps: int):
        self.counts = Counter(lengths)
        self.sizes = sorted(self.counts)
        self.total = sum(lengths)
        self.steps = steps

    def add(self, size: int, count: int) -> None:
        if not self.counts[size]:
            insort(self.sizes, size)
        self.counts[size] += count
        self.total += size * count
        if not self.counts[size]:
            del self.sizes[bisect_left(self.sizes, size)], self.counts[size]

    def fillings(self, target_sum: int, max_size: int) -> Iterator[list[int]]:
        """Yield each multiset of lengths up to `max_size` summing to `target_sum`, reserving it until resumed."""
        self.steps -= 1
        if not target_sum:
            yield []
        index = bisect_right(self.sizes, min(target_sum, max_size))
        while index and self.steps > 0:
            index, self.steps = index - 1, self.steps - 1
            size = self.sizes[index]
            for count in range(min(self.counts[size], target_sum // size), 0, -1):
                remainder = target_sum - size * count
                if remainder == 0 or (index and remainder >= self.sizes[0]):
                    self.add(size, -count)
                    for rest in self.fillings(remainder, size - 1):
                        yield [size] * count + rest
                    self.add(size, count)

    def dominates(self, completion: Sequence[int], slack: int) -> bool:
        """Check whether one unassigned length could extend or replace part of `completion` with no worse result."""
        subset_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= subset_sums << size
            subset_sums |= subset_sums << size | 1 << size
        candidate_count = bisect_right(self.sizes, sum(completion) + slack)
        # A completion that dominates a full bin is also full. It has larger items, so it was already explored.
        slack_mask = (1 << slack) - 1
        shifted_sums = (subset_sums | 1) << slack
        return any(
            multi_item_sums >> size & 1 or shifted_sums >> size & slack_mask
            for size in self.sizes[:candidate_count]
        )
