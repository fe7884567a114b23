"""Bin packing for a single pool of item lengths, using a bounded search to minimize the bin count.

Best fit decreasing provides the initial incumbent. Bin completion (Korf, "An improved algorithm for optimal bin
packing", 2003) then searches for packings with fewer bins: it opens a bin with the largest remaining item, branches
over its undominated completions, and prunes a branch once its waste exceeds what a packing with one fewer bin allows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

# Backtracking is only effective in shallow trees, so a pool's candidate bins are searched in groups of about this size.
GROUP_BINS = 192
# Search budget in steps per bin. Once it is exhausted, the search keeps the incumbent.
STEPS_PER_BIN = 12
# Trying the fullest bins first uses up small items early, so later searches try a two-item bin first if it
# wastes at most this fraction of the capacity.
TOLERANCES = (0, 0.002, 0.008, 0.03, 0.1, 0.2)

Bin = list[int]


def pack_bins(
    lengths: Sequence[int], capacity: int, steps_per_bin: int = STEPS_PER_BIN
) -> list[Bin]:
    """Pack items with lengths from 1 to `capacity`, never using more bins than best fit decreasing."""
    final_bins, candidate_bins = [], []
    for items in best_fit_decreasing(lengths, capacity):
        # A bin filled exactly by one or two items dominates any other placement of those items.
        (
            final_bins if len(items) <= 2 and sum(items) == capacity else candidate_bins
        ).append(items)
    spare_bins = (
        len(candidate_bins) * capacity - sum(map(sum, candidate_bins))
    ) // capacity
    num_groups = max(1, min(len(candidate_bins) // GROUP_BINS, spare_bins // 2))
    for group in range(num_groups):
        final_bins += _improve_packing(
            candidate_bins[group::num_groups], capacity, steps_per_bin
        )
    return final_bins


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that can hold it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def bin_count_lower_bound(length_counts: Counter[int], capacity: int) -> int:
    """Return the wasted-space lower bound on the number of bins.

    In a bin whose largest item exceeds half the capacity, any space that smaller items cannot fill is wasted.
    """
    small_lengths = sorted(
        (length for length in length_counts if 2 * length <= capacity), reverse=True
    )
    waste = carry = 0
    for length in sorted(
        (length for length in length_counts if 2 * length > capacity), reverse=True
    ):
        while small_lengths and small_lengths[-1] <= capacity - length:
            carry += small_lengths[-1] * length_counts[small_lengths.pop()]
        carry -= (capacity - length) * length_counts[length]
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(length_counts.elements()) + waste) // capacity)


def _improve_packing(
    incumbent: list[Bin], capacity: int, steps_per_bin: int
) -> list[Bin]:
    length_counts = Counter(length for items in incumbent for length in items)
    lower_bound = bin_count_lower_bound(length_counts, capacity)
    for tolerance in TOLERANCES:
        remaining_steps = steps_per_bin * max(len(incumbent), GROUP_BINS)
        while len(incumbent) > lower_bound:
            search = _BinCompletionSearch(
                length_counts, capacity, int(tolerance * capacity), remaining_steps
            )
            improved = search.packing(len(incumbent) - 1)
            if improved is None:
                break
            incumbent, remaining_steps = improved, search.steps
    return incumbent


class _BinCompletionSearch:
    """A single depth-first search. `stock` counts the items, by length, that are unpacked in the current branch."""

    def __init__(
        self,
        length_counts: Counter[int],
        capacity: int,
        max_pair_waste: int,
        max_steps: int,
    ) -> None:
        self.stock = dict(length_counts)
        self.capacity = capacity
        self.tolerated = max_pair_waste
        self.steps = max_steps
        self.lengths = sorted(length_counts)

    def packing(self, max_bins: int) -> list[Bin] | None:
        """Return a packing with at most `max_bins` bins, or None if none exists or the step budget is exhausted."""
        slack = max_bins * self.capacity - sum(
            length * count for length, count in self.stock.items()
        )
        bins: list[Bin] = []
        stack = [self._completions(slack)]
        while stack and self.steps > 0:
            items = next(stack[-1], None)
            if items is not None:
                bins.append(items)
                slack -= self.capacity - sum(items)
                if not self.lengths:
                    return bins
                stack.append(self._completions(slack))
            else:
                stack.pop()
                if bins:
                    slack += self.capacity - sum(bins.pop())
        return None

    def _completions(self, slack: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item and waste at most `slack`, generally fullest first.

        The items of a yielded bin stay removed from `stock` until the generator resumes.
        """
        largest = self.lengths[-1]
        free_space = self.capacity - largest
        self._take(largest)
        candidates = self.lengths[: bisect_right(self.lengths, free_space)]
        pair_length = (
            candidates[-1]
            if candidates and free_space - candidates[-1] <= min(slack, self.tolerated)
            else None
        )
        if pair_length:
            self._take(pair_length)
            if not self._is_dominated([pair_length], free_space - pair_length):
                yield [largest, pair_length]
            self._put_back(pair_length)
        reachable = self._reachable_sums(candidates, free_space)
        sum_bitset = reachable[-1]
        while (
            sum_bitset and free_space - (total := sum_bitset.bit_length() - 1) <= slack
        ):
            sum_bitset ^= 1 << total
            for subset in self._fillings(total, candidates, len(candidates), reachable):
                if subset != [pair_length] and not self._is_dominated(
                    subset, free_space - total
                ):
                    yield [largest, *subset]
        self._put_back(largest)

    def _reachable_sums(self, lengths: list[int], max_sum: int) -> list[int]:
        """Return bitsets where entry i marks the subset sums up to `max_sum` reachable with the first i lengths."""
        bitsets, mask = [1], (2 << max_sum) - 1
        for length in lengths:
            bitset = bitsets[-1]
            for _ in range(min(self.stock[length], max_sum // length)):
                bitset |= bitset << length
            bitsets.append(bitset & mask)
        return bitsets

    def _fillings(
        self, total: int, lengths: list[int], num_lengths: int, reachable: list[int]
    ) -> Iterator[Bin]:
        """Yield the item subsets that sum to `total` using the first `num_lengths` lengths, largest items first."""
        if not total:
            yield []
            return
        for index in reversed(range(min(num_lengths, bisect_right(lengths, total)))):
            if self.steps <= 0 or not reachable[index + 1] >> total & 1:
                return
            length = lengths[index]
            for count in range(min(self.stock[length], total // length), 0, -1):
                if reachable[index] >> (total - count * length) & 1:
                    self._take(length, count)
                    for rest in self._fillings(
                        total - count * length, lengths, index, reachable
                    ):
                        yield [length] * count + rest
                    self._put_back(length, count)

    def _is_dominated(self, subset: Bin, free_space: int) -> bool:
        """Return whether an unpacked item could be added, or replace a smaller item or several no larger in total."""
        multi_item_sums: set[int] = set()
        for index, length in enumerate(subset):
            multi_item_sums |= {
                total + length for total in multi_item_sums.union(subset[:index])
            }
        swap_ranges = [
            (1, free_space),
            *((item + 1, item + free_space) for item in subset),
            *((sum_, sum_ + free_space) for sum_ in multi_item_sums),
        ]
        return any(
            bisect_left(self.lengths, low) < bisect_right(self.lengths, high)
            for low, high in swap_ranges
        )

    def _take(self, length: int, count: int = 1) -> None:
        self.steps -= 1
        self.stock[length] -= count
        if not self.stock[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def _put_back(self, length: int, count: int = 1) -> None:
        if not self.stock[length]:
            insort(self.lengths, length)
        self.stock[length] += count
