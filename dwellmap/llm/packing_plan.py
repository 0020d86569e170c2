"""Plan sequence packing using only a histogram of chunk lengths.

A configuration is a multiset of lengths that fits into one sequence. The configuration linear
program (Gilmore and Gomory, 1961) chooses a usage count for each, minimizing the number of
sequences while covering the demand for every length. Its size depends only on the capacity, not on
the corpus.

The LP is solved with multiplicative weights. Each length has a dual price, which increases while
its demand is unmet. Each configuration's usage increases while its total value exceeds its cost of
one sequence. New configurations come from solving a knapsack problem over the prices (column
generation). The usage counts are then rounded, and the remaining chunks are packed with best-fit
decreasing.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

Configuration = tuple[int, ...]

PRICING_ROUNDS = 60
UPDATES_PER_PRICING = 100

# Each round, usage becomes more sensitive to prices and price steps shrink, keeping both stable.
_SHARPNESS = np.geomspace(10, 300, PRICING_ROUNDS)
_FEEDBACK = 0.1
_AVERAGED_PRICINGS = 8
_ENTRY_SHARE = 1e-3
_POOL_ENTRY_SHARE = 1e-9


@dataclass(frozen=True)
class _POOL_EXIT_SHARE:
    """A packing plan: sequence counts per configuration, and a lower bound on the optimal total."""

    uses: dict[Configuration, int]
    lower_bound: int

    @property
    def sequences(self) -> int:
        """The number of sequences."""
        return sum(self.uses.values())


def plan_packing(histogram: np.ndarray) -> _POOL_EXIT_SHARE:
    """Pack exactly ``histogram[n]`` chunks of each length n; the last index is the capacity."""
    capacity = len(histogram) - 1
    full_sequences = Counter({(capacity,): int(histogram[capacity])})
    demand = np.append(histogram[:capacity], 0)
    if not demand.any():
        return _POOL_EXIT_SHARE(dict(+full_sequences), full_sequences.total())
    fractional, lower_bound = solve_relaxation(demand)
    rounded = min(_generate_rounded_solutions(fractional, demand), key=Counter.total)
    return _POOL_EXIT_SHARE(
        dict(full_sequences + rounded),
        full_sequences.total() + math.ceil(lower_bound * (1 - 1e-12)),
    )


def best_configurations(prices: np.ndarray) -> tuple[list[Configuration], float]:
    """Return the highest-value configuration containing each priced length, and the best value."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    best_items = [()]
    for size in range(1, capacity + 1):
        candidates = best_values[:size] + prices[size:0:-1]
        remainder = int(candidates.argmax())
        best_values[size] = candidates[remainder]
        best_items.append(
            (*best_items[remainder], size - remainder)
            if prices[size - remainder]
            else best_items[remainder]
        )
    configurations = [
        (length, *best_items[capacity - length])
        for length in np.flatnonzero(prices).tolist()
    ]
    return [tuple(sorted(lengths, reverse=True)) for lengths in configurations], float(
        best_values[capacity]
    )


class _ConfigurationPool:
    """A sparse matrix counting the occurrences of each length in each configuration."""

    def __init__(self, configurations: list[Configuration], demand: np.ndarray) -> None:
        config_ids = np.repeat(
            np.arange(len(configurations)), [len(config) for config in configurations]
        )
        lengths = np.fromiter(
            (length for config in configurations for length in config), np.int64
        )
        flat_indices, self._copies = np.unique(
            config_ids * len(demand) + lengths, return_counts=True
        )
        self._owners, self._lengths = np.divmod(flat_indices, len(demand))
        self._size = len(demand)
        row_starts = np.searchsorted(self._owners, np.arange(len(configurations)))
        self.most_uses = np.minimum.reduceat(
            demand[self._lengths] / self._copies, row_starts
        )

    def coverage(self, usage: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._lengths, usage[self._owners] * self._copies, self._size
        )

    def worth(self, prices: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners, prices[self._lengths] * self._copies)


def solve_relaxation(demand: np.ndarray) -> tuple[dict[Configuration, float], float]:
    """Return fractional usage counts averaged over the final rounds, and the dual lower bound."""
    capacity = len(demand) - 1
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    # Always include single-length configurations so that every length can be covered in any round.
    uniform_configs = [
        (length,) * (capacity // length) for length in np.flatnonzero(demand).tolist()
    ]
    active_usage: dict[Configuration, float] = {}
    mean_usage: Counter = Counter()
    lower_bound = 0.0
    for round_idx, sharpness in enumerate(_SHARPNESS):
        candidates, max_value = best_configurations(prices)
        lower_bound = max(lower_bound, float(demand @ prices) / max_value)
        configurations = list(
            dict.fromkeys([*active_usage, *candidates, *uniform_configs])
        )
        pool = _ConfigurationPool(configurations, demand)
        usage, usage_sum = pool.most_uses * _ENTRY_SHARE, np.zeros(len(configurations))
        usage[: len(active_usage)] = list(active_usage.values())
        min_usage = pool.most_uses * _POOL_ENTRY_SHARE
        max_usage = pool.most_uses * 2
        for _ in range(UPDATES_PER_PRICING):
            shortage = np.log(
                (demand + _POOL_ENTRY_SHARE)
                / (pool.coverage(usage) + _POOL_ENTRY_SHARE)
            )
            prices *= np.exp(np.clip(shortage, -1, 1) * _FEEDBACK / sharpness)
            values = pool.worth(prices)
            # The second term reacts to unmet demand immediately, which damps price oscillations.
            gain = sharpness * np.log(values) + pool.worth(prices * shortage) / values
            usage = np.clip(usage * np.exp(np.clip(gain, -5, 5)), min_usage, max_usage)
            usage_sum += usage
        active_indices = np.flatnonzero(usage > min_usage).tolist()
        active_usage = {configurations[idx]: usage[idx] for idx in active_indices}
        if round_idx >= PRICING_ROUNDS - _AVERAGED_PRICINGS:
            contributions = usage_sum / (UPDATES_PER_PRICING * _AVERAGED_PRICINGS)
            mean_usage.update(dict(zip(configurations, contributions.tolist())))
    return dict(mean_usage), lower_bound


def _generate_rounded_solutions(
    fractional: dict[Configuration, float], demand: np.ndarray
) -> Iterator[Counter]:
    """Yield integer solutions by flooring all counts, then rounding up at decreasing thresholds."""
    remaining, allocated = demand.tolist(), Counter()

    def allocate(configuration: Configuration, count: int) -> None:
        count = min(
            count,
            *(remaining[length] // n for length, n in Counter(configuration).items())
        )
        allocated[configuration] += count
        for length in configuration:
            remaining[length] -= count

    for configuration in sorted(fractional, key=sum, reverse=True):
        if fractional[configuration] >= 1:
            allocate(configuration, int(fractional[configuration]))
    by_fraction = sorted(fractional, key=lambda config: fractional[config] % 1)
    for threshold in (0.9, 0.7, 0.5, 0.3, 0.1, 0.01):
        while by_fraction and fractional[by_fraction[-1]] % 1 >= threshold:
            allocate(by_fraction.pop(), 1)
        yield best_fit_decreasing(remaining, +allocated)


def best_fit_decreasing(histogram: list[int], initial_packing: Counter) -> Counter:
    """Add each chunk, longest first, to the fullest sequence it fits in, or to a new sequence.

    Identical sequences are filled as a group, so the runtime does not depend on the counts.
    """
    capacity = len(histogram) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, count)
        for lengths, count in initial_packing.items()
    )
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            idx = bisect_left(groups, (length,))
            is_new = idx == len(groups)
            free_space, lengths, count = (
                (capacity, (), remaining) if is_new else groups.pop(idx)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < count and not is_new:
                insort(groups, (free_space, lengths, count - num_filled))
            remaining -= per_sequence * num_filled
    packed: Counter = Counter()
    for _, lengths, count in groups:
        packed[tuple(sorted(lengths, reverse=True))] += count
    return packed
