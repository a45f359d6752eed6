"""Bin packing on a length histogram, using the Gilmore-Gomory configuration linear program (LP).

A *configuration* is a multiset of lengths that fits in one sequence. The LP minimises the fractional number
of configurations needed to cover the demand for every length. Time and memory depend only on the
sequence capacity, not on the number of items.

The solver starts from the better of a greedy cover and best-fit decreasing. It then runs simplex with column
generation by knapsack pricing until a dual bound proves optimality, up to integer rounding or `RELATIVE_GAP`.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np

Configuration = tuple[int, ...]

COLUMNS_PER_ROUND = 256
RELATIVE_GAP = 1e-4

# Maximum fraction of a length's demand covered in one greedy iteration.
_STEP = 0.5
# Decay rate of a length's price as its demand is covered.
_LEARNING_RATE = 0.02
# Initial prices are slightly superlinear in length, because long items are harder to pack.
_PRICE_EXPONENT = 1.2
# Dual smoothing weights. Simplex prices oscillate, so pricing first clips and blends them with the best dual so far.
_BLENDS = (0.01, 0.0)
_TOLERANCE = 1e-6
_ROUNDING_ERROR = 1e-9


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to pack `demand[length]` items of each length.

    The sequence capacity is `len(demand) - 1`.
    """
    plan, residual_demand = round_solution(solve_relaxation(demand), demand)
    return _pack_best_fit_decreasing(plan, residual_demand)


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return a fractional cover whose total matches the LP optimum when both are rounded up, or within `RELATIVE_GAP`."""
    solution = min(
        _greedy_cover(demand),
        _pack_best_fit_decreasing(Counter(), demand),
        key=lambda cover: sum(cover.values()),
    )
    best_dual = np.arange(len(demand)) / (len(demand) - 1) * (demand > 0)
    if _is_within_gap(sum(solution.values()), demand @ best_dual):
        return solution
    basis = _SimplexBasis(demand)
    for configuration, amount in solution.items():
        basis.enter(configuration, amount)
    # A feasible dual price is at most 1 / k, where k items of that length fit in one sequence.
    max_prices = 1 / ((len(demand) - 1) // np.arange(len(demand)).clip(1))
    while not _is_within_gap(basis.amounts.sum(), demand @ best_dual):
        for configuration in _generate_short_configurations(
            basis.prices, np.flatnonzero(demand)
        ):
            basis.enter(configuration)
        for smoothing in _BLENDS:
            prices = smoothing * best_dual + (1 - smoothing) * (
                basis.prices.clip(0, max_prices) if smoothing else basis.prices
            )
            prices[prices < _ROUNDING_ERROR] = 0
            candidates = price_configurations(prices, COLUMNS_PER_ROUND)
            # Any price vector is dual feasible once scaled so that no configuration's value exceeds 1.
            best_dual = max(
                best_dual, prices / prices[list(candidates[0])].sum(), key=demand.dot
            )
            if sum(basis.enter(configuration) for configuration in candidates):
                break
        else:
            break
    return basis.solution()


def _generate_short_configurations(
    prices: np.ndarray, lengths: np.ndarray
) -> Iterator[Configuration]:
    """Yield the best configuration of up to three items containing each length, rereading `prices` at each step."""
    for length in lengths[::-1].tolist():
        candidate_prices = np.maximum(prices[: len(prices) - length], 0)
        second_length = int(
            (candidate_prices + np.maximum.accumulate(candidate_prices)[::-1]).argmax()
        )
        third_length = int(
            candidate_prices[: len(candidate_prices) - second_length].argmax()
        )
        yield tuple(
            sorted(filter(None, (length, second_length, third_length)), reverse=True)
        )


def _is_within_gap(n_sequences: float, lower_bound: float) -> bool:
    return n_sequences - _TOLERANCE <= max(
        ceil(lower_bound - _TOLERANCE), lower_bound * (1 + RELATIVE_GAP)
    )


class _SimplexBasis:
    """Revised simplex basis: one configuration per demanded length, with primal `amounts` and dual `prices`."""

    def __init__(self, demand: np.ndarray):
        self._lengths = np.flatnonzero(demand)
        self._configurations = [(length,) for length in self._lengths.tolist()]
        self._inverse = np.eye(len(self._lengths))
        # Break ties with an infinitesimal random perturbation of the demand to prevent cycling.
        self._nudges = np.random.default_rng(0).uniform(1, 2, len(self._lengths))
        self.amounts = np.zeros(len(self._lengths))
        self.prices = (demand > 0).astype(float)

    def enter(self, configuration: Configuration, amount: float = 0.0) -> bool:
        """Take a simplex step on a configuration whose current value is `amount`. Return True if the basis changes."""
        gain = self.prices[list(configuration)].sum() - 1
        sign = 1 if gain > _ROUNDING_ERROR else -1
        if sign < 0 and not amount:
            return False
        pivot_column = self._inverse[
            :, np.searchsorted(self._lengths, configuration)
        ].sum(axis=1)
        pivot_column[np.abs(pivot_column) < _ROUNDING_ERROR] = 0
        candidate_rows = np.flatnonzero(sign * pivot_column > _TOLERANCE)
        ratios, perturbation_ratios = (
            values[candidate_rows] / (sign * pivot_column[candidate_rows])
            for values in (self.amounts, self._nudges)
        )
        step = ratios.min(initial=np.inf if sign > 0 else amount)
        self.amounts -= sign * step * pivot_column
        self.amounts[self.amounts < _ROUNDING_ERROR] = 0
        if sign < 0 and step == amount:
            return False
        min_ratio_idx = np.where(
            (ratios == step) | (self.amounts[candidate_rows] == 0),
            perturbation_ratios,
            np.inf,
        ).argmin()
        leaving_idx = candidate_rows[min_ratio_idx]
        self._nudges -= sign * perturbation_ratios[min_ratio_idx] * pivot_column
        self._nudges[leaving_idx] = perturbation_ratios[min_ratio_idx]
        if amount:
            np.abs(self._nudges, out=self._nudges)
        self._configurations[leaving_idx], self.amounts[leaving_idx] = (
            configuration,
            amount + sign * step,
        )
        pivot_row = self._inverse[leaving_idx] / pivot_column[leaving_idx]
        for row_idx in np.flatnonzero(pivot_column).tolist():
            self._inverse[row_idx] -= pivot_column[row_idx] * pivot_row
        self._inverse[leaving_idx] = pivot_row
        self.prices[self._lengths] -= gain * pivot_row
        return True

    def solution(self) -> dict[Configuration, float]:
        return {
            configuration: amount
            for configuration, amount in zip(
                self._configurations, self.amounts.tolist()
            )
            if amount
        }


def _greedy_cover(demand: np.ndarray) -> dict[Configuration, float]:
    """Build a fractional cover with a fast greedy heuristic. Padding is negligible given enough short items.

    Each iteration selects the highest-value configurations at the current per-length prices, then decays
    each price according to the fraction of its demand just covered. Fully covered lengths are excluded.
    """
    prices = (np.arange(len(demand)) / (len(demand) - 1)) ** _PRICE_EXPONENT
    residual_demand = demand.astype(float)
    solution = defaultdict(float)
    while residual_demand.max() > _TOLERANCE:
        prices[residual_demand <= _TOLERANCE] = 0
        quota = np.minimum(residual_demand, np.ceil(_STEP * demand))
        remaining_quota = quota.copy()
        for configuration in price_configurations(prices, COLUMNS_PER_ROUND):
            amount = min(
                remaining_quota[length] / count
                for length, count in Counter(configuration).items()
            )
            if amount * len(configuration) > _TOLERANCE:
                solution[configuration] += amount
                np.subtract.at(remaining_quota, list(configuration), amount)
        residual_demand -= quota - remaining_quota
        prices *= np.exp(
            -_LEARNING_RATE * (quota - remaining_quota) / np.maximum(demand, 1)
        )
    return solution


def price_configurations(
    prices: np.ndarray, max_configurations: int
) -> list[Configuration]:
    """Return the highest-value configurations, best first, using unbounded knapsack dynamic programming.

    One table gives the optimal packing of every capacity, and hence the best configuration containing each length.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        # `best_value[used]` is the optimal value of the remaining capacity. Zero-priced lengths represent padding.
        candidate_values = (
            prices[1 : free_space + 1] + best_value[capacity - free_space + 1 :]
        )
        best_idx = int(candidate_values.argmax())
        best_value[capacity - free_space], last_length[free_space] = (
            candidate_values[best_idx],
            best_idx + 1,
        )

    configurations: dict[Configuration, None] = {}
    priced_lengths = np.flatnonzero(prices)
    for length in priced_lengths[
        np.argsort(-(prices + best_value)[priced_lengths], kind="stable")
    ].tolist():
        lengths, free_space = [length], capacity - length
        while best_value[capacity - free_space]:
            lengths.append(last_length[free_space])
            free_space -= last_length[free_space]
        configurations[
            tuple(
                sorted((length for length in lengths if prices[length]), reverse=True)
            )
        ] = None
        if len(configurations) == max_configurations:
            break
    return list(configurations)


def round_solution(
    solution: dict[Configuration, float], demand: np.ndarray
) -> tuple[Counter, np.ndarray]:
    """Round a fractional cover down and return the integer plan and the residual demand."""
    plan, residual_demand = Counter(), demand.copy()
    for configuration, amount in solution.items():
        max_sequences = min(
            residual_demand[length] // count
            for length, count in Counter(configuration).items()
        )
        if n_sequences := int(min(amount + _TOLERANCE, max_sequences)):
            plan[configuration] = n_sequences
            np.subtract.at(residual_demand, list(configuration), n_sequences)
    return plan, residual_demand


def _pack_best_fit_decreasing(
    plan: Counter[Configuration], residual_demand: np.ndarray
) -> Counter[Configuration]:
    """Pack residual items, longest first, into the fullest sequences they fit, opening new sequences as needed."""
    capacity = len(residual_demand) - 1
    bins = sorted(
        (capacity - sum(configuration), configuration, count)
        for configuration, count in plan.items()
    )
    for length in np.flatnonzero(residual_demand)[::-1].tolist():
        n_remaining = int(residual_demand[length])
        while n_remaining:
            bin_idx = bisect_left(bins, (length,))
            free_space, configuration, count = (
                bins.pop(bin_idx)
                if bin_idx < len(bins)
                else (capacity, (), n_remaining)
            )
            items_per_bin = min(free_space // length, n_remaining)
            n_filled = min(count, n_remaining // items_per_bin)
            insort(
                bins,
                (
                    free_space - items_per_bin * length,
                    configuration + (length,) * items_per_bin,
                    n_filled,
                ),
            )
            if configuration and count > n_filled:
                insort(bins, (free_space, configuration, count - n_filled))
            n_remaining -= items_per_bin * n_filled
    final_plan = Counter()
    for _, configuration, count in bins:
        final_plan[configuration] += count
    return final_plan
