"""Data mixture planning: compute each source's word quota and which documents supply it."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]

# The cost per word increases after every eighth of a pass over its pattern.
_STEPS_PER_PASS = 8


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, Fraction]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    shares = dict.fromkeys(caps, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights[source] > 0
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        shares[source] = min(
            caps[source], total * active_weights[source] / remaining_weight
        )
        total -= shares[source]
        remaining_weight -= active_weights[source]
    return shares


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute a min-cost max-flow of words from patterns to their sources' quotas.

    The only cost is per word, and it increases with the number of passes over the word's pattern.
    The cheapest augmenting path therefore starts at a pattern on the lowest cost step that can
    still reach an unfilled quota, so the steps are saturated in increasing order of cost.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
    patterns_by_source = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    remaining_quota = dict(quotas)
    blocked: set[Pattern] = set()

    def augment(start: Pattern, limit: int) -> int:
        """Push flow to an unfilled quota, rerouting other patterns if needed. Return the amount."""
        queue = deque([(start, [])])
        seen_patterns, seen_sources = {start}, set()
        while queue:
            pattern, path = queue.popleft()
            for source in pattern:
                next_path = [*path, (pattern, source, 1)]
                if remaining_quota[source]:
                    reverse_capacities = (flow[u][v] for u, v, sign in path if sign < 0)
                    amount = min(limit, remaining_quota[source], *reverse_capacities)
                    for u, v, sign in next_path:
                        flow[u][v] += sign * amount
                    remaining_quota[source] -= amount
                    return amount
                if source not in seen_sources:
                    seen_sources.add(source)
                    for other in patterns_by_source[source]:
                        if (
                            flow[other][source]
                            and other not in seen_patterns
                            and other not in blocked
                        ):
                            seen_patterns.add(other)
                            queue.append((other, [*next_path, (other, source, -1)]))
        blocked.update(seen_patterns)
        return 0

    for step in range(1, max_passes * _STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            capacity = math.ceil(Fraction(size * step, _STEPS_PER_PASS)) - sum(
                flow[pattern].values()
            )
            while capacity and pattern not in blocked:
                capacity -= augment(pattern, capacity)
    return flow
