"""Split a budget across sources and allocate words to them from overlapping pools, using aggregate counts only."""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

type Source = Hashable
type Pattern = tuple[Source, ...]


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: int,
) -> dict[Source, float]:
    """Split `budget` by weight, capping each target at `max_epochs` times its source's size and redistributing the excess."""
    exact_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        exact_weights, key=lambda source: sizes[source] / exact_weights[source]
    ):
        target = min(
            remaining_budget * exact_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget -= target
        remaining_weight -= exact_weights[source]
    return targets


def allocate_words(
    sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int = 8,
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of words each pattern allocates to each of its sources, using min-cost max-flow.

    Supply reaches each pattern through parallel arcs of increasing cost, each with a capacity of a fraction
    of an epoch, so the cost of repetition is convex. All other arcs have zero cost, so a path's cost equals
    that of its first arc. The successive shortest path algorithm therefore takes the arcs in cost order
    and saturates each with augmenting paths, which may reroute earlier allocations to another source.
    """
    network = _ResidualNetwork(quotas)
    active_patterns = list(sizes)
    for step in range(max_epochs * steps_per_epoch):
        capacities = {
            pattern: sizes[pattern] * (step + 1) // steps_per_epoch
            - sizes[pattern] * step // steps_per_epoch
            for pattern in active_patterns
        }
        active_patterns = [
            pattern
            for pattern, capacity in capacities.items()
            if network.push(pattern, capacity) == capacity
        ]
    return {
        pattern: {
            source: n_words
            for source in pattern
            if (n_words := network.received[source][pattern])
        }
        for pattern in sizes
    }


class _ResidualNetwork:
    """The residual network between patterns and source quotas."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.room = Counter(quotas)
        self.received: dict[Source, Counter[Pattern]] = defaultdict(Counter)

    def push(self, start: Pattern, supply: int) -> int:
        """Push as much of `supply` as the quotas allow and return the amount pushed."""
        remaining = supply
        while remaining and (path := self._augmenting_path(start)):
            end = path[-1][1]
            reverse_arcs = [
                (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
            ]
            bottleneck = min(
                remaining,
                self.room[end],
                *(self.received[source][pattern] for pattern, source in reverse_arcs),
            )
            for pattern, source in path:
                self.received[source][pattern] += bottleneck
            for pattern, source in reverse_arcs:
                self.received[source][pattern] -= bottleneck
            self.room[end] -= bottleneck
            remaining -= bottleneck
        return supply - remaining

    def _augmenting_path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the forward arcs of a shortest path to a source with remaining quota, or an empty list if none exists."""
        queue = deque([(start, [])])
        seen_patterns = {start}
        seen_sources = set()
        while queue:
            pattern, path = queue.popleft()
            for source in pattern:
                if source in seen_sources:
                    continue
                seen_sources.add(source)
                extended_path = [*path, (pattern, source)]
                if self.room[source] > 0:
                    return extended_path
                next_patterns = [
                    other
                    for other in +self.received[source]
                    if other not in seen_patterns
                ]
                seen_patterns.update(next_patterns)
                queue.extend((other, extended_path) for other in next_patterns)
        return []
