"""Allocate words from document pools to source quotas, minimising repetition with a minimum-cost flow.

Words flow from a start node to the pools, then to the sources that each pool belongs to, and finally to an end node.
Only the start-to-pool arcs have a cost: a pool's marginal cost per word is a step function that increases with the
number of passes over it, so the total cost is convex. The cheapest augmenting paths are exactly those through the
cheapest step with residual capacity, so opening the steps in order and running max flow after each is optimal.
"""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, takewhile
from typing import NamedTuple

STEPS_PER_DOUBLING = 4
FIRST_STEP = -24
START, END = 0, 1


class TextPool(NamedTuple):
    """The word count of one pass over a pool's distinct texts, and its maximum allocation to each source."""

    words: int
    capacities: Mapping[int, int]


def iter_cost_steps() -> Iterator[float]:
    """Yield the pass counts at which a pool's marginal cost increases: from 1/64 upwards, including 1, 2 and 4."""
    return (2 ** (step / STEPS_PER_DOUBLING) for step in count(FIRST_STEP))


def compute_pool_cost(pool: TextPool, num_words: int) -> int:
    """Sum the cost steps exceeded by each word taken from a pool. Optimal flows minimise this total across pools."""
    excess_words = (
        num_words - int(passes * pool.words) for passes in iter_cost_steps()
    )
    return sum(takewhile(lambda excess: excess > 0, excess_words))


def allocate_words(
    pools: Sequence[TextPool], quotas: Sequence[int]
) -> list[dict[int, int]]:
    """Return each pool's word allocation per source, keyed by the source's index in ``quotas``."""
    first_source, first_pool = 2, 2 + len(quotas)
    network = FlowNetwork(first_pool + len(pools))
    for node, quota in enumerate(quotas, first_source):
        network.connect(node, END, quota)
    in_arcs, out_arcs = [], []
    for node, pool in enumerate(pools, first_pool):
        in_arcs.append(network.connect(START, node, 0))
        out_arcs.append(
            {
                idx: network.connect(node, first_source + idx, cap)
                for idx, cap in pool.capacities.items()
            }
        )

    remaining_quota = sum(quotas)
    max_passes = max(
        (sum(pool.capacities.values()) / pool.words for pool in pools), default=0
    )
    for passes in iter_cost_steps():
        for in_arc, pool in zip(in_arcs, pools):
            network.widen(in_arc, int(passes * pool.words))
        remaining_quota -= network.push_maximum()
        if not remaining_quota or passes > max_passes:
            break
    return [
        {source: network.flow(arc) for source, arc in arcs.items()} for arcs in out_arcs
    ]


class FlowNetwork:
    """A flow network that computes max flow with Dinic's algorithm. Arc ``a ^ 1`` is the reverse of arc ``a``."""

    def __init__(self, num_nodes: int):
        self._leaving: list[list[int]] = [[] for _ in range(num_nodes)]
        self._heads: list[int] = []
        self._room: list[int] = []

    def connect(self, tail: int, head: int, capacity: int) -> int:
        """Add an arc and return its index."""
        arc = len(self._heads)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc + 1)
        self._heads += [head, tail]
        self._room += [capacity, 0]
        return arc

    def flow(self, arc: int) -> int:
        """Return the current flow on an arc."""
        return self._room[arc ^ 1]

    def widen(self, arc: int, capacity: int) -> None:
        """Increase an arc's capacity to ``capacity``."""
        self._room[arc] = capacity - self.flow(arc)

    def push_maximum(self) -> int:
        """Augment the current flow to a maximum flow and return the amount added."""
        added_flow = 0
        while END in (level_graph := self._shortest_arcs()):
            while path := self._find_path(level_graph):
                bottleneck = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= bottleneck
                    self._room[arc ^ 1] += bottleneck
                added_flow += bottleneck
        return added_flow

    def _shortest_arcs(self) -> dict[int, list[int]]:
        """Build the level graph by BFS, mapping each reachable node to its residual arcs into the next level."""
        distances = {START: 0}
        level_graph = {}
        queue = deque([START])
        while queue:
            node = queue.popleft()
            level_graph[node] = []
            for arc in filter(self._room.__getitem__, self._leaving[node]):
                head = self._heads[arc]
                if head not in distances:
                    distances[head] = distances[node] + 1
                    queue.append(head)
                if distances[head] > distances[node]:
                    level_graph[node].append(arc)
        return level_graph

    def _find_path(self, level_graph: dict[int, list[int]]) -> list[int]:
        """Return an augmenting path (empty if none), pruning saturated arcs and dead ends from ``level_graph``."""
        path: list[int] = []
        while (node := self._heads[path[-1]] if path else START) != END:
            arcs = level_graph[node]
            while arcs and not self._room[arcs[-1]]:
                arcs.pop()
            if arcs:
                path.append(arcs[-1])
            elif path:
                level_graph[self._heads[path.pop() ^ 1]].pop()
            else:
                break
        return path
