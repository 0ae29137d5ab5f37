"""Exact solver for a single transportation problem, used as a reference to validate plans."""

import math
from collections import Counter, defaultdict
from heapq import heappop, heappush

# Dummy donor that absorbs unmet demand.
NO_STATION = -1


def solve_min_cost_transfers(
    demand: dict[int, int], supply: dict[int, int], costs: dict[int, dict[int, int]]
) -> dict[int, Counter]:
    """Return bike counts by donor and receiver, given unit costs ``costs[receiver][donor]``.

    Uses successive shortest paths. Each receiver is served by the nearest donor with remaining
    supply, possibly by reassigning other receivers. Potentials on exhausted donors keep reduced
    costs non-negative. The penalty for unmet demand exceeds the cost of any augmenting path.
    """
    penalty = 1 + sum(max(donor_costs.values()) for donor_costs in costs.values())
    costs = {
        receiver: donor_costs | {NO_STATION: penalty}
        for receiver, donor_costs in costs.items()
    }
    remaining = supply | {NO_STATION: math.inf}
    potentials = Counter()
    flows = defaultdict(Counter)

    def find_augmenting_path(receiver: int) -> list[tuple[int, int, int | None]]:
        """Return (receiver, new donor, old donor) steps, ending with the step for ``receiver``."""
        queue, settled, expanded = [], {}, set()

        def push_edges(node: int, distance: int, old_donor: int | None) -> None:
            expanded.add(node)
            for other, cost in costs[node].items():
                heappush(
                    queue, (distance + cost + potentials[other], other, node, old_donor)
                )

        push_edges(receiver, 0, None)
        while True:
            distance, donor, node, old_donor = heappop(queue)
            if donor in settled:
                continue
            settled[donor] = distance, node, old_donor
            if remaining[donor]:
                break
            for other in (+flows[donor]).keys() - expanded:
                push_edges(
                    other, distance - costs[other][donor] - potentials[donor], donor
                )
        for other, (settled_distance, _, _) in settled.items():
            potentials[other] += distance - settled_distance
        path = []
        while donor is not None:
            _, node, old_donor = settled[donor]
            path.append((node, donor, old_donor))
            donor = old_donor
        return path

    for receiver, unmet_demand in sorted(demand.items()):
        while unmet_demand > 0:
            path = find_augmenting_path(receiver)
            source = path[0][1]
            bikes = min(
                unmet_demand,
                remaining[source],
                *(flows[old][node] for node, _, old in path[:-1])
            )
            for node, donor, old_donor in path:
                flows[donor][node] += bikes
                flows[old_donor][node] -= bikes
            remaining[source] -= bikes
            unmet_demand -= bikes
    return {donor: +flows[donor] for donor in supply}


def assert_near_optimal(plan: dict, candidates: dict, tolerance: float = 0.01) -> None:
    """Assert that the plan is feasible, moves the most bikes possible and has near-minimal cost.

    Both dicts are keyed by (donor, receiver). ``plan`` holds bike counts and ``candidates`` holds
    (metres, supply, demand) tuples.
    """
    costs = defaultdict(dict)
    supply = {}
    demand = {}
    moved = Counter()
    for (donor, receiver), (
        metres,
        supply[donor],
        demand[receiver],
    ) in candidates.items():
        costs[receiver][donor] = round(metres * 1e6)
    for route, bikes in plan.items():
        moved.update(dict.fromkeys(route, bikes))
    assert moved <= Counter(supply | demand) and all(
        bikes > 0 for bikes in plan.values()
    )

    flows = solve_min_cost_transfers(demand, supply, costs)
    optimal = {
        (donor, receiver): flows[donor][receiver] for donor, receiver in candidates
    }
    assert sum(plan.values()) == sum(optimal.values())
    metres, min_metres = (
        sum(n * candidates[route][0] for route, n in p.items()) for p in (plan, optimal)
    )
    assert metres <= (1 + tolerance) * min_metres + 1e-3
