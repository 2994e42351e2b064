"""Weighted apportionment of a total with per-party caps, using exact arithmetic."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: int, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``.

    Zero-weight parties get nothing. If all others reach their caps, the remainder is unallocated.
    """
    shares = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    eligible_parties = [party for party, weight in enumerate(weights) if weight > 0]
    for party in sorted(
        eligible_parties, key=lambda party: caps[party] / weights[party]
    ):
        shares[party] = min(
            remaining * weights[party] / remaining_weight, Fraction(caps[party])
        )
        remaining = remaining - shares[party]
        remaining_weight = remaining_weight - weights[party]
    return shares


def sainte_lague(
    n_seats: int, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[int]:
    """Allocate each seat by highest quotient ``weight / (2 * seats + 1)``, subject to ``caps``.

    Ties go to the lowest party index. All but the last few seats are allocated in bulk using a
    common divisor, which gives the same result and makes the runtime independent of ``n_seats``.
    """
    initial_shares = allocate_capped_shares(
        max(0, n_seats - len(weights)), weights, caps
    )
    seats = [math.floor(share + Fraction(1, 2)) for share in initial_shares]

    def get_heap_entries(party: int) -> list[tuple[Fraction, int]]:
        is_eligible = weights[party] > 0 and seats[party] < caps[party]
        return (
            [(-weights[party] / (2 * seats[party] + 1), party)] if is_eligible else []
        )

    heap = sorted(
        entry for party in range(len(weights)) for entry in get_heap_entries(party)
    )
    remaining = n_seats - sum(seats)
    while heap and remaining:
        _, party = heapq.heappop(heap)
        seats[party], remaining = seats[party] + 1, remaining - 1
        for entry in get_heap_entries(party):
            heapq.heappush(heap, entry)
    return seats
