"""Tests for chargeback and cost center rollups."""

import random
from collections import Counter

import pytest

from costweave.operators.allocation import chargeback_unallocated
from costweave.operators.hierarchy import cost_center_rollup
from tests.support import billing, line, rows, table, make_tags


def make_cost_center_line(center, cost, **columns):
    return line(0, cost, labels=make_tags(("cc", center)), **columns)


def test_allocates_leftover_cents_by_largest_remainder_then_name(spark):
    bills = {
        "ties": {"unallocated": 0.05, "b": 1, "a": 1, "c": 1, "refunded": -3},
        "refund": {"unallocated": -0.10, "a": 1, "b": 2},
        "alone": {"unallocated": 7, "a": 0},
    }
    lines = [
        make_cost_center_line(c, cost, currency=k)
        for k, bill in bills.items()
        for c, cost in bill.items()
    ]
    allocated_df = chargeback_unallocated(billing(spark, lines)).filter(
        "shared_cents != 0"
    )
    assert rows(allocated_df, "currency", "cost_center", "shared_cents") == [
        ("refund", "a", -3),
        ("refund", "b", -7),
        ("refund", "unallocated", 10),
        ("ties", "a", 2),
        ("ties", "b", 2),
        ("ties", "c", 1),
        ("ties", "unallocated", -5),
    ]


def generate_random_hierarchy() -> dict[int, int | None]:
    rng = random.Random(5)
    return {
        i: rng.choice([None, *range(i // 12 * 12, i // 12 * 12 + 12)])
        for i in range(240)
    }


HIERARCHIES = {
    "none": {},
    "deep chain": {i: i + 1 for i in range(300)},
    "long tail into a circle": {i: i + 1 for i in range(70)} | {70: 60},
    "one large circle": {i: (i + 1) % 64 for i in range(64)},
    "trees and circles": generate_random_hierarchy(),
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_rollup_matches_naive_ancestor_traversal(spark, shape):
    parents = HIERARCHIES[shape]
    direct_costs = {node: node + 1 for node in range(max(len(parents), 3)) if node % 3}
    total_costs = Counter()
    contributor_counts = Counter()
    for center, cost in direct_costs.items():
        visited = set()
        while center is not None and center not in visited:
            visited.add(center)
            center = parents.get(center)
        total_costs.update(dict.fromkeys(visited, cost))
        contributor_counts.update(visited)

    edges = [
        {
            "cost_center": str(node),
            "parent_cost_center": None if parent is None else str(parent),
        }
        for node, parent in parents.items()
    ]
    billing_df = billing(
        spark,
        [make_cost_center_line(str(node), cost) for node, cost in direct_costs.items()],
    )
    assert rows(
        cost_center_rollup(billing_df, table(spark, "cost_centers", edges))
    ) == sorted(
        (
            str(node),
            "USD",
            direct_costs.get(node, 0),
            total_costs[node],
            contributor_counts[node],
        )
        for node in contributor_counts
    )
