"""Test single-anchor group search against brute force, bypassing Spark to cover many more cases."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from cotravel.operators.group_search import search
from tests import brute_force

ANCHOR = 0


def run_group_search(
    baskets: list[tuple], min_count: int, only_largest: bool
) -> list[tuple]:
    basket_counts = [
        {"present": cars, "count": n} for cars, n in Counter(baskets).items()
    ]
    batch = pa.RecordBatch.from_pylist([{"anchor": ANCHOR, "baskets": basket_counts}])
    rows = (
        row
        for output_batch in search([batch], min_count, only_largest)
        for row in output_batch.to_pylist()
    )
    return sorted((tuple(row["cars"]), row["freq"]) for row in rows)


@pytest.mark.parametrize("only_largest", [False, True])
def test_search_matches_brute_force_on_random_baskets(only_largest):
    rng = random.Random(1)
    for _ in range(400):
        sizes = (rng.randint(1, 6) for _ in range(rng.randint(1, 25)))
        baskets = [tuple(sorted(rng.sample(range(1, 8), size))) for size in sizes]
        min_count = rng.randint(1, 6)
        frequent_itemsets = brute_force.frequent_sets(baskets, min_count)
        expected = sorted(
            ((ANCHOR, *cars), freq)
            for cars, freq in frequent_itemsets.items()
            if not (
                only_largest
                and any(set(cars) < set(other) for other in frequent_itemsets)
            )
        )
        assert run_group_search(baskets, min_count, only_largest) == expected
