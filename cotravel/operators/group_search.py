"""Task-local step of group mining: a depth-first itemset search for each anchor car.

The input is the anchor's distinct baskets, projected onto its frequent partners. ``holds`` is a
Boolean basket-by-partner incidence matrix, and ``weights`` is the basket count for each row.
A search state is the current ``itemset``, the ``rows`` containing it and the ``candidates`` left.
"""

from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa

_GROUPS_PER_BATCH = 10_000

SearchState = tuple[list[int], np.ndarray, np.ndarray]
ItemsetIterator = Iterator[tuple[list[int], int]]


def search(
    batches: Iterator[pa.RecordBatch], min_count: int, only_largest: bool
) -> Iterator[pa.RecordBatch]:
    """Mine each anchor's ``baskets`` into one row per frequent itemset: ``cars`` and ``freq``."""
    mine_itemsets = _mine_maximal_itemsets if only_largest else _mine_frequent_itemsets

    def mine_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for row, baskets in zip(
            batch.drop_columns("baskets").to_pylist(), batch["baskets"]
        ):
            partners, holds, weights = _to_incidence_matrix(baskets.values)
            for itemset, freq in mine_itemsets(holds, weights, min_count):
                cars = sorted([row["anchor"], *partners[itemset].tolist()])
                yield {**row, "cars": cars, "freq": freq}

    for groups in batched(
        chain.from_iterable(map(mine_batch, batches)), _GROUPS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(groups)


def _to_incidence_matrix(
    baskets: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    partner_lists = baskets.field("present")
    partners, col_indices = np.unique(
        partner_lists.flatten().to_numpy(), return_inverse=True
    )
    holds = np.zeros((len(partner_lists), len(partners)), dtype=bool)
    holds[
        np.repeat(
            np.arange(len(partner_lists)), partner_lists.value_lengths().to_numpy()
        ),
        col_indices,
    ] = True
    return partners, holds, baskets.field("count").to_numpy()


def _mine_frequent_itemsets(
    holds: np.ndarray, weights: np.ndarray, min_count: int
) -> ItemsetIterator:
    stack = [([], *map(np.arange, holds.shape))]
    while stack:
        itemset, rows, candidates = stack.pop()
        if itemset:
            yield itemset, int(weights[rows].sum())
        supports = weights[rows] @ holds[np.ix_(rows, candidates)]
        stack += _expand_state(holds, itemset, rows, candidates[supports >= min_count])


def _mine_maximal_itemsets(
    holds: np.ndarray, weights: np.ndarray, min_count: int
) -> ItemsetIterator:
    """Mine maximal itemsets, adding items in bulk where safe (MAFIA; Burdick et al., ICDE 2001)."""
    stack = [([], *map(np.arange, holds.shape))]
    while stack:
        itemset, rows, candidates = stack.pop()
        candidates = candidates[
            weights[rows] @ holds[np.ix_(rows, candidates)] >= min_count
        ]
        rows_with_all_candidates = rows[holds[np.ix_(rows, candidates)].all(axis=1)]
        if weights[rows_with_all_candidates].sum() >= min_count:
            rows = rows_with_all_candidates
        in_all_rows = holds[np.ix_(rows, candidates)].all(axis=0)
        itemset = [*itemset, *candidates[in_all_rows]]
        if itemset and np.count_nonzero(
            weights[rows] @ holds[rows] >= min_count
        ) == len(itemset):
            yield itemset, int(weights[rows].sum())
        stack += _expand_state(holds, itemset, rows, candidates[~in_all_rows])


def _expand_state(
    holds: np.ndarray, itemset: list[int], rows: np.ndarray, candidates: np.ndarray
) -> Iterator[SearchState]:
    for index, partner in enumerate(candidates):
        yield [*itemset, partner], rows[holds[rows, partner]], candidates[index + 1 :]
