"""Test sequence packing against exhaustive search, and packed token IDs against the tokenizer."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cotravel.llm import packing
from cotravel.llm.queries import resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    with_conflicting_columns,
)

COUNTS_STRATEGY = st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5)
CHUNKS_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT"


@pytest.fixture
def tokenizer_path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@settings(deadline=None, database=None)
@given(COUNTS_STRATEGY, st.integers(0, 60))
def test_subset_sum_solution_is_optimal(counts, capacity):
    solution = packing.solve_subset_sum(counts, capacity)
    candidates = product(*(range(count + 1) for count in counts.values()))
    sums = (
        sum(length * n for length, n in zip(counts, candidate))
        for candidate in candidates
    )
    assert solution <= Counter(counts)
    assert sum(solution.elements()) == max(total for total in sums if total <= capacity)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(0, 10**12)))
def test_packing_plan_uses_each_chunk_exactly_once(counts):
    packed_counts = Counter()
    for pattern, n_windows in packing.plan_windows(counts, 64):
        assert n_windows > 0 and sum(pattern.elements()) <= 64
        packed_counts.update(
            {length: count * n_windows for length, count in pattern.items()}
        )
    assert packed_counts == Counter(counts)


def test_packs_into_two_windows_where_first_fit_needs_three(frame):
    chunks_df = frame(
        [(n, 0, length) for n, length in enumerate([5, 4, 3, 3, 3, 2])], CHUNKS_SCHEMA
    )
    packed_df = packing.place_pieces(
        chunks_df.selectExpr("*", "'x' AS offset", "'y' AS pos"), 10
    )
    assert packed_df.columns == [*chunks_df.columns, "pos", "sequence_id", "offset"]
    assert [row[-2:] for row in collect_sorted_rows(packed_df)] == [
        (0, 0),
        (1, 0),
        (0, 5),
        (1, 4),
        (1, 7),
        (0, 8),
    ]
    with pytest.raises(ValueError, match="from 1 to 4"):
        packing.place_pieces(chunks_df, 4)


def test_each_token_is_packed_exactly_once(frame, tokenizer_path):
    rng, capacity = random.Random(1), 300
    docs = [
        (n, generate_text(rng, rng.randrange(150), "bb")) for n in range(200)
    ] + EDGE_CASE_DOCS
    docs += [(500, "it's  <|endoftext|>\n\n they'll "), (501, " a" * (capacity - 1))]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for doc_id, text in docs:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            packing.EOS_ID,
        ]
        starts = range(0, len(ids), capacity)
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + capacity])
            for start in starts
        )

    chunks_df = packing.tokenize_and_split(
        with_conflicting_columns(frame(docs, DOCS_SCHEMA)), tokenizer_path, capacity
    )
    packed_df = packing.place_pieces(chunks_df, capacity)
    actual, windows = Counter(), defaultdict(list)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (chunk.length, chunk.offset) == (
            len(ids),
            len(windows[chunk.sequence_id]),
        )
        windows[chunk.sequence_id] += ids
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, *ids] += 1
    assert actual == expected
    assert sum(capacity - len(ids) for ids in windows.values()) < 4 * capacity

    sequences = collect_sorted_rows(
        packing.assemble_sequences(packed_df, capacity, pad_id=7)
    )
    assert [row[0] for row in sequences] == list(range(len(windows)))
    for sequence_id, n_tokens, ids in sequences:
        padding = [] if n_tokens.bit_count() == 1 else [7] * (capacity - n_tokens)
        assert n_tokens <= capacity
        assert np.frombuffer(ids, "<u4").tolist() == windows[sequence_id] + padding


def test_empty_input_produces_no_chunks(no_docs, tokenizer_path):
    assert (
        collect_sorted_rows(
            packing.place_pieces(packing.tokenize_and_split(no_docs, tokenizer_path))
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_and_split(no_docs, resolve_tokenizer_path("word_bpe_49k.json"))
