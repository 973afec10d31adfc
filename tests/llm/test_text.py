"""Tests for the word splitters against their reference regexes, and for related helpers."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cotravel.llm import tasks
from cotravel.llm.arrays import sizes_to_offsets, balanced_slices, reduce_segments
from cotravel.llm.labels import binary_labels, in_fold, sample_documents
from cotravel.llm.optimize import minimize
from cotravel.llm.text import (
    LETTER,
    NUMBER,
    PRE_TOKEN_PATTERN,
    SPACE,
    byte_classes,
    plain_words,
    pre_tokens,
    spaced_words,
)
from cotravel.operators.sieve import semi_join, sieve
from tests.compare import collect_sorted_rows

EDGE_CASE_TEXT_STRATEGY = st.text(
    "'strevmldS   \n\t\x1c\x85\xa0\u2003\u3000é漢1²٣.!\U0001f697", max_size=14
)
TEXTS_STRATEGY = st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=8), max_size=6)
PATTERNS = {
    pre_tokens: PRE_TOKEN_PATTERN,
    plain_words: r"[\p{L}\p{N}]+",
    spaced_words: r"\S+",
}
CHARACTER_CLASSES = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}


@pytest.mark.parametrize("split", PATTERNS)
@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS_STRATEGY)
def test_splitter_matches_reference_regex(split, texts):
    words = split(pa.array(["cut off '", *texts, "s cut off"])[1:-1])
    decoded_words = words.distinct.take(words.slots).to_pylist()
    actual = [decoded_words[start:stop] for start, stop in pairwise(words.bounds)]
    matcher = Split(Regex(PATTERNS[split]), "removed", invert=True)
    assert actual == [
        [word for word, _ in matcher.pre_tokenize_str(text)] for text in texts
    ]


@pytest.mark.parametrize(("kind", "pattern"), CHARACTER_CLASSES.items())
def test_character_classes_match_tiktoken(kind, pattern):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    data = np.frombuffer(characters.encode(), np.uint8)
    assert np.array_equal(
        data[byte_classes(data) == kind], matcher.encode_ordinary(characters)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), max_size=20), st.integers(1, 40))
def test_balanced_slices_cover_input_with_bounded_size(sizes, limit):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in balanced_slices(np.array(sizes, int), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk) - max(chunk) <= limit for chunk in chunks)


def test_empty_segments_sum_to_zero():
    assert reduce_segments(
        np.array([1, 2, 4]), sizes_to_offsets([0, 2, 0, 1, 0])
    ).tolist() == [0, 3, 0, 4, 0]


def test_rebatching_does_not_split_groups(monkeypatch):
    monkeypatch.setattr(tasks, "_CHUNK_BYTES", 1)
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3, 4], [4])
    ]
    chunks = tasks.rebatch_by_group(
        batches, lambda batch: tasks.key_changes(batch, ["key"])
    )
    assert [chunk["key"].to_pylist() for chunk in chunks] == [
        [1, 1],
        [2, 2, 2, 2, 3],
        [4, 4],
    ]


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([0.1, 1, 300])
    center = np.array([5, -2, 0.5])

    def loss_and_gradient(point):
        return scales @ (point - center) ** 2 / 2, scales * (point - center)

    assert minimize(loss_and_gradient, 3, 60) == pytest.approx(center, abs=1e-4)


def test_label_cleaning_and_fold_assignment(frame):
    label_rows = [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 7), (None, 1)]
    labels_df = frame(label_rows, "doc_id BIGINT, toxic INT")
    assert collect_sorted_rows(binary_labels(labels_df, "toxic")) == [(1, 1), (2, 0)]
    # The checksums of "1", "2", "3" and "4" modulo 3 are 2, 1, 1 and 1.
    folds = collect_sorted_rows(labels_df.select("doc_id", in_fold(1, 3)).distinct())
    assert folds == [(None, False), (1, False), (2, True), (3, True), (4, True)]


def test_sample_reaches_limit_using_only_existing_documents(spark):
    docs = spark.range(3_000).toDF("doc_id")
    ids = spark.range(2_000, 90_000).toDF("doc_id")
    sample = collect_sorted_rows(sample_documents(docs, ids, 50))
    assert len(sample) == 50 and min(sample) >= (2_000,)
    assert collect_sorted_rows(sample_documents(docs.repartition(3), ids, 50)) == sample


def test_arrow_batch_limit_is_set_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, "123")
    tasks.apply_text_kernel(pc.utf8_length, "INT", "text")
    assert spark.conf.get(config_key) == "123"
    spark.conf.unset(config_key)
    tasks.apply_text_kernel(pc.utf8_length, "INT", "text")
    assert spark.conf.get(config_key) == "4000000"


def test_sieve_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(50_000).selectExpr("nullif(id, 7) AS word")
    candidates_df, rejected_df = sieve(
        keys_df, keys_df.filter("word IS NULL OR word % 10 = 0"), ["word"]
    )
    assert rejected_df.filter("word IS NULL OR word % 10 = 0").isEmpty()
    assert 5_001 <= candidates_df.count() == 50_000 - rejected_df.count() < 5_050


@pytest.mark.parametrize("n_words", [1, 16, 1_024])
def test_semi_join_is_exact_regardless_of_bitmap_saturation(
    frame, monkeypatch, n_words
):
    monkeypatch.setattr("cotravel.operators.sieve._N_WORDS", n_words)
    left_ids = [None, 0, *range(900)]
    right_ids = [None, 3, *range(0, 1_200, 3)]
    left, right = (frame(zip(column), "id BIGINT") for column in (left_ids, right_ids))
    assert collect_sorted_rows(semi_join(left, right, ["id"])) == list(
        zip([0, *range(0, 900, 3)])
    )
