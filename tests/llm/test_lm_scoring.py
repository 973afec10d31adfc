"""Test cross-entropy scores against reference bigram models implemented in Python."""

import math
import random
import tracemalloc
import uuid
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from pyspark import cloudpickle

from cotravel.llm import lm_scoring
from cotravel.llm.tasks import map_texts
from tests import volume
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    with_conflicting_columns,
)


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", pc.utf8_lower(text or "").as_py())


class ReferenceBigramModel:
    def __init__(self, texts: list[str | None], vocabulary: set[str]):
        self.tokens = {"<end>", "<unknown>", *vocabulary}
        self.pairs = Counter(bigram for text in texts for bigram in self.bigrams(text))
        self.singles, self.followers = Counter(), Counter(
            context for context, _ in self.pairs
        )
        for (_, token), count in self.pairs.items():
            self.singles[token] += count
        self.total = self.singles.total() + len(self.tokens)

    def bigrams(self, text: str | None) -> list[tuple[str, str]]:
        tokens = (
            word if word in self.tokens else "<unknown>"
            for word in tokenize_words(text)
        )
        return list(pairwise(["<end>", *tokens, "<end>"]))

    def chance(self, context: str, token: str) -> float:
        backoff = (self.followers[context] + 1) * (self.singles[token] + 1) / self.total
        return (max(self.pairs[context, token] - 1, 0) + backoff) / (
            self.singles[context] + 1
        )

    def loss(self, text: str | None) -> float:
        counts = Counter(self.bigrams(text))
        return (
            -sum(n * math.log(self.chance(*bigram)) for bigram, n in counts.items())
            / counts.total()
        )


@pytest.mark.parametrize(
    ("max_head", "bitmap_words"), [(0, 1024), (100, 1), (1_000, 1024)]
)
def test_scores_match_reference_across_word_and_bigram_broadcast_limits(
    frame, monkeypatch, max_head, bitmap_words
):
    monkeypatch.setattr(lm_scoring, "_BITMAP_WORDS", bitmap_words)
    rng = random.Random(1)
    target_texts = [generate_text(rng, 150) for _ in range(30)] + [
        None,
        generate_text(rng, 200, "bb"),
    ]
    docs = [
        (n, generate_text(rng, 80, ("aa", "bb")[n % 2])) for n in range(60)
    ] + EDGE_CASE_DOCS
    word_counts = Counter(
        word for text in target_texts for word in tokenize_words(text)
    )
    vocabulary = {word for word, count in word_counts.items() if count > 1}
    ref_models = [
        ReferenceBigramModel(texts, vocabulary)
        for texts in (target_texts, [text for _, text in docs])
    ]
    assert sum(
        ref_models[0].chance("ka", token) for token in ref_models[0].tokens
    ) == pytest.approx(1)
    columns = [
        [doc_id for doc_id, _ in docs],
        [len(tokenize_words(text)) + 1 for _, text in docs],
        *([model.loss(text) for _, text in docs] for model in ref_models),
    ]
    expected = [
        (*row, row[2] - row[3])
        for row in collect_sorted_rows(pa.table(columns, list("abcd")))
    ]

    docs_df = with_conflicting_columns(frame(docs, DOCS_SCHEMA))
    models = lm_scoring.fit(
        frame(enumerate(target_texts), DOCS_SCHEMA), docs_df, max_head
    )
    for max_common in (0, 100, 1_000_000):
        actual = collect_sorted_rows(lm_scoring.score(docs_df, models, max_common))
        assert actual == [pytest.approx(row, abs=1e-7) for row in expected]


def test_large_vocabulary_keeps_separate_counts_per_repeated_word(frame):
    target_texts = [
        " ".join(f"w{n}" for n in range(start, 70_000, 10)) for start in range(10)
    ] * 2
    texts = ["w9989 w9999", "w0 w10", "kato misu"]
    ref_models = [
        ReferenceBigramModel(corpus, {f"w{n}" for n in range(70_000)})
        for corpus in (target_texts, texts)
    ]
    docs_df = frame(enumerate(texts), DOCS_SCHEMA)
    scores_df = lm_scoring.score(
        docs_df, lm_scoring.fit(frame(enumerate(target_texts), DOCS_SCHEMA), docs_df)
    )
    expected = [
        (n, *(model.loss(text) for model in ref_models)) for n, text in enumerate(texts)
    ]
    actual = collect_sorted_rows(
        scores_df.select("doc_id", "target_loss", "background_loss")
    )
    assert actual == [pytest.approx(row, abs=1e-7) for row in expected]


def test_unseen_in_domain_texts_score_lower(frame):
    rng = random.Random(2)
    target_df = frame([(n, generate_text(rng, 100)) for n in range(50)], DOCS_SCHEMA)
    docs_df = frame(
        [(n, generate_text(rng, 60, ("aa", "bb")[n % 2])) for n in range(100)],
        DOCS_SCHEMA,
    )
    scores = [
        row[-1]
        for row in collect_sorted_rows(
            lm_scoring.score(docs_df, lm_scoring.fit(target_df, docs_df))
        )
    ]
    assert max(scores[::2]) < min(scores[1::2])


def test_empty_corpora_produce_uniform_probabilities(frame, no_docs):
    models = lm_scoring.fit(no_docs, no_docs)
    assert collect_sorted_rows(lm_scoring.score(no_docs, models)) == []
    actual = collect_sorted_rows(
        lm_scoring.score(frame([(1, "kato")], DOCS_SCHEMA), models)
    )
    assert actual == [pytest.approx((1, 2, math.log(2), math.log(2), 0))]


def test_scoring_does_not_shuffle_model_rows_or_bigram_positions(spark, frame):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(2_000)]
    texts = [" ".join(rng.choices(words, k=2_000)) for _ in range(50)] * 2
    docs_df = frame(enumerate(texts), DOCS_SCHEMA).coalesce(1)
    models = lm_scoring.fit(docs_df, docs_df)
    ref_model = ReferenceBigramModel(texts, set(words))
    scores_df, n_bytes = volume.measure_bytes_written(
        spark, lambda: lm_scoring.score(docs_df, models, 0)
    )
    expected = [
        pytest.approx((n, ref_model.loss(text)), abs=1e-7)
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(scores_df.select("doc_id", "target_loss")) == expected
    assert n_bytes / (2_000 * len(texts)) < 10


def test_partition_counting_has_bounded_peak_memory_per_token(
    frame, monkeypatch, tmp_path
):
    def map_with_memory_tracing(texts, kernel, schema, *args):
        def traced_kernel(*inputs):
            tracemalloc.start()
            try:
                yield from kernel(*inputs)
                (tmp_path / uuid.uuid4().hex).write_text(
                    str(tracemalloc.get_traced_memory()[1])
                )
            finally:
                tracemalloc.stop()

        return map_texts(texts, traced_kernel, schema, *args)

    monkeypatch.setattr(lm_scoring, "map_texts", map_with_memory_tracing)
    # Simulate one partition of a large corpus, which would have many shards.
    monkeypatch.setattr(lm_scoring, "_TEXT_BYTES_PER_SHARD", 500_000)
    rng = random.Random(5)
    words = [f"w{n}" for n in range(9_000)]
    texts = [" ".join(rng.choices(words, k=2_000)) for _ in range(2_000)]
    docs_df = frame(enumerate(texts), DOCS_SCHEMA).coalesce(1)
    lm_scoring.fit(docs_df.filter("doc_id < 50"), docs_df)
    peak_bytes = max(int(path.read_text()) for path in tmp_path.iterdir())
    assert peak_bytes / (2_000 * len(texts)) < 20


def test_models_are_not_serialized_in_kernel_args(frame, monkeypatch):
    def map_with_size_tracking(texts, kernel, schema, *args):
        serialized_sizes.append(len(cloudpickle.dumps(args)))
        return map_texts(texts, kernel, schema, *args)

    serialized_sizes = []
    monkeypatch.setattr(lm_scoring, "map_texts", map_with_size_tracking)
    docs_df = frame(
        enumerate([" ".join(f"w{n}" for n in range(10_000))] * 2), DOCS_SCHEMA
    )
    lm_scoring.score(docs_df, lm_scoring.fit(docs_df, docs_df))
    assert max(serialized_sizes) < 10_000


def test_head_vocabulary_fills_up_to_limit_when_word_counts_tie(frame):
    docs_df = frame(
        enumerate([" ".join(f"w{n}" for n in range(2_000))] * 2), DOCS_SCHEMA
    )
    assert (
        900
        < 2_000 - lm_scoring.fit(docs_df, docs_df, max_head=1_000).tail.count()
        <= 1_000
    )


def test_scores_match_reference_with_many_shards_batches_and_runs(
    frame, monkeypatch, setting
):
    monkeypatch.setattr(lm_scoring, "_TEXT_BYTES_PER_SHARD", 300)
    monkeypatch.setattr(lm_scoring, "_TOKENS_PER_TALLY", 5_000)
    monkeypatch.setattr(lm_scoring, "_PACKED_BYTES_PER_RUN", 100)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    rng = random.Random(6)
    words = [f"w{n}" for n in range(200)]
    texts = [" ".join(rng.choices(words, k=100)) for _ in range(200)]
    ref_models = [
        ReferenceBigramModel(corpus, set(words)) for corpus in (texts[:50], texts)
    ]
    docs_df = frame(enumerate(texts), DOCS_SCHEMA).coalesce(1)
    scores_df = lm_scoring.score(
        docs_df, lm_scoring.fit(docs_df.filter("doc_id < 50"), docs_df, 190), 100
    )
    expected = [
        (n, *(model.loss(text) for model in ref_models)) for n, text in enumerate(texts)
    ]
    actual = collect_sorted_rows(
        scores_df.select("doc_id", "target_loss", "background_loss")
    )
    assert actual == [pytest.approx(row, abs=1e-7) for row in expected]
