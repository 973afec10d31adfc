"""Tests for CRF inference against brute force, and for the tagger on held-out synthetic texts."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cotravel.llm import crf, toxicity
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    TOXIC_WORDS,
    LONG_TEXT,
    EDGE_CASE_DOCS,
    generate_text,
)
from tests.samples import make_arrow_table

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, label INT"


def generate_labelled_texts(seed: int, n_docs: int) -> list[tuple[int, str, int]]:
    rng, docs = random.Random(seed), []
    for doc_id in range(n_docs):
        words = generate_text(rng, rng.randrange(10, 200)).split()
        label = int(doc_id % 5 == 0)
        for _ in range(label * rng.randint(2, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        docs.append((doc_id, " ".join(words), label))
    return docs


def collect_predictions(docs, model) -> list[tuple]:
    prediction = toxicity.score_toxicity("text", model)
    spans = F.transform(
        prediction["spans"], lambda span: F.array(span["start"], span["end"])
    )
    return collect_sorted_rows(docs.select("doc_id", prediction["score"], spans))


@pytest.fixture(scope="module")
def model(session):
    # Many near-duplicates of one toxic text must not cause its benign words to be learned as toxic.
    near_duplicates = [
        (1_000 + i, f"ka to flimbo mi su zwerp ne zwerp ro {i}", 1) for i in range(60)
    ]
    edge_case_rows = [(*row, 0) for row in EDGE_CASE_DOCS]
    docs = session.createDataFrame(
        make_arrow_table(
            generate_labelled_texts(1, 300) + near_duplicates + edge_case_rows,
            LABELLED_SCHEMA,
        )
    )
    return toxicity.fit(
        docs, docs.select("doc_id", "label").distinct(), max_bytes=1 << 20
    )


@pytest.mark.parametrize("bond", [-2.0, 0.0, 6.0])
def test_forward_backward_matches_brute_force(bond):
    scores = np.random.default_rng(1).normal(-bond, 2, 11)
    is_sequence_start = np.isin(np.arange(11), [0, 1, 8])
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    n_toxic_transitions = (
        tag_sequences[:, 1:] * tag_sequences[:, :-1]
    ) @ ~is_sequence_start[1:]
    weights = np.exp(tag_sequences @ scores + bond * n_toxic_transitions)

    posterior = crf.forward_backward(scores, is_sequence_start, bond)
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.n_bonds == pytest.approx(
        weights @ n_toxic_transitions / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_model_classifies_held_out_documents(frame, model):
    docs = generate_labelled_texts(2, 200)
    predictions = collect_predictions(frame(docs, LABELLED_SCHEMA), model)
    assert [score >= toxicity.THRESHOLD for _, score, _ in predictions] == [
        row[2] for row in docs
    ]


def test_spans_use_character_offsets_and_cover_unseen_word_forms(frame, model):
    texts = [
        "ü漢\U0001f697 kato Zwerp, GROBNAK! misu grobnorf",
        "zwerp",
        "ka to flimbo mi su",
    ]
    predictions = collect_predictions(
        frame(enumerate(texts), DOCS_SCHEMA).coalesce(1), model
    )
    assert [spans for _, _, spans in predictions] == [[[9, 23], [30, 38]], [[0, 5]], []]


def test_detects_toxic_passage_at_end_of_long_text(frame, model):
    text = f"{LONG_TEXT}zwerp kato grobnak misu grobnil"
    [(_, score, spans)] = collect_predictions(frame([(1, text)], DOCS_SCHEMA), model)
    assert score >= toxicity.THRESHOLD
    assert [text[start:end] for start, end in spans] == ["zwerp", "grobnak", "grobnil"]


def test_learns_multi_word_spans_from_annotations(frame):
    rng = random.Random(3)
    rows = [
        (i, "zwerp mo " * (i % 2) + f"{generate_text(rng, 9)} mo ka", i % 2)
        for i in range(100)
    ]
    span = F.struct(F.lit(0).alias("start"), F.lit(8).alias("end"))
    docs = frame(rows, LABELLED_SCHEMA).withColumn(
        "marked", F.when(F.col("label") == 1, F.array(span))
    )
    tagger = toxicity.fit(docs, docs, spans="marked")
    [(_, _, spans)] = collect_predictions(
        frame([(1, "ka mo to zwerp mo su")], DOCS_SCHEMA), tagger
    )
    assert spans == [[9, 17]]


def test_edge_case_rows_are_retained_as_non_toxic(spark, odd_docs, no_docs, model):
    predictions = collect_predictions(odd_docs, model)
    assert [row for row in predictions if row[0] in (9001, 9002)] == [
        (9001, 0, []),
        (9002, 0, []),
    ]
    assert collect_sorted_rows(
        toxicity.drop_toxic(odd_docs, model)
    ) == collect_sorted_rows(odd_docs)
    assert collect_predictions(no_docs, model) == []
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'6B61FFC3' AS STRING) AS text"
    )
    assert collect_predictions(invalid_utf8_df, model)[0][1] < 0.1


def test_model_trained_without_labels_predicts_non_toxic(frame, odd_docs):
    model = toxicity.fit(odd_docs, frame([], LABELLED_SCHEMA))
    assert collect_predictions(frame([(1, "zwerp zwerp")], DOCS_SCHEMA), model) == [
        (1, 0, [])
    ]
