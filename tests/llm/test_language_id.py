"""Test cross parsing against substring search, and language ID on held-out synthetic texts."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cotravel.llm import language_id
from cotravel.llm.suffix_automaton import PADDING, build_parser, count_phrases
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_arrow_table

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang STRING"


def generate_labelled_texts(
    seed: int, n_words: dict[str, int]
) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, n_words[lang], lang), lang)
        for n, lang in enumerate([*n_words] * 30)
    ]


def collect_predictions(docs_df, model) -> list[tuple]:
    prediction = language_id.identify_language("text", model)
    return collect_sorted_rows(
        docs_df.select("doc_id", prediction["lang"], prediction["score"])
    )


@pytest.fixture(scope="module")
def model(session):
    invalid_rows = [(*row, None) for row in EDGE_CASE_DOCS] + [
        (1, "12 34", "digits"),
        (2, None, "none"),
    ]
    train_table = make_arrow_table(
        generate_labelled_texts(1, {"aa": 900, "bb": 15, "cc": 90}) + invalid_rows,
        LABELLED_SCHEMA,
    )
    return language_id.fit(
        with_conflicting_columns(session.createDataFrame(train_table))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=30))
def test_count_phrases_uses_greedy_longest_match(sample, text):
    n_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        n_phrases, start = n_phrases + 1, stop
    padded_bytes = np.array([*text.encode(), PADDING, PADDING], np.uint8)[:, None]
    assert count_phrases(padded_bytes, build_parser(sample.encode())).tolist() == [
        n_phrases
    ]


def test_classifies_held_out_texts_despite_imbalanced_training_data(frame, model):
    docs = generate_labelled_texts(2, dict.fromkeys(SYLLABLES, 6))
    predictions = collect_predictions(
        frame(docs, LABELLED_SCHEMA).withColumn("text", F.upper("text")), model
    )
    assert model.languages == list(SYLLABLES)
    assert [lang for _, lang, _ in predictions] == [lang for _, _, lang in docs]
    assert all(0.9 < score <= 1 for _, _, score in predictions)


def test_prediction_uses_full_text(frame, model):
    rng = random.Random(3)
    text = generate_text(rng, 3_000, "aa") + generate_text(rng, 9_000, "bb")
    assert collect_predictions(frame([(1, text)], DOCS_SCHEMA), model) == [
        (1, "bb", 1.0)
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, model):
    predictions = collect_predictions(odd_docs, model)
    assert len(predictions) == len(EDGE_CASE_DOCS)
    rows_without_letters = [
        (doc_id, "und", 0) for doc_id in (None, 9001, 9002, 9003, 9004)
    ]
    assert [row for row in predictions if row[1] == "und"] == rows_without_letters
    assert collect_predictions(no_docs, model) == []


def test_unseen_script_gets_tied_scores_and_is_dropped(frame, model):
    docs_df = frame(
        enumerate(["漢字漢字漢字", "qxw jvq wwqx", "Kato.", None]), DOCS_SCHEMA
    )
    assert collect_sorted_rows(language_id.drop_unidentified(docs_df, model)) == [
        (2, "Kato.")
    ]
    tied_model = language_id.fit(
        frame([(1, "kato", "y"), (2, "kato", "x")], LABELLED_SCHEMA)
    )
    assert collect_predictions(docs_df, tied_model)[0] == (0, "x", 0.5)


def test_drops_unseen_latin_script_languages_but_keeps_short_and_mixed_texts(
    spark, frame, data_root
):
    # The Italian and Dutch passages and the hash digests are synthetic test data.
    out_of_distribution_texts = [
        "La mattina presto il pescatore scende al porto e prepara le reti, mentre il sole sorge "
        "lentamente dietro le colline. Gli abitanti del paese aprono le finestre e salutano i "
        "vicini che passano per la strada.",
        "Vroeg in de ochtend loopt de visser naar de haven en maakt zijn netten klaar, terwijl de "
        "zon langzaam achter de heuvels opkomt. De bewoners van het dorp openen hun ramen en "
        "groeten de buren.",
        " ".join(hashlib.sha256(b"%d" % n).hexdigest() for n in range(20)),
    ]
    train_df = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    prefixes_df = train_df.groupBy("lang").agg(
        F.substring(F.max_by("text", "n_chars"), 1, 2_000)
    )
    mixed_text = " ".join(text for _, text in collect_sorted_rows(prefixes_df))
    known_df = train_df.select("doc_id", "text").union(
        frame([(-1, mixed_text), (-2, "That it.")], DOCS_SCHEMA)
    )
    docs_df = known_df.union(
        frame(enumerate(out_of_distribution_texts, start=-10), DOCS_SCHEMA)
    )
    filtered_df = language_id.drop_unidentified(docs_df, language_id.fit(train_df))
    assert collect_sorted_rows(filtered_df.select("doc_id")) == collect_sorted_rows(
        known_df.select("doc_id")
    )


def test_predicts_undetermined_when_training_set_is_empty(frame):
    model = language_id.fit(frame([], LABELLED_SCHEMA))
    docs_df = frame([(1, "kato"), (2, "12")], DOCS_SCHEMA)
    assert collect_predictions(docs_df, model) == [(1, "und", 0), (2, "und", 0)]
    assert collect_sorted_rows(language_id.drop_unidentified(docs_df, model)) == [
        (1, "kato")
    ]
