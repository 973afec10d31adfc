"""Test BPE encoding against tiktoken and verify that decoding round-trips exactly."""

import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from cotravel.llm import bpe
from cotravel.llm.bpe_merges import WordEncoder, read_ranks
from cotravel.llm.queries import resolve_tokenizer_path
from cotravel.llm.text import PRE_TOKEN_PATTERN
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def build_reference_encoder(ranks, pattern=PRE_TOKEN_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_word_encoder_matches_tiktoken_across_word_lengths(name):
    ranks = read_ranks(resolve_tokenizer_path(name))
    rng = random.Random(1)
    alphabets = [
        "a",
        "ab",
        "=-",
        "01",
        " \n",
        "etaoinshr",
        "éß漢字\U0001f697",
        *SYLLABLES.values(),
    ]
    sizes = [*range(1, 60), 700]
    words = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in sizes
    ]
    actual = WordEncoder(ranks).encode(pa.array(words)).to_pylist()
    assert actual == list(map(build_reference_encoder(ranks, r"[\s\S]+"), words))


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 24])
def test_encode_matches_tiktoken_and_round_trips(frame, ranks, block_bytes):
    rng = random.Random(2)
    encode = build_reference_encoder(ranks)
    docs = [
        (n, generate_text(rng, n, lang)) for n, lang in enumerate([*SYLLABLES] * 40)
    ] + EDGE_CASE_DOCS
    docs += [(500, "It's  <|endoftext|>\n\n they'll ''d 12³ \u3000x ")]
    encoded_df = bpe.encode(
        with_conflicting_columns(frame(docs, DOCS_SCHEMA)), ranks, block_bytes
    )
    decoded_df = encoded_df.withColumn("decoded", bpe.decode("ids", ranks))
    actual = Counter(
        (doc_id, tuple(ids), data)
        for doc_id, ids, data in collect_sorted_rows(decoded_df)
    )
    texts = [(doc_id, text or "") for doc_id, text in docs]
    assert actual == Counter(
        (doc_id, tuple(encode(text)), text.encode()) for doc_id, text in texts
    )


def test_encodes_each_distinct_word_once_across_blocks(
    spark, frame, ranks, monkeypatch
):
    n_encoded = spark.sparkContext.accumulator(0)

    class CountingEncoder(WordEncoder):
        def encode(self, words):
            n_encoded.add(len(words))
            return WordEncoder.encode(self, words)

    monkeypatch.setattr(bpe, "WordEncoder", CountingEncoder)
    docs_df = frame([(n, f"kato misu misu {n % 5}") for n in range(100)], DOCS_SCHEMA)
    assert len(collect_sorted_rows(bpe.encode(docs_df, ranks, block_bytes=50))) == 100
    assert n_encoded.value == 7


def test_round_trip_handles_block_with_no_words(frame, ranks):
    blank_df = frame([(1, None), (2, "")], DOCS_SCHEMA)
    assert collect_sorted_rows(bpe.round_trip(blank_df, ranks)) == [
        (1, [], b""),
        (2, [], b""),
    ]


def test_decode_handles_unknown_null_and_empty_ids(spark, no_docs, ranks):
    values_sql = "(1, array(64, 65)), (2, array()), (3, NULL), (4, array(64, -1)), (5, array(NULL))"
    decoded_df = spark.sql(f"VALUES {values_sql} AS lists(n, ids)").select(
        "n", bpe.decode("ids", ranks)
    )
    assert dict(collect_sorted_rows(decoded_df.coalesce(1))) == {
        1: b"ab",
        2: b"",
        3: None,
        4: None,
        5: None,
    }
    assert (
        collect_sorted_rows(bpe.encode(no_docs, ranks).select(bpe.decode("ids", ranks)))
        == []
    )
