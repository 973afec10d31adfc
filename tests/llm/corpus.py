"""Small test corpora. All words are synthetic, including toxic words and malformed texts."""

import random
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

SYLLABLES = {
    "aa": ["ka", "to", "mi", "su", "ne", "ro", "ha", "ki"],
    "bb": ["sch", "ung", "ber", "ein", "lü", "ß", "ge", "tz"],
    "cc": ["да", "но", "ви", "ла", "ст", "ко", "ры", "же"],
}
TOXIC_WORDS = ["grobnak", "grobnil", "grobnux", "grobnest", "zwerp"]

LONG_TEXT = "kato misu nero haki toka. " * 120_000

EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "12 345 !!! ..."),
    (9005, "kato"),
    (9006, "kato misu nero haki toka sumi"),
    (9006, "kato misu nero haki toka sumi"),
    (None, "nero\x00haki \U0001f697 İß misu"),
    (None, None),
    (-(2**63), "k" * 5_000),
    (9007, LONG_TEXT),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "id",
        "key",
        "row",
        "node",
        "block",
        "word",
        "ids",
        "score",
        "count",
        "size",
        "length",
    ),
    *(
        "fingerprint",
        "kept",
        "rank",
        "pos",
        "slice",
        "draw",
        "statistics",
        "host",
        "verdict",
    ),
]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of one- to three-syllable words, weighting shorter words higher."""
    words = [
        "".join(parts)
        for n in (1, 2, 3)
        for parts in product(SYLLABLES[lang], repeat=n)
    ]
    sampled_words = rng.choices(
        words, [1 / (rank + 10) for rank in range(len(words))], k=n_words
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in sampled_words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})
