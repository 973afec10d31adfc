"""Named queries that run the corpus operators with default settings on a Parquet directory.

The tables are ``documents (doc_id, text, lang)``, ``labels (doc_id, quality, toxic)``,
``pages (page_id, url)`` and ``embeddings (vec_id, embedding, label)``. The classifiers exclude one
fold of the documents from training and flag it as ``held_out`` for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.llm import (
    bpe,
    embedding_dedup,
    jaccard_join,
    language_id,
    lm_scoring,
    neighbors,
    packing,
    quality,
    toxicity,
    url_filter,
)
from cotravel.llm.bpe_merges import read_ranks
from cotravel.llm.labels import binary_labels, in_fold
from cotravel.llm.url_filter import ALLOW, BLOCK, UrlRule
from cotravel.operators.sieve import semi_join
from cotravel.scratch import materialize

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
QUERY_SPACING = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-matched URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    weights = url_filter.fit(url_filter.apply_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, weights, URL_RULES).drop("url")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.near_duplicates(embeddings, within="label")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = binary_labels(read_table(spark, data_dir, "labels"), "toxic")
    model = toxicity.fit(docs, labels.filter(~held_out))
    scored_docs = docs.select(
        "doc_id", toxicity.score_toxicity("text", model).alias("found")
    )
    prediction_cols = _prediction_columns(
        held_out, F.col("found.score"), toxicity.THRESHOLD
    )
    return scored_docs.select("doc_id", *prediction_cols, "found.spans")


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between high-quality and full-corpus models.

    A higher score means the document is less similar to those labelled high quality.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = binary_labels(read_table(spark, data_dir, "labels"), "quality")
    target_ids = materialize(
        labels.filter(F.col("label") == 1).select(F.col("doc_id").cast("long"))
    )
    target_docs = semi_join(
        docs.select(F.col("doc_id").cast("long"), "text"), target_ids, ["doc_id"]
    )
    return lm_scoring.score(docs, lm_scoring.fit(target=target_docs, background=docs))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return neighbors.nearest_neighbors(embeddings, query_vectors)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = language_id.identify_language(
        "text", language_id.fit(docs.filter(~held_out))
    )
    columns = {
        "held_out": held_out,
        "lang_pred": prediction["lang"],
        "score": prediction["score"],
    }
    return docs.select(
        "doc_id", *(column.alias(name) for name, column in columns.items())
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its match count."""
    return jaccard_join.similarity_classes(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the piece placements for ``docs``, with token ids replaced by a CRC32 checksum."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    checksums = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return packing.place_pieces(checksums)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("ARRAY<STRING>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    labels = binary_labels(read_table(spark, data_dir, "labels"), "quality")
    doc_stats = materialize(
        docs.select("doc_id", quality.text_statistics("text").alias("statistics"))
    )
    model = quality.fit(doc_stats.join(labels.filter(~held_out), "doc_id"))
    prediction_cols = _prediction_columns(
        held_out, quality.score("statistics", model), quality.THRESHOLD
    )
    return doc_stats.select("doc_id", *prediction_cols)


def _prediction_columns(
    held_out: Column, score: Column, threshold: float
) -> list[Column]:
    predicted = (score >= threshold).cast("int")
    return [
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]
