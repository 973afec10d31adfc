"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous stage and the data directory, from which it reads any
other tables it needs. All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from cotravel.llm import jaccard_join, language_id, toxicity
from cotravel.llm.labels import binary_labels
from cotravel.llm.queries import build_packing_manifest, read_table
from cotravel.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels table. Empty texts are kept."""
    labels = binary_labels(read_table(spark, sf_dir, "labels"), "toxic")
    model = toxicity.fit(read_table(spark, sf_dir, "documents"), labels)
    return toxicity.drop_toxic(docs, model)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages in the ``lang`` column.

    Texts that are null or have no letters are dropped. A null ``lang`` alone does not drop a row.
    """
    return language_id.drop_unidentified(docs, language_id.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the one with the smallest id."""
    return jaccard_join.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences, one row per document segment. Empty input yields no rows."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
