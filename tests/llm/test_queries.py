"""Tests for the named corpus queries and the pipeline on realistic, dirty and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cotravel.llm import queries, queries_sql
from cotravel.scratch import materialize, scratch_scope
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_DOCS

TABLES = ("documents", "labels", "pages", "embeddings")
PREDICTION_SCHEMA = "doc_id BIGINT,held_out BOOLEAN,score DOUBLE,predicted INT"
PACKED_CHUNK_SCHEMA = (
    "doc_id BIGINT,start BIGINT,length BIGINT,ids_crc32 BIGINT,doc_tokens BIGINT,"
    "sequence_id BIGINT,offset BIGINT"
)

# Maps each query to its leading output columns and the source table it matches row for row, if any.
EXPECTED_SCHEMAS = {
    queries.url_verdicts: (
        "page_id BIGINT,host STRING,path STRING,rule STRING,verdict STRING",
        "pages",
    ),
    queries.embedding_duplicates: (
        "vec_id BIGINT,n_links BIGINT,component_id BIGINT,kept BOOLEAN",
        "embeddings",
    ),
    queries.toxicity_scores: (PREDICTION_SCHEMA, "documents"),
    queries.cross_entropy_scores: ("doc_id BIGINT,n_tokens BIGINT", "documents"),
    queries.nearest_embeddings: (
        "query_id BIGINT,rank INT,vec_id BIGINT,score DOUBLE",
        None,
    ),
    queries.document_languages: (
        "doc_id BIGINT,held_out BOOLEAN,lang_pred STRING,score DOUBLE",
        "documents",
    ),
    queries.near_duplicate_classes: (
        "doc_id BIGINT,class_id BIGINT,n_links BIGINT",
        "documents",
    ),
    queries.packed_pieces: (PACKED_CHUNK_SCHEMA, None),
    queries.token_round_trip: (
        "doc_id BIGINT,n_tokens BIGINT,ids_sha256 STRING,decoded_sha256 STRING",
        "documents",
    ),
    queries.quality_scores: (PREDICTION_SCHEMA, "documents"),
    corpus_pipeline.run: (PACKED_CHUNK_SCHEMA, None),
}


def inject_dirty_data(table_name: str, table: pa.Table) -> pa.Table:
    """Append duplicate rows, a row with a null for each column, and conflicting columns."""
    sample_rows = table.slice(0, len(table.schema)).to_pylist()
    dirty_rows = sample_rows + [
        row | {column: None} for row, column in zip(sample_rows, table.column_names)
    ]
    if table_name == "documents":
        dirty_rows += [
            {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_DOCS
        ]
    table = pa.concat_tables([table, pa.Table.from_pylist(dirty_rows, table.schema)])
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(column, pa.repeat("clash", len(table)))
    return table


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    dirty_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(inject_dirty_data(name, table), dirty_dir / f"{name}.parquet")
        pq.write_table(table.slice(0, 0), empty_dir / f"{name}.parquet")
    return {"realistic": data_root / "sf0.01", "odd": dirty_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(session, folders):
    """Run all queries on a dataset concurrently when its first result is requested."""
    futures = {}

    def run_query(dataset, query):
        with scratch_scope(session):
            result_df = query(session, str(folders[dataset]))
            return result_df.schema.toNullable().toDDL(), result_df.toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:

        def get_result(dataset, query):
            if dataset not in futures:
                futures[dataset] = {
                    query_fn: pool.submit(run_query, dataset, query_fn)
                    for query_fn in EXPECTED_SCHEMAS
                }
            return futures[dataset][query].result()

        yield get_result


@pytest.fixture(scope="module")
def sql(folders, results):
    """Run DuckDB SQL on the realistic dataset, with a query's output registered as ``result``."""

    def run_sql(statement, query):
        with duckdb.connect() as connection:
            for name in TABLES:
                path = folders["realistic"] / f"{name}.parquet"
                connection.read_parquet(str(path)).create_view(name)
            connection.register("result", results("realistic", query)[1])
            return connection.sql(statement).to_arrow_table()

    return run_sql


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
@pytest.mark.parametrize("tables", ["realistic", "odd", "empty"])
def test_output_has_expected_schema_and_keys(folders, results, tables, query):
    (schema_prefix, source_name), (schema, result) = EXPECTED_SCHEMAS[query], results(
        tables, query
    )
    assert schema.startswith(schema_prefix)
    assert (len(result) == 0) == (tables == "empty")
    if source_name:
        source_table = pq.read_table(folders[tables] / f"{source_name}.parquet")
        assert Counter(result[0].to_pylist()) == Counter(source_table[0].to_pylist())


@pytest.mark.parametrize(
    "query", [queries.embedding_duplicates, queries.near_duplicate_classes]
)
def test_duplicate_detection_matches_reference_sql(sql, query):
    assert_results_equal(
        sql("FROM result", query),
        sql(getattr(queries_sql, query.__name__.upper()), query),
    )


@pytest.mark.parametrize(
    ("query", "is_right", "fold", "n_folds"),
    [
        (queries.toxicity_scores, "predicted = toxic", 1, 3),
        (queries.quality_scores, "predicted = quality", 2, 4),
        (queries.document_languages, "lang_pred = lang", 2, 4),
    ],
)
def test_held_out_accuracy(sql, query, is_right, fold, n_folds):
    from_clause = "result JOIN labels USING (doc_id) JOIN documents USING (doc_id)"
    rows = collect_sorted_rows(
        sql(f"SELECT doc_id, held_out, {is_right} FROM {from_clause}", query)
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % n_folds == fold)
        for doc_id, held_out, _ in rows
    )
    assert np.mean([is_correct for _, held_out, is_correct in rows if held_out]) >= 0.97


def test_high_quality_documents_have_lower_cross_entropy_scores(sql):
    statement = "SELECT quality, median(score) FROM result JOIN labels USING (doc_id) GROUP BY 1"
    (_, low_quality_median), (_, high_quality_median) = collect_sorted_rows(
        sql(statement, queries.cross_entropy_scores)
    )
    assert high_quality_median < low_quality_median - 0.5


def test_target_model_equals_background_on_large_high_quality_corpus(spark, tmp_path):
    ids = np.arange(1_100_000)
    columns = {"documents": ("text", "kato"), "labels": ("quality", 1)}
    for name, (column, value) in columns.items():
        table = pa.table({"doc_id": ids, column: pa.repeat(value, len(ids))})
        pq.write_table(table, tmp_path / f"{name}.parquet")
    scores_df = queries.cross_entropy_scores(spark, str(tmp_path))
    assert collect_sorted_rows(scores_df.groupBy(scores_df["score"] == 0).count()) == [
        (True, len(ids))
    ]


def test_nearest_neighbors_meet_recall_target(sql):
    statement = (
        "SELECT avg(((query_id, vec_id) IN (SELECT query_id, vec_id FROM result))::INT)"
    )
    exact_sql = queries_sql.EXACT_NEAREST_EMBEDDINGS
    [(recall,)] = collect_sorted_rows(
        sql(f"{statement} FROM ({exact_sql})", queries.nearest_embeddings)
    )
    assert recall >= 0.9


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path("byte_bpe_50k.json"))
    return cache(lambda text: tokenizer.encode(text, add_special_tokens=False).ids)


def test_round_trip_digests_match_reference_tokenizer(sql, ids_of):
    from_clause = "result JOIN documents USING (doc_id)"
    statement = f"SELECT text, n_tokens, ids_sha256, decoded_sha256 FROM {from_clause}"
    for text, n_tokens, *digests in collect_sorted_rows(
        sql(statement, queries.token_round_trip)
    ):
        serialized_ids = " ".join(map(str, ids_of(text)))
        assert n_tokens == len(ids_of(text))
        assert digests == [
            hashlib.sha256(payload.encode()).hexdigest()
            for payload in (serialized_ids, text)
        ]


def test_packed_chunk_checksums_match_reference_tokenizer(sql, ids_of):
    statement = "SELECT text, start, length, ids_crc32 FROM result JOIN documents USING (doc_id)"
    for text, start, length, checksum in collect_sorted_rows(
        sql(statement, queries.packed_pieces)
    ):
        assert checksum == zlib.crc32(
            np.array([*ids_of(text), 1], "<u4")[start : start + length]
        )


def test_packed_sequences_have_little_padding(sql):
    statement = "SELECT sum(length)::BIGINT FROM result GROUP BY sequence_id"
    sizes = np.ravel(collect_sorted_rows(sql(statement, queries.packed_pieces)))
    assert sizes.max() == 2_048 and sizes.mean() > 0.995 * 2_048


def test_each_pipeline_stage_drops_only_expected_documents(spark, folders):
    data_dir = str(folders["realistic"])
    docs = queries.read_table(spark, data_dir, "documents")
    labelled_df = docs.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    high_quality_docs = labelled_df.filter("quality = 1").orderBy("doc_id").collect()
    clean_doc = next(
        doc for doc in high_quality_docs if not doc.toxic and doc.n_chars > 3_000
    )
    toxic_doc = next(doc for doc in high_quality_docs if doc.toxic and doc.lang == "en")
    texts = [
        f"{clean_doc.text} {toxic_doc.text}",
        "12 345 ...",
        f"{clean_doc.text} Kato.",
    ]
    injected_rows = [
        (5_000 + i, text, "en", "made up", len(text)) for i, text in enumerate(texts)
    ]

    docs = docs.union(spark.createDataFrame(injected_rows, docs.schema))
    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))}
    ]
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append(
            {doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))}
        )

    toxic_ids, wrong_language_ids, duplicate_ids, last_stage_dropped_ids = (
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    )
    assert 5_000 in toxic_ids and all(
        (doc.doc_id in toxic_ids) == doc.toxic for doc in high_quality_docs
    )
    assert wrong_language_ids == {5_001}
    assert 5_002 in duplicate_ids and len(duplicate_ids) < len(ids_by_stage[0]) / 10
    assert last_stage_dropped_ids == set()
