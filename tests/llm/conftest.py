"""DataFrame fixtures shared by the corpus tests."""

import pyarrow as pa
import pytest

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, with_conflicting_columns


@pytest.fixture
def odd_docs(frame):
    """Return null, blank, duplicate and very long documents, with conflicting column names."""
    return with_conflicting_columns(frame(EDGE_CASE_DOCS, DOCS_SCHEMA))


@pytest.fixture
def no_docs(frame):
    return frame([], DOCS_SCHEMA)


@pytest.fixture
def embeddings(spark):
    """Create a DataFrame from ``(vec_id, embedding, label)`` tuples."""
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }

    def create_df(rows):
        records = [dict(zip(column_types, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, pa.schema(column_types))
        )

    return create_df
