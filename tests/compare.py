"""Helpers for comparing query results with reference SQL run in DuckDB."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cotravel.plans import named_queries
from cotravel.sources.tables import SCHEMAS


def get_reference_sql() -> dict[str, str]:
    """Return the reference SQL for each named query that defines it."""
    statements = {}
    for name, query in named_queries().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name):
            statements[name] = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
    return {name: statement for name, statement in statements.items() if statement}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for found, wanted in zip(actual_rows, expected_rows):
        assert found == wanted or all(
            map(_close, found, wanted)
        ), f"{found} is not {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted
