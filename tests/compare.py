"""Helpers for comparing Spark results with DuckDB results or rows computed in plain Python."""

import inspect
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.jobs import discover_queries


def get_queries_with_sql() -> dict[str, tuple]:
    """Return ``{name: (function, SQL)}`` for every query that has a reference SQL file."""
    queries = discover_queries()
    folders = {Path(inspect.getfile(query)).parent for query in queries.values()}
    return {
        file.stem: (queries[file.stem], file.read_text(encoding="utf-8"))
        for folder in sorted(folders)
        for file in sorted(folder.glob("sql/*.sql"))
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert equal columns, types and rows, ignoring row order and using a tolerance for floats."""
    actual = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, list):
        assert all(row.keys() == set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row = next(
                index
                for index, (a, b) in enumerate(zip(actual_col, expected_col))
                if a != b
            )
            raise AssertionError(
                f"{actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
