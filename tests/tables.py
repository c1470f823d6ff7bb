"""Helpers for comparing tables regardless of row order and running reference SQL in DuckDB."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skycurves.queries.statements import statement
from skycurves.sources.archive import TABLES

TOLERANCE = 1e-9


def run_reference_sql(archive: str, query_name: str) -> pa.Table:
    """Run the named SQL file against an archive in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in TABLES:
            source = f"read_parquet('{archive}/{table}.parquet')"
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM {source}"
            ).fetchall()
        return pa.table(connection.sql(statement(query_name)))


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Return the rows of a Spark DataFrame or Arrow table as dictionaries."""
    return _to_arrow(table).to_pylist()


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows of a table as tuples in a deterministic order."""
    return _sort_rows(tuple(row.values()) for row in to_records(table))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert_rows(actual, to_sorted_tuples(expected))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that a table has exactly the expected rows, including duplicates, in any order."""
    actual = _to_arrow(actual)
    actual_rows = to_sorted_tuples(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for column, a, b in zip(
            actual.column_names, actual_row, expected_row, strict=True
        ):
            assert a == b or _is_close(
                a, b
            ), f"{column}: {a!r} instead of {b!r} in row {actual_row[:4]}"


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"array<{format_type(dtype.value_type)}>"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float, non-list values first so rounding errors do not affect the order."""
    return sorted(
        rows,
        key=lambda row: (
            repr([v for v in row if not isinstance(v, float | list)]),
            repr(row),
        ),
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=TOLERANCE / 1000, abs_tol=TOLERANCE
        )
    return a == b
