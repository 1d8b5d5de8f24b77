"""Helpers for comparing Spark and DuckDB results and inspecting query plans."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from scaletrend.sources.snapshot import TABLES, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with a snapshot's tables registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    row_pairs = zip(_sorted_rows(actual), _sorted_rows(expected), strict=True)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in row_pairs
        if not _is_close(actual_row, expected_row, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {actual.num_rows} rows differ, such as {mismatches[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{data_type.value_type}>"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    if (
        isinstance(actual, list | tuple)
        and isinstance(expected, list | tuple)
        and len(actual) == len(expected)
    ):
        return all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    return False


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().rpartition("== Initial Plan ==")[0] or stdout.getvalue()
