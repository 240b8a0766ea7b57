"""Helpers to check that Spark and DuckDB results match in schema and rows, ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from zoneflow.sources.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, with the site tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order.

    Doubles are compared with a tolerance because floating-point sums depend on summation order.
    """
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert a table to a sorted pandas DataFrame.

    Non-float columns are cast to strings so that large integers and nulls are compared exactly.
    """
    exact_columns, float_columns = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            float_columns[name] = column
            exact_columns[f"{name} is null"] = column.is_null()
        elif pa.types.is_list(column.type):
            exact_columns[name] = pa.array(map(str, column.to_pylist()), pa.string())
        else:
            exact_columns[name] = column.cast(pa.string())
    normalized = pa.table({**exact_columns, **float_columns})
    return normalized.sort_by(
        [(name, "ascending") for name in normalized.column_names]
    ).to_pandas()
