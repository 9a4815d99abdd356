"""Helpers for comparing query results against their DuckDB reference SQL."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from tickloom.plans.dataset import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, rounded: bool = False
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error from summation order.

    With `rounded`, `avg_price` may differ by one in the fifth decimal place, since a tie can round either way.
    """
    actual_sorted = _normalise_table(actual)
    expected_sorted = _normalise_table(expected)
    assert [(field.name, field.type) for field in actual_sorted.schema] == [
        (field.name, field.type) for field in expected_sorted.schema
    ]
    assert actual_sorted.num_rows == expected_sorted.num_rows
    for name, left, right in zip(
        actual_sorted.column_names, actual_sorted.columns, expected_sorted.columns
    ):
        assert left.is_null().equals(right.is_null()), f"{name}: nulls differ"
        if pa.types.is_floating(left.type):
            tolerance = 1.0001e-5 if rounded and name == "avg_price" else 1e-12
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        else:
            pd.testing.assert_series_equal(
                left.to_pandas(), right.to_pandas(), check_exact=True, obj=name
            )


def _normalise_table(table: pa.Table) -> pa.Table:
    """Make timestamps timezone-naive and sort the rows, using floating-point columns as the last sort keys."""
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    table = table.cast(pa.schema(zip(table.column_names, types)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
