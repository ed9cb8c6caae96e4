"""Comparing a query's result with that of its SQL in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(frame, statement, data_dir, may_be_empty=False):
    """Names, types and rows must agree, in any row order; doubles to nine digits."""
    actual = frame.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    assert actual.num_rows or may_be_empty

    flat = [field for field in actual.schema if not pa.types.is_list(field.type)]
    assert [field.type for field in flat] == [
        expected[field.name].type for field in flat
    ]
    order = [
        (field.name, "ascending")
        for field in sorted(flat, key=lambda f: pa.types.is_floating(f.type))
    ]
    for name, got, wanted in zip(
        actual.column_names, actual.sort_by(order), expected.sort_by(order)
    ):
        if pa.types.is_floating(got.type):
            assert got.is_null().equals(wanted.is_null()), name
            np.testing.assert_allclose(
                got.to_numpy(), wanted.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert got.to_pylist() == wanted.to_pylist(), name
