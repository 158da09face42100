"""Compare Spark results against their reference SQL queries, run in DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metermill.plans import sql
from metermill.sources.schemas import INPUT_SCHEMAS


class SqlResults:
    """Reference SQL results for one data directory; shared dependencies are computed once."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        self._computed = set()
        for table in INPUT_SCHEMAS:
            self._connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                table
            )

    def __getitem__(self, name: str) -> pa.Table:
        for step in [*sql.resolve_dependencies(name), name]:
            if step not in self._computed:
                self._connection.execute(
                    f"CREATE TABLE {step} AS {sql.statement(step)}"
                )
                self._computed.add(step)
        return self._connection.table(name).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point summation error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-10,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not left.equals(right):
            assert left.to_pylist() == right.to_pylist(), field.name


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
