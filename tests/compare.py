"""Compare Spark results with reference SQL results or with each other, ignoring row order."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from perivox.plain_sql import get_reference_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(get_reference_sql(name), data_dir)


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignoring: Sequence[str] = (),
) -> None:
    actual = _to_arrow(actual).drop_columns(list(ignoring))
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for got, want in zip(_sort_rows(actual), _sort_rows(expected)):
        assert _is_close(got, want), f"{actual.column_names}\n{got}\n{want}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_rows(table: pa.Table) -> list[list]:
    def is_exact_type(data_type: pa.DataType) -> bool:
        return not pa.types.is_floating(data_type) and not pa.types.is_nested(data_type)

    key_indices = [
        i for i, field in enumerate(table.schema) if is_exact_type(field.type)
    ]
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(row[i] is None, row[i]) for i in key_indices])


def _is_close(got, want) -> bool:
    if isinstance(got, list) and isinstance(want, list):
        return len(got) == len(want) and all(map(_is_close, got, want))
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(want) and got == want
