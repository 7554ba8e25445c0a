"""Compare Spark results with each other and with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from weatherstream.queries import plain_sql
from weatherstream.sources.dataset import TABLES


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run `statement` in DuckDB against the tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{source}')"
                )
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that tolerates floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    float_mask = [pa.types.is_floating(data_type) for data_type in table.schema.types]

    def sort_key(row: tuple) -> tuple:
        exact = [
            (v is not None, v) for v, is_float in zip(row, float_mask) if not is_float
        ]
        rounded = [
            (v is not None, round(v or 0, 4))
            for v, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact, rounded

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for got, wanted in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: Path) -> None:
    """Assert that `result` matches the reference SQL for `query_name` run against `data_dir`."""
    assert_results_equal(
        result, run_sql(plain_sql.load_statement(query_name), data_dir)
    )


def list_parquet_files(directory: Path | str) -> set[Path]:
    """List the Parquet files under `directory` recursively. Each write creates new file names."""
    return set(Path(directory).rglob("*.parquet"))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
