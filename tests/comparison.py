"""Helpers for comparing a job's output with its DuckDB reference query."""

import importlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from nearvote.plans.registry import JOBS

REFERENCE_QUERIES = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df, query: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance because summation order can differ."""
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_schema(table):
    def normalize_type(data_type):
        if pa.types.is_list(data_type):
            return [normalize_type(data_type.value_type)]
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table):
    def floats_last_key(row):
        floats = [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]
        return (
            str([str(value) for value in row if not isinstance(value, float)]),
            floats,
        )

    return sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=floats_last_key
    )


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-14) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
