"""Helpers for converting small tables between Python, Parquet and Spark. Python timestamps are epoch microseconds."""

from collections import Counter
from datetime import date, timedelta
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from postroom.sources import inputs

SECOND = 10**6
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
START = (date(2025, 3, 10) - date(1970, 1, 1)).days * DAY

INPUTS = {
    table.name: table
    for table in vars(inputs).values()
    if isinstance(table, inputs.Input)
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_to_date(ts: int) -> date:
    return date(1970, 1, 1) + timedelta(days=ts // DAY)


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]


def to_records(table: pa.Table | DataFrame) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**dict(zip(table.schema.names, row)))
        for row in to_tuples(table)
    ]


@cache
def read_table(folder: str, name: str) -> list[SimpleNamespace]:
    return to_records(pq.read_table(f"{folder}/{name}.parquet"))


def write_rows(path: Path | str, name: str, rows: list[tuple]) -> str:
    schema = pa.schema(
        (field, ARROW_TYPES[dtype])
        for field, dtype in map(str.split, INPUTS[name].schema.split(","))
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to Parquet. Tables that are not provided are written empty."""
    for name in INPUTS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual = to_tuples(actual) if isinstance(actual, DataFrame) else actual

    def mask_floats(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    def extract_floats(rows: list[tuple]) -> list[float]:
        sorted_rows = sorted(rows, key=lambda row: repr(mask_floats(row)))
        return [
            value for row in sorted_rows for value in row if isinstance(value, float)
        ]

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} extra: {extra[:3]!r:.600}; {len(missing)} missing: {missing[:3]!r:.600}"
        )
    assert extract_floats(actual) == pytest.approx(extract_floats(expected), rel=1e-9)
