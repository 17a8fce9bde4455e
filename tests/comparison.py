"""Run the reference SQL in DuckDB and compare its results with Spark's."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def open_feeds(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each raw feed in the landing folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("raw_*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, including duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, like {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing rows, like {sorted(missing, key=repr)[:3]}"
    )


def _count_rows(table: pa.Table) -> Counter:
    columns = [
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in table.column_names
    ]
    return Counter(zip(*columns))


def _normalize_value(column: str, value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        # Sums of doubles differ in their low bits. The factor avoids rounding ties on short decimals.
        return float(f"{round(value, 9) * 1.000000123456789:.8g}")
    if isinstance(value, list):
        return tuple(value)
    if column == "payload" and value is not None:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value
