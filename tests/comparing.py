"""Helpers for comparing Spark results against SQL definitions run in DuckDB and brute-force implementations."""

import json
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from chatterlake.catalog import load_sql_definitions
from chatterlake.sources.inputs import SCHEMAS, get_input_location

SQL = load_sql_definitions()

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, query_name: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(get_input_location(data_dir, table)).create_view(table)
    return connection.sql(SQL[query_name])


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that column order, types and rows match the SQL definition, ignoring columns it does not select."""
    expected = run_sql(data_dir, query_name)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert [
        field for field in result_df.dtypes if field[0] in expected.columns
    ] == list(zip(expected.columns, types))
    rows = [
        tuple(row[column] for column in expected.columns) for row in result_df.collect()
    ]
    assert_same_rows(rows, expected.fetchall(), expected.columns)


def naive_page_rank(
    edges: Counter, iterations: int = 20, damping: float = 0.85
) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_weights[node]
        )
        new_ranks = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for (source, target), weight in edges.items():
            new_ranks[target] += damping * ranks[source] * weight / out_weights[source]
        ranks = new_ranks
    return ranks


def assert_same_frames(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df.collect(), expected_df.collect(), expected_df.columns)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], columns: list[str]
) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and payloads as parsed JSON."""
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        _normalize_and_sort_rows(actual, columns),
        _normalize_and_sort_rows(expected, columns),
    ):
        differences = {
            name: pair
            for name, *pair in zip(columns, row, expected_row)
            if not _values_match(*pair)
        }
        assert not differences, f"{differences} in {row}"


def _normalize_and_sort_rows(rows: list[tuple], columns: list[str]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    normalized = [
        tuple(
            _canonicalize_json(v) if c == "raw_payload" else v
            for c, v in zip(columns, row)
        )
        for row in rows
    ]
    return sorted(normalized, key=sort_key)


def _canonicalize_json(payload: str) -> str:
    try:
        return json.dumps(json.loads(payload), sort_keys=True)
    except ValueError:
        return payload


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
