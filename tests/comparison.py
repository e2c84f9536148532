"""Helpers for comparing Spark results with DuckDB queries over the same snapshot."""

from datetime import UTC, datetime

import duckdb

from tidegate.sources.snapshot import SNAPSHOT_SCHEMAS


def run_sql(snapshot_dir, sql):
    with duckdb.connect() as conn:
        for table in SNAPSHOT_SCHEMAS:
            conn.read_parquet(f"{snapshot_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9) + 0.0
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _to_sorted_rows(table):
    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=repr,
    )


def assert_same_rows(actual, expected, ignoring=()):
    """Assert that two Arrow tables have the same columns and rows, in any order.

    ``ignoring`` lists the extra columns in ``actual``, whose values are not compared.
    """
    assert sorted(actual.column_names) == sorted([*expected.column_names, *ignoring])
    assert _to_sorted_rows(actual.select(expected.column_names)) == _to_sorted_rows(
        expected
    )


def assert_matches_sql(actual_df, snapshot_dir, sql, ignoring=()):
    assert_same_rows(actual_df.toArrow(), run_sql(snapshot_dir, sql), ignoring)
