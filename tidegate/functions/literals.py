"""Helpers that pass large literal collections to the JVM in a single call instead of one call per value."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, from_json, lit


def sql_text(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def is_in(column: str, values: Iterable[str]) -> Column:
    """Build a ``column IN (values)`` predicate that supports partition pruning."""
    in_list = ", ".join(map(sql_text, sorted(values)))
    return expr(f"`{column}` IN ({in_list})") if in_list else lit(False)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that the optimizer constant-folds before any row is read."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(values: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal with string keys."""
    return from_json(lit(json.dumps(dict(values))), f"map<string,{value_type}>")


def literal_rows(
    spark: SparkSession, column: str, values: Iterable, value_type: str
) -> DataFrame:
    """Create a single-column DataFrame with one row per value."""
    return spark.range(1, numPartitions=1).select(
        explode(array_literal(values, value_type)).alias(column)
    )
