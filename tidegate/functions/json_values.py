"""Strict JSON parsing with Spark's Variant type.

``from_json`` coerces types (a string field accepts the number 7) and cannot distinguish a missing key from a null
value. A variant preserves the type of every value, so both checks can run in the JVM.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    schema_of_variant,
    substring,
    try_parse_json,
    try_variant_get,
    when,
)

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"

# Randomly generated per process, so no payload can contain it.
_END_SENTINEL = uuid4().hex


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``[text, sentinel]`` as a variant.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is the second element only
    if ``text`` is exactly one value.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def is_single_json_value(parsed: Column) -> Column:
    """Check whether the text passed to :func:`parse_with_sentinel` was exactly one standard JSON value."""
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def get_parsed_value(parsed: Column, container_type: str) -> Column:
    """Return the parsed value as a map or array of variants, or null for other types and invalid JSON."""
    return when(
        is_single_json_value(parsed), try_variant_get(parsed, "$[0]", container_type)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant, or SQL null if the value is missing.

    The types are ``integer`` (64 bits, no fraction or exponent), ``number``, ``string``, ``boolean``, ``null``,
    ``array`` and ``object``.
    """
    # Keyed by prefix, because Spark's type name may include a precision.
    scalar_types = expr(
        "map('STR', 'string', 'BIG', 'integer', 'VOI', 'null', 'BOO', 'boolean', 'DEC', 'number', 'DOU', 'number')"
    )
    # Check containers first: schema inference recurses, so one deeply nested payload would overflow the executor stack.
    return (
        when(value.try_cast(OBJECT).isNotNull(), "object")
        .when(value.try_cast(ARRAY).isNotNull(), "array")
        .otherwise(scalar_types[substring(schema_of_variant(value), 1, 3)])
    )


def as_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit JSON integer, otherwise null. No type coercion is applied."""
    return when(json_type(value) == "integer", value.try_cast("bigint"))


def as_string(value: Column) -> Column:
    """Return the decoded value if it is a JSON string, otherwise null. No type coercion is applied."""
    return when(json_type(value) == "string", value.try_cast("string"))
