"""Parse JSON that exceeds the limits of Spark's parser: very deep nesting, or a very long number, key or string.

A regex validates that each token may follow the previous one. A scan over the brackets and commas, tracking open
containers on a stack, validates the nesting. Neither recurses, and both run in the JVM on the rejected rows only.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    col,
    concat,
    element_at,
    from_json,
    get,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    reverse,
    struct,
    substr,
    substring,
    transform,
    try_parse_json,
    when,
)

from tidegate.functions.binding import let

# Text shorter than this cannot reach any of the parser's limits.
MIN_REJECTED_LENGTH = 1000

# RFC 8259 tokens. Possessive quantifiers make Java's regex engine iterate instead of recursing.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = rf"{_STRING}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_COLON = f"{_WHITESPACE}:{_WHITESPACE}"
# A scalar or an empty container, with any opening brackets before it and closing brackets after it.
_LEAF = (
    rf"(?:\{{{_WHITESPACE}{_STRING}{_COLON}|\[{_WHITESPACE}(?!\]))*+"
    rf"(?:{_SCALAR}|\{{{_WHITESPACE}\}}|\[{_WHITESPACE}\]){_WHITESPACE}(?:[\]}}]{_WHITESPACE})*+"
)
_TOKEN_SEQUENCE_PATTERN = (
    rf"\A{_WHITESPACE}{_LEAF}(?:,{_WHITESPACE}(?:{_STRING}{_COLON})?+{_LEAF})*+\z"
)
# A bracket or comma, with the key and the scalar that follow it, if any. A leading scalar is skipped.
_TOKEN_PATTERN = rf"\G{_WHITESPACE}(?:{_SCALAR})?+{_WHITESPACE}([\[\]{{}},]){_WHITESPACE}(?:({_STRING}){_COLON})?+({_SCALAR})?+"
_MAX_INTEGER_LENGTH = len(str(-(2**63)))


@cache
def parse_unlimited(text: str) -> Column:
    """Parse the named column into a struct with a ``members`` map, or null if it is not exactly one JSON value.

    ``members`` is null if the value is not an object. Strings, literals and 64-bit integers keep their values.
    Containers and other numbers keep only their type.
    """
    token_fields = [
        regexp_extract_all(text, lit(_TOKEN_PATTERN), group).alias(name)
        for group, name in enumerate(("signs", "keys", "scalars"), start=1)
    ]
    return when(
        col(text).rlike(_TOKEN_SEQUENCE_PATTERN),
        let(struct(*token_fields), _parse_tokens),
    )


def _parse_tokens(steps: Column) -> Column:
    def consume_token(state: Column, index: Column) -> Column:
        delimiter = steps["signs"][index]
        has_key = steps["keys"][index] != ""
        stack = state["stack"]
        expected_bracket = when((delimiter == "}") | has_key, lit(b"{")).otherwise(
            lit(b"[")
        )
        next_stack = when(
            delimiter.isin("{", "["), concat(delimiter.cast("binary"), stack)
        ).when(
            substring(stack, 1, 1) == expected_bracket,
            substr(stack, when(delimiter == ",", 1).otherwise(2)),
        )
        is_top_level_key = has_key & (length(stack) == (delimiter == ",").cast("int"))
        member_indices = when(
            is_top_level_key, array_append(state["members"], index)
        ).otherwise(state["members"])
        return struct(next_stack.alias("stack"), member_indices.alias("members"))

    def build_result(state: Column) -> Column:
        members = when(
            get(steps["signs"], 0) == "{", _extract_members(steps, state["members"])
        )
        return when(length(state["stack"]) == 0, struct(members.alias("members")))

    initial_state = struct(
        lit(b"").alias("stack"), array().cast("array<int>").alias("members")
    )
    return aggregate(
        transform(steps["signs"], lambda _, index: index),
        initial_state,
        consume_token,
        build_result,
    )


def _extract_members(steps: Column, member_indices: Column) -> Column:
    def parse_value(index: Column) -> Column:
        scalar = steps["scalars"][index]
        parseable_json = (
            when(
                scalar == "",
                when(steps["signs"][index + 1] == "{", "{}").otherwise("[]"),
            )
            .when(length(scalar) > _MAX_INTEGER_LENGTH, "0.5")
            .otherwise(scalar)
        )
        return when(
            scalar.startswith('"'), _decode_string(scalar).cast("variant")
        ).otherwise(try_parse_json(parseable_json))

    def build_deduplicated_map(keys: Column) -> Column:
        def find_last_token_index(key: Column) -> Column:
            return element_at(
                member_indices, -array_position(reverse(keys), key).cast("int")
            )

        distinct_keys = array_distinct(keys)
        return map_from_arrays(
            distinct_keys,
            transform(transform(distinct_keys, find_last_token_index), parse_value),
        )

    return let(
        transform(member_indices, lambda index: _decode_string(steps["keys"][index])),
        build_deduplicated_map,
    )


def _decode_string(json_string: Column) -> Column:
    json_array = concat(lit("["), json_string, lit("]"))
    return from_json(json_array, "array<string>", {"maxStringLen": str(2**31 - 1)})[0]
