"""Serialize JSON byte for byte as producers do, because a payload is identified by the hash of its text.

The output is ASCII only, with lowercase escapes and a space after each colon and comma.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    overlay,
    replace,
    split,
    substring,
    to_json,
    transform,
    when,
)

# Printable ASCII, excluding the double quote and the backslash.
_NO_ESCAPE_PATTERN = r"\A[ !#-\[\]-~]*\z"
# Placeholder for an escaped backslash; encoded JSON never contains an unescaped control character.
_PLACEHOLDER = "\x01"


def json_string(text: Column) -> Column:
    """Encode ``text`` as a quoted JSON string, or as ``null`` for SQL null."""
    json_array = to_json(array(text), {"writeNonAsciiCharacterAsCodePoint": "true"})
    encoded = replace(btrim(json_array, lit("[]")), lit("\x7f"), lit("\\u007f"))
    quoted = concat(lit('"'), text, lit('"'))
    return when(text.rlike(_NO_ESCAPE_PATTERN), quoted).otherwise(
        _lower_hex_escapes(encoded)
    )


def _lower_hex_escapes(encoded: Column) -> Column:
    def lower_hex_digits(part: Column, index: Column) -> Column:
        return when(index == 0, part).otherwise(
            overlay(part, lower(substring(part, 1, 4)), 1)
        )

    parts = split(replace(encoded, lit("\\\\"), lit(_PLACEHOLDER)), r"\\u")
    return replace(
        array_join(transform(parts, lower_hex_digits), "\\u"),
        lit(_PLACEHOLDER),
        lit("\\\\"),
    )


def json_object(members: Mapping[str, Column]) -> Column:
    """Build a JSON object from keys and JSON-encoded values, omitting keys whose value is SQL null."""
    entries = [
        concat(lit(f"{json.dumps(key)}: "), value) for key, value in members.items()
    ]
    return concat(lit("{"), concat_ws(", ", *entries), lit("}"))
