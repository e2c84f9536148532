"""Fast path for valid payloads in the producers' standard format, which covers most of the raw table.

A *plain* record has the contract's keys first and in order, a space after each colon and comma, scalar values and no
escapes. A single regex validates it. Every quote is then a delimiter, so splitting on quotes puts the values at fixed
indices, which is much cheaper than decoding a variant. The fast path never rejects a payload: anything that does not
match falls back to the JSON parser.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    lit,
    regexp_extract_all,
    split,
    substring_index,
    when,
)

from tidegate.contract import Contract

_STRING = r'"[^"\\\x00-\x1f]*"'
# Up to 18 digits always fit in 64 bits.
_INTEGER = r"(?:0|-?[1-9][0-9]{0,17})"
_VALUES = {"string": _STRING, "integer": _INTEGER}
# Number of quote characters in a key-value pair.
_QUOTES_PER_TYPE = {"string": 4, "integer": 2}


def split_plain_record(text: Column, contract: Contract) -> Column:
    """Split a plain record on quotes, leaving extra fields in the last element. Return null for any other text."""
    field_supported = [
        field.json_type in _VALUES and re.fullmatch(r"\w+", field.name, re.ASCII)
        for field in contract
    ]
    if not contract or not all(field_supported):
        return lit(None).cast("array<string>")
    contract_pattern = ", ".join(
        f'"{field.name}": {_VALUES[field.json_type]}' for field in contract
    )
    extra_key_lookahead = f'(?!"(?:{"|".join(field.name for field in contract)})")'
    extras_pattern = f"(?:, {extra_key_lookahead}{_STRING}: (?:{_STRING}|{_INTEGER}|true|false|null))*+"
    is_plain = text.rlike(rf"\A\{{{contract_pattern}{extras_pattern}\}}\z")
    return when(is_plain, split(text, '"', _count_quotes(contract) + 1))


def get_plain_value(parts: Column, contract: Contract, field_index: int) -> Column:
    """Extract the value of the contract field at ``field_index`` from a split record."""
    quote_count = _count_quotes(contract[: field_index + 1])
    if contract[field_index].json_type == "integer":
        return btrim(substring_index(parts[quote_count], ",", 1), lit(": }")).cast(
            "bigint"
        )
    return parts[quote_count - 1]


def get_plain_extra_keys(parts: Column, contract: Contract) -> Column:
    """Return the distinct keys that follow the contract's fields."""
    remainder = parts[_count_quotes(contract)]
    keys = regexp_extract_all(remainder, lit(r', "([^"]*)": (?:"[^"]*")?'))
    return when(remainder.contains('"'), array_distinct(keys)).otherwise(array())


def _count_quotes(fields: Contract) -> int:
    return sum(_QUOTES_PER_TYPE.get(field.json_type, 0) for field in fields)
