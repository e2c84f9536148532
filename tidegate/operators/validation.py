"""Strict validation of payloads against a contract, compiled to column expressions.

The checks are structural: presence, JSON type and nullability. No value is coerced and no content is inspected.
"""

from __future__ import annotations

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    map_keys,
    struct,
    when,
)

from tidegate.contract import EVENT_CONTRACT, Contract, Field
from tidegate.functions.literals import array_literal
from tidegate.functions.plain_records import get_plain_extra_keys
from tidegate.operators.payloads import (
    decode_field,
    is_object,
    extract_members,
    member_type,
    split_or_parse,
)

# Error types stored in the quarantine table. Downstream consumers match on these values.
NOT_JSON = "json_parse_error"
NOT_OBJECT = "model_type"
MISSING = "missing"
WRONG_TYPE = {"integer": "int_type", "string": "string_type"}


def validate(envelopes: DataFrame, contract: Contract = EVENT_CONTRACT) -> DataFrame:
    """Validate ``data`` and add the result columns. This is a narrow transformation that also supports streaming.

    * ``errors``: one ``(type, loc, msg)`` per failing field, in contract order, or a single payload-level error.
    * ``valid``: whether ``errors`` is empty. Never null.
    * ``event``: the decoded contract fields; a field is null if it is missing or has the wrong type.
    * ``extra_keys``: keys not in the contract. They do not fail validation and are listed for valid rows only.
    """
    parsed_df = extract_members(
        split_or_parse(envelopes, contract), (field.name for field in contract)
    )
    return parsed_df.select(*envelopes.columns, *_validation_columns(contract))


# Cached because building these expressions takes hundreds of JVM calls, which a stream would repeat per micro-batch.
@cache
def _validation_columns(contract: Contract) -> tuple[Column, ...]:
    pieces = col("pieces")
    field_names = [field.name for field in contract]
    field_checks = (field.accepts(member_type(field.name)) for field in contract)
    is_valid = pieces.isNotNull() | reduce(and_, field_checks, is_object())
    errors = (
        when(is_valid, array())
        .when(~col("is_json"), _build_error(NOT_JSON, "the text is not one JSON value"))
        .when(~is_object(), _build_error(NOT_OBJECT, "the value is not a JSON object"))
        .otherwise(concat(*map(_field_errors, contract)))
    )
    event = struct(*[decode_field(contract, name).alias(name) for name in field_names])
    extra_keys = (
        when(pieces.isNotNull(), get_plain_extra_keys(pieces, contract))
        .when(
            is_valid,
            array_except(map_keys("members"), array_literal(field_names, "string")),
        )
        .otherwise(array())
    )
    return (
        errors.alias("errors"),
        is_valid.alias("valid"),
        event.alias("event"),
        extra_keys.alias("extra_keys"),
    )


def _field_errors(field: Field) -> Column:
    actual_type = member_type(field.name)
    return (
        when(field.accepts(actual_type), array())
        .when(
            actual_type.isNull(),
            _build_error(MISSING, "the key is required", field.name),
        )
        .otherwise(
            _build_error(
                WRONG_TYPE.get(field.json_type, "unknown_type"),
                f"expected {field.json_type}",
                field.name,
            )
        )
    )


def _build_error(error_type: str, message: str, *location: str) -> Column:
    error = {"type": error_type, "loc": location, "msg": message}
    return array_literal([error], "struct<type:string,loc:array<string>,msg:string>")
