"""Parse the JSON payloads of envelopes, once per row."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from tidegate.contract import EVENT_CONTRACT, Contract, Field
from tidegate.functions.json_unlimited import MIN_REJECTED_LENGTH, parse_unlimited
from tidegate.functions.json_values import (
    OBJECT,
    is_single_json_value,
    json_type,
    get_parsed_value,
    parse_with_sentinel,
)
from tidegate.functions.plain_records import get_plain_value, split_plain_record


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters cannot re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would parse a payload once
    per condition. It does not inline the output of a generator, even a single-row one. Filters on the other columns
    are still pushed down to the scan.
    """
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(struct_col))) if columns else rows


def parse_json_column(
    rows: DataFrame, text: Column, output_col: str, container_type: str
) -> DataFrame:
    """Add ``is_json`` and ``output_col``, which holds the parsed ``text`` if it is of the given JSON container type."""
    # JSON allows duplicate keys, and the last value wins. Spark only exposes this as a session setting.
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parse_result = col("_marked")
    parsed_df = rows.withColumn("_marked", parse_with_sentinel(text))
    columns = {
        "is_json": is_single_json_value(parse_result),
        output_col: get_parsed_value(parse_result, container_type),
    }
    return evaluate_once(parsed_df, **columns).drop("_marked")


def parse_payloads(envelopes: DataFrame) -> DataFrame:
    """Parse ``data``, adding ``is_json`` and ``members`` (its top-level keys and values, or null if not an object)."""
    return _parse_where(envelopes, lit(True))


def split_or_parse(envelopes: DataFrame, contract: Contract) -> DataFrame:
    """Add ``pieces`` for the plain records of ``contract``, and the columns of :func:`parse_payloads` for the rest."""
    split_df = envelopes.withColumn("pieces", split_plain_record(col("data"), contract))
    return _parse_where(split_df, col("pieces").isNull())


def _parse_where(envelopes: DataFrame, condition: Column) -> DataFrame:
    """Parse ``data`` for rows that match ``condition``.

    Spark's parser may reject valid JSON that exceeds its limits, so long rejected payloads go to a fallback parser.
    """
    parsed_df = parse_json_column(
        envelopes, when(condition, col("data")), "members", OBJECT
    )
    needs_fallback = (
        condition & ~col("is_json") & (octet_length("data") >= MIN_REJECTED_LENGTH)
    )
    fallback = col("_second_look")
    columns = {
        "is_json": col("is_json") | fallback.isNotNull(),
        "members": coalesce("members", fallback["members"]),
    }
    reparsed_df = parsed_df.withColumn(
        "_second_look", when(needs_fallback, parse_unlimited("data"))
    )
    return reparsed_df.withColumns(columns).drop("_second_look")


def is_object() -> Column:
    """Return whether the parsed payload is a JSON object, even if it fails validation."""
    return col("members").isNotNull()


def get_member(key: str) -> Column:
    """Return the parsed payload's value for ``key``, or SQL null if absent. Dots in the key are treated literally."""
    return col("members")[key]


def extract_members(parsed_df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Extract the value and JSON type of each key once, for use by :func:`member_type` and :func:`decode_member`."""
    keys = list(keys)
    values_df = evaluate_once(
        parsed_df, **{_column_name("value", key): get_member(key) for key in keys}
    )
    return evaluate_once(
        values_df, **{_column_name("type", key): _find_type(key) for key in keys}
    )


def member_type(key: str) -> Column:
    """Return the JSON type of an extracted key, or SQL null if the key is absent."""
    return col(_column_name("type", key))


def decode_member(field: Field) -> Column:
    """Decode an extracted field, returning null if it is absent or has the wrong type."""
    value = col(_column_name("value", field.name)).try_cast(
        "bigint" if field.json_type == "integer" else "string"
    )
    return when(member_type(field.name) == field.json_type, value)


def decode_field(contract: Contract, name: str) -> Column:
    """Decode a field like :func:`decode_member`, but from the output of :func:`split_or_parse`."""
    position = [field.name for field in contract].index(name)
    return coalesce(
        get_plain_value(col("pieces"), contract, position),
        decode_member(contract[position]),
    )


def with_field(envelopes: DataFrame, name: str) -> DataFrame:
    """Add one event field without validating the others. The value is null if it is absent or has the wrong type."""
    extracted_df = extract_members(split_or_parse(envelopes, EVENT_CONTRACT), [name])
    return evaluate_once(
        extracted_df, **{name: decode_field(EVENT_CONTRACT, name)}
    ).select(*envelopes.columns, name)


def identified(envelopes: DataFrame) -> DataFrame:
    """Add the payload's integer ``id`` and drop envelopes that do not have one."""
    return with_field(envelopes, "id").filter(col("id").isNotNull())


@cache
def _find_type(key: str) -> Column:
    return json_type(col(_column_name("value", key)))


def _column_name(prefix: str, key: str) -> str:
    """Build a safe column name by hex-encoding the key, since JSON keys may contain dots or differ only in case."""
    return f"_{prefix}_{key.encode().hex()}"
