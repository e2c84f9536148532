"""Reports on payload contents: validation errors, keys, types, and dry runs of alternative contracts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    col,
    count,
    count_distinct,
    explode,
    inline,
    is_variant_null,
    lit,
    map_entries,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tidegate.contract import EVENT_CONTRACT, Contract, Field
from tidegate.functions.aggregates import sum_where
from tidegate.functions.instants import utc_date
from tidegate.functions.json_values import json_type
from tidegate.functions.literals import array_literal
from tidegate.functions.windows import slot_id, timestamp_to_slot
from tidegate.operators.groups import attach
from tidegate.operators.payloads import (
    is_object,
    extract_members,
    member_type,
    parse_payloads,
)
from tidegate.operators.validation import validate
from tidegate.session import checkpoint_rows


def explode_validation_errors(raw: DataFrame) -> DataFrame:
    """Return one row per validation error for each distinct payload in each batch."""
    invalid = validate(raw).filter(~col("valid"))
    errors = invalid.select(
        "batch_id",
        "hashed_json",
        size("errors").alias("error_count"),
        posexplode("errors").alias("at", "error"),
    )
    return errors.select(
        "batch_id",
        "hashed_json",
        (col("at") + 1).alias("error_no"),
        col("error.type").alias("error_type"),
        array_join("error.loc", ".").alias("field"),
        "error_count",
    ).distinct()


def summarize_extra_keys_by_window(raw: DataFrame) -> DataFrame:
    """Return the undeclared keys in each window's valid rows, with the share of valid rows containing each key."""
    # Count every row under a null key as well, to get the window total in the same pass.
    keys_and_total = explode(array_append("extra_keys", lit(None).cast("string")))
    counts = checkpoint_rows(
        validate(raw)
        .filter("valid")
        .select(
            timestamp_to_slot("loaded_at").alias("slot"),
            "batch_id",
            keys_and_total.alias("key_name"),
        )
        .groupBy("slot", "key_name")
        .agg(count("*").alias("row_count"), count_distinct("batch_id").alias("batches"))
    )
    totals = counts.filter(col("key_name").isNull()).select(
        "slot", col("row_count").alias("valid_rows")
    )
    return attach(counts.filter(col("key_name").isNotNull()), totals, ["slot"]).select(
        slot_id(col("slot")).alias("job_run_id"),
        "key_name",
        "row_count",
        "batches",
        (col("row_count") / col("valid_rows")).alias("share"),
    )


def build_key_timeline(
    raw: DataFrame, contract: Contract = EVENT_CONTRACT
) -> DataFrame:
    """Return each observed combination of top-level key and JSON type, and when it was first and last seen."""
    per_batch = (
        parse_payloads(raw)
        .select("batch_id", "loaded_at", explode("members").alias("key_name", "value"))
        .groupBy("key_name", json_type(col("value")).alias("json_type"), "batch_id")
        .agg(
            count("*").alias("row_count"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    field_matches = [
        (col("key_name") == field.name) & (col("json_type") == field.json_type)
        for field in contract
    ]
    return per_batch.groupBy("key_name", "json_type").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("batches"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
        F.min(struct("first", "batch_id"))["batch_id"].alias("first_batch_id"),
        reduce(or_, field_matches, lit(False)).alias("in_contract"),
    )


def count_key_sets(raw: DataFrame, contract: Contract = EVENT_CONTRACT) -> DataFrame:
    """Count each combination of present keys and null-valued keys, to show which defects occur together."""
    null_members = F.filter(
        map_entries("members"), lambda entry: is_variant_null(entry["value"])
    )
    key_set_counts = checkpoint_rows(
        parse_payloads(raw)
        .filter(is_object())
        .groupBy(
            sort_array(map_keys("members")).alias("key_names"),
            sort_array(null_members["key"]).alias("null_keys"),
        )
        .agg(count("*").alias("row_count"), count_distinct("batch_id").alias("batches"))
    )
    declared_keys = array_literal((field.name for field in contract), "string")
    return key_set_counts.select(
        "key_names",
        "null_keys",
        array_except(declared_keys, "key_names").alias("missing_keys"),
        "row_count",
        "batches",
        (col("row_count") / key_set_counts.agg(F.sum("row_count")).scalar()).alias(
            "share"
        ),
    )


def parse_contracts(contract_fields: DataFrame) -> dict[str, Contract]:
    """Build contracts from a table of field declarations, which is hand-written config and so safe to collect."""
    contracts: dict[str, Contract] = defaultdict(tuple)
    for row in sorted(contract_fields.distinct().collect()):
        contracts[row.contract_name] += (
            Field(row.field_name, row.json_type, row.is_required, row.is_nullable),
        )
    return dict(contracts)


def dry_run_contracts(raw: DataFrame, contracts: Mapping[str, Contract]) -> DataFrame:
    """Count the rows each contract would accept and reject, and their violations, per load day.

    A single pass groups payloads by type signature: the JSON types of the keys declared in any contract. Contracts
    are then evaluated once per signature rather than once per row.
    """
    keys = sorted({field.name for contract in contracts.values() for field in contract})
    type_cols = {key: f"type_{i}" for i, key in enumerate(keys)}
    signatures = (
        extract_members(parse_payloads(raw), keys)
        .groupBy(
            utc_date("loaded_at").alias("load_date"),
            is_object().alias("is_object"),
            *[member_type(key).alias(column) for key, column in type_cols.items()],
        )
        .agg(count("*").alias("rows"))
    )

    def evaluate_contract(name: str, contract: Contract) -> Column:
        violations = sum(
            (
                (~field.accepts(col(type_cols[field.name]))).cast("int")
                for field in contract
            ),
            lit(0),
        )
        return struct(lit(name), when(col("is_object"), violations).otherwise(1))

    results = array(
        *[evaluate_contract(name, contract) for name, contract in contracts.items()]
    )
    row_count = col("rows")
    violations = col("broken")
    return (
        signatures.select(
            "load_date",
            row_count,
            inline(results.cast("array<struct<contract_name:string,broken:int>>")),
        )
        .groupBy("contract_name", "load_date")
        .agg(
            sum_where(violations == 0, row_count).alias("accepted_rows"),
            sum_where(violations > 0, row_count).alias("rejected_rows"),
            F.sum(violations * row_count).alias("violations"),
        )
    )
