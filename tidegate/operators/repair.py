"""Repair producer defects that can be reversed without data loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, current_timestamp, lit, when

from tidegate import schemas
from tidegate.contract import EVENT_CONTRACT, Field
from tidegate.functions.instants import format_iso_timestamp
from tidegate.operators.payloads import (
    decode_member,
    evaluate_once,
    extract_members,
    member_type,
    parse_payloads,
)

_RENAMED_TYPE = Field("type", "string")


def _fallback_columns() -> dict[str, Column]:
    """Return the fallback expression for each key that can be restored when absent."""
    return {
        "event_type": decode_member(_RENAMED_TYPE),
        # Producers set the event timestamp to the load time of its batch.
        "event_ts": format_iso_timestamp("loaded_at"),
    }


def recover_events(quarantined: DataFrame) -> DataFrame:
    """Run :func:`repair_events` on the deduplicated quarantined envelopes and return only the repaired rows."""
    return repair_events(
        quarantined.select("job_run_id", *schemas.ENVELOPE.names).distinct()
    ).filter("size(repairs) > 0")


def repair_events(quarantined: DataFrame) -> DataFrame:
    """Return staging rows for quarantined envelopes that are valid or repairable, with restored keys in ``repairs``.

    Only absent keys are restored. Null or mistyped values were sent by the producer and are never overwritten.
    """
    envelopes = quarantined.select("job_run_id", *schemas.ENVELOPE.names)
    extracted_df = extract_members(
        parse_payloads(envelopes),
        (field.name for field in (*EVENT_CONTRACT, _RENAMED_TYPE)),
    )
    fields = {field.name: decode_member(field) for field in EVENT_CONTRACT}
    repairs = []
    for key, fallback in _fallback_columns().items():
        is_absent = member_type(key).isNull()
        fields[key] = when(is_absent, fallback).otherwise(fields[key])
        repairs.append(when(is_absent, array(lit(key))).otherwise(array()))
    return (
        evaluate_once(extracted_df, **fields, repairs=concat(*repairs))
        .dropna(subset=list(fields))
        .withColumns(
            {"source_loaded_at": col("loaded_at"), "processed_at": current_timestamp()}
        )
        .select(*schemas.STAGED_EVENT.names, "repairs")
    )
