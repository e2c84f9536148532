"""Envelope construction, and envelope checks that do not require parsing the payload."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, sha2, translate

from tidegate import schemas
from tidegate.functions.json_text import json_object, json_string


def digest(data: Column | str) -> Column:
    """Return the hash that identifies a payload: the lowercase hex SHA-256 of its UTF-8 bytes."""
    return sha2(data, 256)


def event_json_fields() -> Mapping[str, Column]:
    """Return the JSON-encoded fields of a clean event, in serialization order."""
    string_fields = {
        name: json_string(col(name)) for name in ("event_type", "event_ts", "message")
    }
    return {"id": col("id").cast("string"), **string_fields}


def serialize(events: DataFrame) -> DataFrame:
    """Serialize ``id``, ``event_type``, ``event_ts`` and ``message`` to a JSON object in a new ``data`` column."""
    return events.withColumn("data", json_object(event_json_fields()))


def build_envelopes(payloads: DataFrame) -> DataFrame:
    """Build envelopes from rows with ``batch_id``, ``data`` and ``loaded_at``."""
    return payloads.withColumn("hashed_json", digest("data")).select(
        *schemas.ENVELOPE.names
    )


def deduplicate_retries(envelopes: DataFrame) -> DataFrame:
    """Deduplicate envelopes and count their ``copies``. A payload resent under another batch id is kept."""
    return envelopes.groupBy(*schemas.ENVELOPE.names).agg(count("*").alias("copies"))


def find_digest_mismatches(envelopes: DataFrame) -> DataFrame:
    """Return distinct envelopes whose stored hash does not match the payload, flagging case-only differences."""
    return (
        envelopes.withColumn("expected_hash", digest("data"))
        .filter(col("hashed_json") != col("expected_hash"))
        .groupBy("batch_id", "hashed_json", "loaded_at", "expected_hash")
        .agg(count("*").alias("copies"))
        .withColumn(
            "case_only",
            translate("hashed_json", ascii_uppercase, ascii_lowercase)
            == col("expected_hash"),
        )
    )
